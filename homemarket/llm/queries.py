"""Queries that apply each operator to a full corpus table, given a SparkSession and a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.llm.credentials import RULES, scan_secrets
from homemarket.llm.decontamination import find_contamination, split_items
from homemarket.llm.embeddings import near_duplicate_vectors
from homemarket.llm.language_id import LanguageIdentifier, identify_languages
from homemarket.llm.language_model import score_texts
from homemarket.llm.minhash import MinHash, near_duplicate_groups
from homemarket.llm.passages import remove_passages, find_repeated_passages
from homemarket.llm.pieces import PieceModel, encode_texts
from homemarket.llm.quality import QualityClassifier, score_quality
from homemarket.operators.sizing import checkpoint_and_measure
from homemarket.sources.warehouse import table_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus, table))


def load_piece_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )


def held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of ``num_folds`` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 2).alias("held_out")


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    scores = score_texts(
        read_corpus_table(spark, corpus, "documents"), train_on=~held_out(7)
    )
    return scores.select(
        "doc_id", held_out(7), *scores.drop("doc_id", "trained_on").columns
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a classifier trained on heuristic votes instead of manual labels."""
    docs = read_corpus_table(spark, corpus, "documents")
    return score_quality(docs, QualityClassifier.learn(docs))


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with compression models trained on three of four folds."""
    docs = read_corpus_table(spark, corpus, "documents")
    predictions = identify_languages(
        docs, LanguageIdentifier.learn(docs.filter(~held_out(4)))
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the benchmark items that have leaked into each document."""
    items = split_items(read_corpus_table(spark, corpus, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, corpus, "documents"), items
    ).selectExpr(
        "doc_id",
        "contaminated",
        "CAST(size(matches) AS bigint) AS n_items",
        "array_join(matches.item_id, ',') AS item_ids",
        *(
            f"nvl(array_max(matches.{name}), 0) AS {name}"
            for name in ("bm25", "question_overlap", "answer_overlap")
        ),
    )


def piece_round_trips(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, corpus, "documents")
    model = load_piece_model(spark, tokenizer_dir)
    return encode_texts(docs, model, and_decode=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85 percent similarity on three-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, corpus, "documents"),
        MinHash(shingle_words=3, percent=85),
    )


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report secrets per document: counts and a digest of strong-pattern matches, plus the spans of all findings.

    Strong patterns report the full match, so an assignment's span runs from its name to the end of its value.
    """
    strong_kinds = [rule.kind for rule in RULES if rule.strong]

    def to_report_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rule_order = F.array_position(
            F.lit([rule.kind for rule in RULES]), span["kind"]
        )
        other_fields = (span[field].alias(field) for field in ("kind", "end", "linked"))
        return F.struct(start.alias("start"), rule_order.alias("order"), *other_fields)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    findings = scan_secrets(read_corpus_table(spark, corpus, "documents"))
    return findings.withColumn(
        "spans", F.sort_array(F.transform("spans", to_report_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.expr("CAST(size(filter(spans, span -> span.linked)) AS bigint) AS n_linked"),
    )


def deduplicated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove passages of at least 50 words that occur in an earlier document, and report their sources."""
    docs = read_corpus_table(spark, corpus, "documents")
    passages = find_repeated_passages(docs)
    sources = checkpoint_and_measure(
        passages.selectExpr("source_id AS doc_id", "true AS is_source").distinct()
    )
    return (
        remove_passages(docs, passages)
        .join(sources.for_join(), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "removed_words > 0 OR is_source IS NOT NULL AS shares_passage",
            "CAST(size(passages) AS bigint) AS n_passages",
            "removed_words",
            "array_join(transform(passages, p -> concat_ws(':', p.source_id, p.start, p.end)), ',') AS passages",
            "text",
        )
    )


def near_duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find each embedding's near-duplicate links and group within its label, at cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, corpus, "embeddings"), min_cosine=0.98, within="label"
    )
