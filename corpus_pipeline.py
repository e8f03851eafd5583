"""Five-stage pipeline that converts raw documents to token IDs: ``python corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.llm.credentials import redact_secrets
from homemarket.llm.decontamination import drop_contaminated, split_items
from homemarket.llm.language_id import LanguageIdentifier, filter_by_language_score
from homemarket.llm.minhash import drop_near_duplicates
from homemarket.llm.pieces import encode_texts
from homemarket.llm.queries import load_piece_model, read_corpus_table
from homemarket.session import get_session
from homemarket.sources.scratch import scratch_folder, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language with a probability above 0.5.

    Also drops texts that score far worse than is typical for their predicted language, e.g. gibberish or unknown
    scripts. The model is trained on the corpus's language labels. Without labels, all texts with a letter are kept.
    """
    return filter_by_language_score(
        docs, LanguageIdentifier.learn(read_corpus_table(spark, sf_dir, "documents"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest ID and all empty texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    return drop_contaminated(
        docs, split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, which is null for null text. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` (including EOS), token count and the SHA-256 of the decoded text."""
    return encode_texts(docs, load_piece_model(spark), and_decode=True).selectExpr(
        "doc_id",
        "ids",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet for the next stage, and its intermediate tables are then deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with temporary_scratch():
        run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
