import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from homemarket.llm.queries import read_corpus_table
from homemarket.sources.scratch import materialize
from tests.llm.support import (
    collect_sorted_by_id,
    replace_words,
    piece_model_path,
    random_words,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(folder, docs, benchmark_texts):
    pq.write_table(docs, folder / "documents.parquet")
    item_ids = pa.array(range(len(benchmark_texts)), pa.int64())
    pq.write_table(
        pa.table({"item_id": item_ids, "text": pa.array(benchmark_texts, pa.string())}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_words = random_words(1, 200)
    benchmark_text = " ".join(random_words(2, 30))
    texts = [
        " ".join(clean_words),
        None,
        "12345",
        " ".join(replace_words(clean_words, [100])),
        f"{' '.join(random_words(3, 80))} {benchmark_text}",
        # This password is fake.
        "Sign in with password=madeUp12345 today.",
        " ".join(random_words(4, 50)),
    ]
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id < 6 else None,
            "n_chars": text and len(text),
        }
        for doc_id, text in enumerate(texts)
    ]
    table = pa.Table.from_pylist([*records, records[-1]], DOCUMENT_SCHEMA)
    for name in ("score", "matches", "kept", "row", "ids"):
        table = table.append_column(name, pa.array(["clash"] * len(table)))
    corpus_dir = write_corpus(tmp_path, table, [benchmark_text, None])

    docs_df, ids_by_stage = read_corpus_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == previous_df.dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs_df)])
    assert ids_by_stage == [[0, 3, 4, 5, 6, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    expected = tokenizer.encode(
        [texts[0], "Sign in with password=[REDACTED] today.", texts[6]], add_eos=True
    )
    assert [
        row.ids for row in collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    ] == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, DOCUMENT_SCHEMA.empty_table(), [])
        ).count()
        == 0
    )
