"""Check that queries with a SQL definition return the same results as that SQL."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homemarket.llm.queries import near_duplicate_documents, near_duplicate_embeddings
from homemarket.queries.definitions import get_sql_definition
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_table
from tests.support import rows


@pytest.fixture(scope="module")
def corpus(sample_warehouse, tmp_path_factory):
    """Write the sample tables, adding edge-case rows and noisy copies of some vectors."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *read_sample_table(sample_warehouse, "documents")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )

    originals = np.array(
        read_sample_table(sample_warehouse, "embeddings")["embedding"].to_pylist()
    )
    copies = np.repeat(originals[:20], 6, axis=0)
    copies += (
        np.random.default_rng(1).standard_normal(copies.shape)
        * 0.14
        * copies.std(axis=1, keepdims=True)
    )
    vectors = [
        *originals.tolist(),
        *copies.tolist(),
        *[None, [0.0] * 64, [float("nan")] * 64] * 2,
    ]
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": [
            None if vec_id % 17 == 0 else vec_id % 2 for vec_id in range(len(vectors))
        ],
    }
    pq.write_table(pa.table(columns), folder / "embeddings.parquet")
    return folder


@pytest.mark.parametrize("query", [near_duplicate_documents, near_duplicate_embeddings])
def test_query_matches_sql_definition(spark, corpus, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(str(corpus / f"{table_name}.parquet")).create_view(
                table_name
            )
        expected = sorted(connection.sql(get_sql_definition(query)).fetchall())
    assert not all(is_kept for *_, is_kept in expected)
    assert rows(query(spark, str(corpus))) == expected
