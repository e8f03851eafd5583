import pytest
from pyspark.sql import functions as F

from homemarket.llm.documents import filter_by_ids, exclude_by_ids
from tests.llm.support import documents
from tests.support import NO_BROADCAST_CONF, configured, rows

IDS = [None] * 60 + [1] * 60 + list(range(2, 62))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [f"text {i}" for i in range(len(IDS))], IDS)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_filter_and_exclude_are_complementary_and_preserve_columns(
    spark, docs, settings
):
    ids_df = docs.filter("doc_id IS NULL OR doc_id < 5")
    all_rows = rows(docs)
    with configured(spark, settings):
        matched_df = filter_by_ids(docs, ids_df)
        unmatched_df = exclude_by_ids(docs, ids_df)
        assert matched_df.columns == unmatched_df.columns == docs.columns
        assert rows(matched_df) == [row for row in all_rows if row[0] in range(5)]
        assert rows(unmatched_df) == [row for row in all_rows if row[0] not in range(5)]


def test_null_and_skewed_ids_are_spread_across_partitions(docs, without_broadcasts):
    unmatched_df = exclude_by_ids(docs, docs.filter("doc_id > 1")).select(
        "doc_id", F.spark_partition_id().alias("task")
    )
    partition_doc_ids = [doc_id for doc_id, _ in set(rows(unmatched_df))]
    assert partition_doc_ids.count(None) > 1 and partition_doc_ids.count(1) > 1
