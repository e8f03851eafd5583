"""Filter documents by id, shuffling their texts only when the id set is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homemarket.llm.tasks import SLICE_BYTES, sanitize_utf8
from homemarket.operators.sizing import checkpoint_and_measure, salted_join
from homemarket.sources.metadata import get_input_sources


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as valid UTF-8, and any extra columns.

    Parquet row groups aren't splittable, so a table with only a few large ones is repartitioned to use all cores.
    """
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_utf8(), *extra_columns)
    source, *other_sources = get_input_sources(docs)
    if other_sources or (footer := source.footer()) is None:
        return texts
    partition_count = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        source.byte_count // SLICE_BYTES,
    )
    return (
        texts.repartition(partition_count)
        if partition_count > 2 * footer.row_groups
        else texts
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` appears in ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or does not appear in ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting the ids if they fit. Otherwise salt the join to spread null and hot keys."""
    unique_ids = checkpoint_and_measure(
        ids.selectExpr("doc_id AS listed_id").distinct()
    )
    if unique_ids.fits_broadcast:
        return docs.join(
            unique_ids.for_join(), docs["doc_id"] == unique_ids.table["listed_id"], how
        )
    keyed_docs = docs.select(
        docs["doc_id"].alias("listed_id"), F.struct("*").alias("row")
    )
    return salted_join(keyed_docs, unique_ids.table, ["listed_id"], how).select("row.*")
