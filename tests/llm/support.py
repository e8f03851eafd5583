"""Helpers shared by the corpus tests. All texts here are synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.session import create_small_dataframe

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Inputs that every operator must handle: null, blank, non-alphabetic, unusual whitespace and non-ASCII.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !!!",
    "x",
    "Two words",
    "  Lead\x0band\x0ctrail \r\n",
    "no break space \x00 nul \x1c",
    "ÉTÉ été İstanbul STRASSE ß 日本語のテキスト 🙂🙂",
    "w" * 5000,
    "again " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket component component_id count digest draw ids kept matches node passages place repeats row
    score source_id spans start trained_on variant votes listed_id repeated_id _salt""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def random_words(
    seed: int, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 11))) for _ in range(count)]


def replace_words(
    words: Sequence[str], positions: Iterable[int], seed: int = 0
) -> list[str]:
    """Return a copy of the words with random replacements at the given positions."""
    positions = list(positions)
    replacements = dict(zip(positions, random_words(seed + 1_000_000, len(positions))))
    return [replacements.get(position, word) for position, word in enumerate(words)]


def as_text(text: list[str] | str | None) -> str | None:
    return " ".join(text) if isinstance(text, list) else text


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with IDs starting at 0 unless provided.

    Extra columns are added to check that operators tolerate column name collisions.
    """
    texts = list(map(as_text, texts))
    df = create_small_dataframe(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def read_sample_table(warehouse: str, name: str) -> pa.Table:
    return pq.read_table(Path(warehouse) / f"{name}.parquet")


def piece_model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
