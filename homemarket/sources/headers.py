"""Mapping between export header names and snake_case column names."""

import itertools
import re
from collections.abc import Iterable, Mapping

from homemarket.sources.warehouse import RECORD_SCHEMA

_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_DUPLICATE_HEADER_PATTERN = re.compile(r"(.*)\.([0-9]+)", re.DOTALL)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"_[0-9]+$")

# Header names that can't be derived by title-casing the column name.
_CAMEL_CASE_OVERRIDES = {
    "mls_area_major": "MLSAreaMajor",
    "waterfront_yn": "WaterfrontYN",
    "basement_yn": "BasementYN",
}


def snake_case(name: str) -> str:
    return re.sub(r"\W", "_", _WORD_BOUNDARY_PATTERN.sub("_", name)).lower() or "_"


def camel_case(column: str) -> str:
    """Convert a column name to the CamelCase header used in the exports."""
    return _CAMEL_CASE_OVERRIDES.get(column) or column.title().replace("_", "")


_KNOWN_COLUMNS_BY_HEADER = {
    camel_case(column): column for column, _ in map(str.split, RECORD_SCHEMA.split(","))
}


def map_headers_to_columns(
    header_names: Iterable[str],
    settled: Mapping[str, str] | None = None,
    reserved: Iterable[str] = (),
) -> dict[str, str]:
    """Map each distinct header to a unique column name, extending the existing mapping in ``settled``.

    ``MLSAreaMajor`` becomes ``mls_area_major``, and the duplicate header ``City.1`` becomes ``city_1``. Known headers
    take precedence. A header that collides after normalization, such as ``BasementYn``, or could be mistaken for a
    duplicate, such as ``City 1``, gets an ``_alt`` suffix. The result is independent of header order.
    """
    header_names = set(header_names)
    columns = _KNOWN_COLUMNS_BY_HEADER | dict(settled or {})
    used_names = {*columns.values(), *reserved}
    for name in sorted(
        header_names - columns.keys(), key=lambda name: (len(name), name)
    ):
        original, suffix = (
            match.groups()
            if (match := _DUPLICATE_HEADER_PATTERN.fullmatch(name))
            else (None, None)
        )
        if original in columns:
            base, is_ambiguous = f"{columns[original]}_{suffix}", False
        elif suffix == "1":
            base, is_ambiguous = f"{snake_case(original)}.1", False
        else:
            base = snake_case(name)
            is_ambiguous = (
                _NUMERIC_SUFFIX_PATTERN.sub("", base) in used_names
                or f"{base}_1" in used_names
            )
        candidates = itertools.chain(
            [] if is_ambiguous else [base],
            (f"{base}_alt{n or ''}" for n in itertools.count()),
        )
        columns[name] = next(
            candidate for candidate in candidates if candidate not in used_names
        )
        used_names.add(columns[name])
    return {name: columns[name] for name in sorted({*header_names, *(settled or ())})}
