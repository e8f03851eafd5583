"""Read CSV files with headers by column name, and write them so that values round-trip."""

import csv
import uuid
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homemarket.functions import quoted, text_literal
from homemarket.sources.files import Location

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Null markers written by spreadsheets and DataFrame libraries, matched against the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Source metadata columns added by a multi-file scan.
SOURCE_COLUMNS = ("file_name", "record_order", "record_text", "missing_fields")

# The order is deterministic: part files are numbered in order, and each task reads its split sequentially, even on retry.
_RECORD_ORDER = """
    struct(
        struct(length(_file.file_name), _file.file_name, _file.file_block_start) AS part,
        monotonically_increasing_id() AS position
    ) AS record_order"""
_EMPTY_SCAN_SCHEMA = """
    _file struct<file_name: string, file_block_start: bigint>, file_name string, record_text string, _layout int"""

# The field count is the number of commas outside quoted fields, plus one.
_FIELD_COUNT = """regexp_count(regexp_replace(record_text, '(?<![^,])"[^"]*+(?:""[^"]*+)*+"', ''), ',') + 1"""

# Quotes are escaped by doubling, backslashes and NULs are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Overrides for Spark's default formats: booleans are capitalized as in the exports, and timestamps keep fractional seconds.
_WRITE_FORMAT_BY_TYPE = {
    "boolean": "initcap(string({0}))",
    "timestamp_ntz": "string({0})",
    "double": "IF(abs({0}) < double('inf'), {0}, NULL)",
    "float": "IF(abs({0}) < float('inf'), {0}, NULL)",
}


def deduplicate_names(names: Sequence[str], separator: str = ".") -> list[str]:
    """Make names unique: a duplicate ``X`` becomes ``X.1``, then ``X.2``, skipping names already in use."""
    used_names = set(names)
    suffix_counts = Counter()
    unique_names = []
    for name in names:
        candidate = name
        if name in unique_names:
            while candidate in used_names:
                suffix_counts[name] += 1
                candidate = f"{name}{separator}{suffix_counts[name]}"
            used_names.add(candidate)
        unique_names.append(candidate)
    return unique_names


def read_header(location: Location, encoding: str = UTF_8) -> list[str]:
    """Read the column names from a CSV file or a folder of part files that share the same header."""
    parts = (
        (location / name for name in location.entries())
        if location.is_folder()
        else [location]
    )
    line = next(filter(None, (part.first_line(encoding) for part in parts)), None)
    return (
        deduplicate_names(next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK)])))
        if line
        else []
    )


def read_csv(
    spark: SparkSession, path: str, encoding: str = UTF_8, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or a folder of part files as string columns, converting missing-value tokens to null.

    Pass ``multiline=False`` if no field contains a line break, so Spark can split a large file across tasks.
    """
    header = read_header(Location(spark, path), encoding)
    if not header:
        raise ValueError(f"{path} has no header line")
    return (
        _read_fields(spark, [path], len(header), encoding, multiline)
        .drop("_file")
        .toDF(*header)
    )


def read_aligned_by_header(
    folder: Location,
    headers: Mapping[str, Sequence[str]],
    encoding: str,
    multiline: bool = True,
    include_order: bool = False,
    include_raw_text: bool = False,
) -> DataFrame:
    """Read the files listed in ``headers`` into one DataFrame, aligning columns by header name.

    Spark maps CSV columns by position within a read, and a separate read per header would grow the query plan with
    each layout change. Instead, a single positional scan is used, and fields are mapped using each file's layout.

    ``include_order`` adds ``record_order``, a sort key for the original row order within a file. ``include_raw_text``
    adds the raw ``record_text`` and ``missing_fields``, the header's field count minus the record's.
    """
    files_by_layout: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for name, header in headers.items():
        files_by_layout[tuple(header)].append(name)
    if files_by_layout:
        num_fields = max(1, *map(len, files_by_layout))
        layout_cases = " ".join(
            f"WHEN {_in_list_sql('file_name', names)} THEN {i}"
            for i, names in enumerate(files_by_layout.values())
        )
        fields_df = (
            _read_fields(
                folder.spark,
                [str(folder / name) for name in headers],
                num_fields,
                encoding,
                multiline,
                include_raw_text,
            )
            .withColumn("file_name", _source_name(list(headers)))
            .withColumn("_layout", F.expr(f"CASE {layout_cases} END"))
        )
    else:
        fields_df = folder.spark.createDataFrame([], _EMPTY_SCAN_SCHEMA).limit(0)

    field_counts = ", ".join(f"{len(header)}L" for header in files_by_layout or [()])
    columns = dict.fromkeys(column for header in files_by_layout for column in header)
    return fields_df.selectExpr(
        "file_name",
        *([_RECORD_ORDER] if include_order else []),
        *(
            [
                "record_text",
                f"array({field_counts})[_layout] - ({_FIELD_COUNT}) AS missing_fields",
            ]
            if include_raw_text
            else []
        ),
        *(
            f"{_column_value_sql(column, list(files_by_layout))} AS {quoted(column)}"
            for column in columns
        ),
    )


def _read_fields(
    spark: SparkSession,
    paths: list[str],
    num_fields: int,
    encoding: str,
    multiline: bool,
    include_raw_text: bool = False,
) -> DataFrame:
    fields = [f"_field{position}" for position in range(num_fields)]
    select_exprs = [
        f"IF({_in_list_sql(field, MISSING_TOKENS)}, NULL, {field}) AS {field}"
        for field in fields
    ]
    reader = spark.read.options(encoding=encoding, multiLine=multiline, **_CSV_OPTIONS)
    if include_raw_text:
        # Spark only exposes raw text for corrupt records. An extra field makes every record mismatch the schema.
        reader = reader.options(
            columnNameOfCorruptRecord="record_text", columnPruning=False
        )
        fields, select_exprs = [*fields, "_spare", "record_text"], [
            *select_exprs,
            "record_text",
        ]
    schema = ", ".join(f"{field} string" for field in fields)
    return (
        reader.schema(schema).csv(paths).selectExpr("_metadata AS _file", *select_exprs)
    )


def _source_name(names: list[str]) -> Column:
    """Return the row's source file name, or the folder name for a part file. Spark reports both percent-encoded."""

    def url_decode_sql(expr: str) -> str:
        return f"IF(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"

    file_name = url_decode_sql("_file.file_name")
    folder_name = url_decode_sql(
        "substring_index(substring_index(_file.file_path, '/', -2), '/', 1)"
    )
    return F.expr(f"IF({_in_list_sql(file_name, names)}, {file_name}, {folder_name})")


def _in_list_sql(expr: str, values: Sequence[str]) -> str:
    return f"{expr} IN ({', '.join(map(text_literal, values))})"


def _column_value_sql(column: str, layouts: Sequence[Sequence[str]]) -> str:
    layouts_by_position = defaultdict(list)
    for layout_id, header in enumerate(layouts):
        if column in header:
            layouts_by_position[header.index(column)].append(str(layout_id))
    cases = (
        f"WHEN _layout IN ({', '.join(ids)}) THEN _field{position}"
        for position, ids in layouts_by_position.items()
    )
    return f"CASE {' '.join(cases)} END"


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with UTF-8 CSV part files, each with a header. Nulls, NaN and infinities become empty fields.

    ``header`` overrides the output column names. For a sorted DataFrame, part file names follow the sort order.
    """
    formatted_columns = {
        name: F.expr(_WRITE_FORMAT_BY_TYPE[dtype].format(quoted(name)))
        for name, dtype in df.dtypes
        if dtype in _WRITE_FORMAT_BY_TYPE
    }
    df = df.withColumns(formatted_columns)
    if header is not None:
        has_case_collisions = len({name.lower() for name in header}) < len(header)
        df = (_in_case_sensitive_session(df) if has_case_collisions else df).toDF(
            *header
        )
    df.write.mode("overwrite").options(encoding=UTF_8, **_CSV_OPTIONS).csv(path)


def _in_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Return ``df`` in a new case-sensitive session, so the setting does not affect concurrent queries."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.caseSensitive": "true"}).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
