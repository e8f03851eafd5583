"""Tests for quarantining records and publishing with the original export headers. File contents are synthetic."""

import csv
import io
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from homemarket.operators.quality import QUALITY_FLAGS
from homemarket.queries.exports import inspection
from tests.support import rows


def written(output_dir: Path) -> tuple[list[str], list[dict]]:
    readers = [
        csv.DictReader(io.StringIO(path.read_text("utf-8")))
        for path in sorted(output_dir.glob("*.csv"))
    ]
    return readers[0].fieldnames, [record for reader in readers for record in reader]


@pytest.mark.parametrize(
    "warehouse", ["sample_warehouse", "awkward_warehouse", "empty_warehouse"]
)
def test_archived_records_with_missing_fields_are_quarantined_verbatim(
    spark, request, warehouse
):
    warehouse = request.getfixturevalue(warehouse)
    files = pq.read_table(f"{warehouse}/export_files.parquet").to_pydict()
    column_counts = {
        name: header.count(",") + 1
        for name, header in zip(files["file_name"], files["header_line"])
    }
    export_names = {
        name
        for name in column_counts
        if re.fullmatch(r"(Listing|Sold)\d{6}(_filled)?\.csv", name)
    }
    record_counts, archived = Counter(), {}
    for record in (
        pq.read_table(f"{warehouse}/export_records.parquet")
        .sort_by("record_id")
        .to_pylist()
    ):
        name, text = record["file_name"], record["record_bytes"].decode("latin-1")
        if (
            text
            and name in export_names
            and name.replace(".csv", "_filled.csv") not in export_names
        ):
            record_counts[name] += 1
            archived[name, record_counts[name]] = (
                column_counts[name] - len(next(csv.reader(io.StringIO(text)))),
                text,
            )
    result = inspection.quarantine_export_records(spark, warehouse).collect()
    quarantined = {
        (row.file_name, row.record_no): (row.missing_fields, row.record_text)
        for row in result
    }
    assert quarantined.items() <= archived.items()
    assert {
        key for key, (missing_fields, _) in archived.items() if missing_fields > 0
    } <= quarantined.keys()
