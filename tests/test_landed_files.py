"""Test the landed CSV file jobs against a character-by-character reference parser."""

from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from tallyard.entities import ENTITIES, LINES
from tallyard.plans.jobs import load_landed_drops, scan_line_files
from tallyard.plans.staging import FILE_LOG
from tallyard.quality.jobs import validate_landed_files
from tallyard.storage.warehouse import Layer
from tallyard.streaming.jobs import ingest_landed_files
from tests import plain_csv
from tests.support import add_file, row_multiset, query

ENTITY_COLUMNS = {entity.name: tuple(entity.columns) for entity in ENTITIES}


def validate_file(file):
    """Return the file with its validation `findings` and data `records` (None if the file is invalid)."""
    columns = ENTITY_COLUMNS[file["entity"]]
    try:
        parsed = plain_csv.parse(
            file["content"].decode(file["encoding"]), file["delimiter"]
        )
    except UnicodeDecodeError:
        return SimpleNamespace(
            **file, findings=("bad_encoding", None, None, None), records=None
        )
    if parsed is None:
        return SimpleNamespace(
            **file, findings=("open_quote", None, None, None), records=None
        )
    records = parsed[1:]
    ragged_count = sum(len(record) != len(columns) for record in records)
    status = "ragged" if ragged_count else "ok" if records else "empty"
    findings = (status, len(records), ragged_count, parsed[:1] == [columns])
    return SimpleNamespace(
        **file, findings=findings, records=None if ragged_count else records
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(folder):
    return [validate_file(file) for file in query(folder, "FROM csv_files").to_pylist()]


def test_validation_reports_status_per_file(spark, folder, files):
    assert row_multiset(validate_landed_files(spark, folder)) == Counter(
        (f.file_id, f.entity, *f.findings) for f in files
    )


def test_scan_reads_valid_files_and_logs_invalid_files(spark, folder, files, caplog):
    line_files = [file for file in files if file.entity == LINES.name]
    expected = Counter(
        (file.file_id, *record) for file in line_files for record in file.records or []
    )
    assert row_multiset(scan_line_files(spark, folder)) == expected
    assert ("Refused" in caplog.text) == any(
        file.records is None for file in line_files
    )


def test_file_drops_overwrite_preserve_or_truncate_staging_tables(
    spark, folder, files, tmp_path
):
    staged = {name: [] for name in ENTITY_COLUMNS}
    expected = []
    for drop_date in sorted({file.drop_date for file in files}):
        outcome = None
        for name in (
            "suppliers",
            "contracts",
            "departments",
            "po_lines",
            "receipts_qc",
        ):
            extract = [
                file.records
                for file in files
                if (file.drop_date, file.entity) == (drop_date, name)
            ]
            if outcome in ("failed", "not_run"):
                outcome = "not_run"
            elif not extract:
                outcome = "skipped"
            elif None in extract:
                outcome, staged[name] = "failed", []
            else:
                outcome, staged[name] = "loaded", [
                    record for records in extract for record in records
                ]
            expected.append((drop_date, name, outcome, len(staged[name])))
    assert {row[2] for row in expected} == {"loaded", "skipped", "failed", "not_run"}

    assert row_multiset(load_landed_drops(spark, folder, str(tmp_path))) == Counter(
        expected
    )
    staging_layer = Layer.at(spark, str(tmp_path), "stg")
    assert {
        name: row_multiset(staging_layer.read(name)) for name in ENTITY_COLUMNS
    } == {name: Counter(staged[name]) for name in ENTITY_COLUMNS}


def test_ingests_each_file_exactly_once_across_restarts(spark, files, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for batch in (files[1::2], files[::2]):
        add_file(landing_dir, "csv_files", [vars(file) for file in batch])
        summary_df = ingest_landed_files(spark, landing_dir, output_dir)

    extracts = defaultdict(list)
    for file in files:
        extracts[file.drop_date, file.entity].append(file.records)
    assert row_multiset(summary_df) == Counter(
        (
            *key,
            len(extract) - extract.count(None),
            extract.count(None),
            sum(len(records or []) for records in extract),
        )
        for key, extract in extracts.items()
    )
    quarantined_df = (
        Layer.at(spark, output_dir, "live_staging")
        .read(FILE_LOG)
        .select("file_id", "content")
        .dropna()
    )
    assert row_multiset(quarantined_df) == Counter(
        (file.file_id, file.content) for file in files if file.records is None
    )
