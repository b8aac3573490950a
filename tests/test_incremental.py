"""Incremental loads match a full rebuild for sequential, out-of-order, corrected and replayed daily extracts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyard.crosscheck import get_job_sql, build_standalone_sql
from tallyard.entities import CONTRACTS, LINES
from tallyard.plans import incremental, jobs
from tallyard.plans.incremental import ContractShareStore, LineStore
from tallyard.plans.inputs import RawTables
from tallyard.quality.jobs import quarantine_line_updates
from tallyard.quality.quarantine import ACCEPTED, QUARANTINED
from tallyard.sources.tables import read_line_updates
from tallyard.storage.warehouse import Layer
from tests.support import assert_same_table, query, rows, write_tables


@pytest.fixture
def extract(spark, odd_dir):
    """Return a function that reads the extracts for the given days in January."""
    return lambda *days: read_line_updates(spark, odd_dir).filter(
        F.day("extract_date").isin(*days)
    )


def query_line_updates(input_dir, condition):
    return query(
        input_dir,
        build_standalone_sql(
            f"SELECT * EXCLUDE (faults) FROM checked_line_updates WHERE {condition}"
        ),
    )


def test_upserts_do_not_depend_on_order_replays_or_compaction(
    spark, odd_dir, extract, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AT", 0.07)
    LineStore(Layer(spark, tmp_path)).initialize(
        RawTables(spark, odd_dir).cleaned(LINES)
    )
    pending_counts = []
    for days in ([4], [2], [3, 4], [1], [2, 3]):
        store = LineStore(Layer(spark, tmp_path))
        store.merge(extract(*days))
        pending_counts.append(store.layer.row_count(incremental.AMENDMENTS))
    assert min(pending_counts) == 0 < max(pending_counts)
    assert_same_table(store.current(), query(odd_dir, get_job_sql(jobs.upsert_lines)))
    expected_quarantine = query_line_updates(
        odd_dir, "po_line_id IS NULL OR faults <> []"
    )
    assert_same_table(store.layer.read(incremental.QUARANTINE), expected_quarantine)


def test_merge_does_not_rewrite_base_table(spark, odd_dir, extract, tmp_path):
    store = LineStore(Layer(spark, tmp_path))
    store.initialize(RawTables(spark, odd_dir).cleaned(LINES))
    base = store.layer.tables[incremental.BASE]
    store.merge(extract(1))
    assert (store.layer.tables[incremental.BASE], store.merged_days) == (
        base,
        [date(2026, 1, 1)],
    )


def line(line_id, amount, day=None, contract=None):
    return {
        "po_line_id": line_id,
        "amount": amount,
        "contract_id": contract,
        "extract_date": day and date(2026, 1, day),
    }


STORED_TABLES = {
    "po_lines": [line("L1", "1", contract="C")],
    "contracts": [{"contract_id": "C", "status": "Истёк"}],
}
LINE_UPDATES = [
    line("L1", "50", 1, "C"),
    line("L2", "2", 1),
    line("L2", "x", 1),
    line("L4", "4", 2),
]
CHANGE_SCENARIOS = {
    "second part": {
        "po_line_updates": [
            *LINE_UPDATES,
            line("L3", "3", 1),
            line("L2", "1", 1),
            line("L1", "60", 1, "C"),
        ]
    },
    "corrected day": {
        "po_line_updates": [
            line("L3", "3", 1),
            line("L2", "9", 1),
            line("L5", "5", 1),
            LINE_UPDATES[-1],
        ]
    },
    "changed contract": {
        "contracts": [{"contract_id": "C", "status": "Действует"}],
        "po_line_updates": [*LINE_UPDATES, line("L1", "100", 3, "C")],
    },
}


@pytest.mark.parametrize("change", CHANGE_SCENARIOS)
@pytest.mark.parametrize("job", [jobs.upsert_lines, jobs.daily_contract_share])
def test_rerun_on_changed_input_matches_full_rebuild(spark, tmp_path, job, change):
    output_dir = tmp_path / "out"
    changed_dir = write_tables(
        tmp_path / "changed", STORED_TABLES | CHANGE_SCENARIOS[change]
    )
    job(
        spark,
        write_tables(
            tmp_path / "sent", STORED_TABLES | {"po_line_updates": LINE_UPDATES}
        ),
        str(output_dir),
    )
    assert_same_table(
        job(spark, changed_dir, str(output_dir)), query(changed_dir, get_job_sql(job))
    )
    files = sorted(output_dir.rglob("*"))
    job(spark, changed_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == files


def test_supplemental_merge_is_idempotent(spark, tmp_path):
    store = LineStore(Layer(spark, tmp_path / "out"))
    store.initialize(
        RawTables(spark, write_tables(tmp_path / "stored", STORED_TABLES)).cleaned(
            LINES
        )
    )
    first_df, second_df = (
        read_line_updates(
            spark, write_tables(tmp_path / name, {"po_line_updates": records})
        )
        for name, records in {
            "first": LINE_UPDATES[:2],
            "second": [line("L2", "3", 1), line("L3", "3", 1), LINE_UPDATES[2]],
        }.items()
    )
    for batch_df in (first_df, second_df, second_df):
        store.merge(batch_df, supplement=True)
    store.merge(first_df.union(second_df))
    assert dict(rows(store.current().select("po_line_id", "amount"))) == {
        "L1": Decimal(50),
        "L2": 2,
        "L3": 3,
    }
    assert store.layer.row_count(incremental.QUARANTINE) == 1


def test_incremental_contract_share_matches_full_rebuild(
    spark, odd_dir, extract, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACT_AT", 0.07)
    tables = RawTables(spark, odd_dir)
    for days in ([2], [1, 2], [3], [2], [4]):
        store = ContractShareStore(Layer(spark, tmp_path), tables.raw(CONTRACTS))
        store.initialize(tables.cleaned(LINES))
        store.merge(extract(*days))
    assert_same_table(
        store.history(), query(odd_dir, get_job_sql(jobs.daily_contract_share))
    )


def test_every_row_is_accepted_or_quarantined_unchanged(spark, odd_dir, tmp_path):
    quarantine_line_updates(spark, odd_dir, str(tmp_path))
    layer = Layer.at(spark, str(tmp_path), "screened_line_updates")
    assert_same_table(layer.read(ACCEPTED), query_line_updates(odd_dir, "faults = []"))
    assert_same_table(
        layer.read(QUARANTINED), query_line_updates(odd_dir, "faults <> []")
    )
