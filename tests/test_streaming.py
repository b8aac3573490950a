"""Neither the order of arrival, nor batch boundaries, nor a crash changes what a stream stores."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyard.crosscheck import get_job_sql
from tallyard.entities import CONTRACTS, LINES
from tallyard.errors import MalformedValueError
from tallyard.operators import joins
from tallyard.operators.joins import lookup
from tallyard.sources.tables import read_raw, stream_raw
from tallyard.storage.warehouse import HELD_BACK, Layer
from tallyard.streaming import jobs, live_marts, runner
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_file, assert_same_table, query, rows, write_tables

STREAMED_TABLES = {
    jobs.live_suppliers: ["suppliers"],
    jobs.rejected_receipts_feed: ["receipts_qc"],
    jobs.live_supplier_rejects: ["receipts_qc"],
    jobs.live_supplier_delay: ["po_lines", "receipts_qc"],
    jobs.live_weekly_spend: ["po_lines"],
}


def crash_at_commit(monkeypatch, *, once_committed):
    """Make a batch fail just before, or just after, its tables are published."""
    commit = Layer.commit

    def crashing(layer, tables, notes=None):
        if once_committed:
            commit(layer, tables, notes)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(Layer, "commit", crashing)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_batches_with_crashes_end_in_the_batch_result(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    arriving = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for records in arriving.values():
        random.Random(1).shuffle(records)
    folder = write_tables(tmp_path / "in", tables)
    out = str(tmp_path / "out")

    for batch_no, once_committed in enumerate([None, False, True]):
        for name, records in arriving.items():
            add_file(folder, name, records[batch_no::3])
        if once_committed is not None:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                crash_at_commit(patch, once_committed=once_committed)
                job(spark, folder, out)
        result = job(spark, folder, out)
    assert_same_table(result, query(odd_dir, get_job_sql(job)))


def test_a_receipt_waits_for_its_line_and_a_correction_takes_its_delay_back(
    spark, tmp_path
):
    folder = write_tables(tmp_path / "coming in", {})
    out = str(tmp_path / "going out")

    def after(table, **record):
        add_file(folder, table, [record])
        return rows(
            jobs.live_supplier_delay(spark, folder, out).select(
                "supplier_id", "max_delay_days"
            )
        )

    assert (
        after("receipts_qc", receipt_id="R", po_line_id="L2", receipt_date="2025-01-09")
        == []
    )
    assert after(
        "po_lines",
        po_line_id="L2",
        supplier_id="S",
        promised_delivery_date="2025-01-01",
    ) == [("S", 8)]
    assert after(
        "receipts_qc", receipt_id="R", po_line_id="L2", receipt_date="2025-01-03"
    ) == [("S", 2)]
    assert (
        after("receipts_qc", receipt_id="R", po_line_id="L1", receipt_date="2025-01-03")
        == []
    )


def test_a_file_with_an_old_timestamp_is_still_taken_in(spark, tmp_path):
    folder = write_tables(tmp_path / "in", {"suppliers": [{"supplier_id": "new"}]})
    out = str(tmp_path / "out")
    jobs.live_suppliers(spark, folder, out)
    restored = add_file(folder, "suppliers", [{"supplier_id": "from the archive"}])
    a_year_ago = restored.stat().st_mtime - 365 * 24 * 3600
    os.utime(restored, (a_year_ago, a_year_ago))
    assert jobs.live_suppliers(spark, folder, out).count() == 2


def test_a_stream_does_not_start_again_without_its_checkpoint(spark, odd_dir, tmp_path):
    Layer.at(spark, str(tmp_path), "live_suppliers").commit({}, {"batch_no": 3})
    with pytest.raises(LookupError, match="_checkpoint is gone"):
        jobs.live_suppliers(spark, odd_dir, str(tmp_path))


# For each stream: its table, its result, a good record, a malformed one that displaces it, and its correction.
CORRECTIONS = {
    jobs.live_suppliers: (
        "suppliers",
        "suppliers",
        "updated_at",
        ["2025-01-01", "2025-02-30", "2025-03-01"],
    ),
    jobs.live_weekly_spend: (
        "po_lines",
        live_marts.WEEKLY_SPEND,
        "amount",
        ["9", "1250,50", "1250"],
    ),
    jobs.live_supplier_rejects: (
        "receipts_qc",
        live_marts.SUPPLIER_REJECTS,
        "qty_rejected",
        ["3", "2.5", "2"],
    ),
    jobs.live_supplier_delay: (
        "receipts_qc",
        live_marts.SUPPLIER_DELAY,
        "receipt_date",
        ["2025-03-01", "2025-02-30", "2025-02-01"],
    ),
}


@pytest.mark.parametrize("job", CORRECTIONS)
def test_the_last_good_result_stays_while_a_malformed_record_counts(
    spark, tmp_path, caplog, job
):
    table, result, column, (good, malformed, corrected) = CORRECTIONS[job]
    record = {
        "supplier_id": "S",
        "receipt_id": "R",
        "po_line_id": "L",
        "po_date": "2025-01-01",
    }
    record["promised_delivery_date"] = "2025-01-01"
    folder = write_tables(tmp_path / "in", {"po_lines": [record]})
    out = str(tmp_path / "out")

    def after(value):
        add_file(folder, table, [record | {column: value}])
        return rows(job(spark, folder, out))

    last_good = after(good)
    with pytest.raises(MalformedValueError, match=f"1 counting record.* of {table}"):
        after(malformed)
    assert rows(Layer.at(spark, out, job.__name__).read(result)) == last_good
    assert "shows its last good state" in caplog.text
    assert after(corrected) == rows(query(folder, get_job_sql(job))) != last_good


def test_a_stream_refuses_contracts_other_than_those_it_began_with(spark, tmp_path):
    folder = write_tables(tmp_path / "in", {"po_lines": [{"po_line_id": "L"}]})
    out = str(tmp_path / "out")
    jobs.live_weekly_spend(spark, folder, out)
    add_file(folder, "contracts", [{"contract_id": "C", "status": "Действует"}])
    with pytest.raises(ValueError, match="contracts have changed"):
        jobs.live_weekly_spend(spark, folder, out)


def count_scanned_rows(table):
    """The rows that a plain scan with a filter takes from its files."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric("numOutputRows")
        .value()
    )


def test_a_small_batch_reads_and_rewrites_a_small_part_of_the_history(
    spark, tmp_path, monkeypatch
):
    suppliers = [
        {"supplier_id": f"S{number:06}", "updated_at": "2025-01-01"}
        for number in range(200_000)
    ]
    folder = write_tables(tmp_path / "in", {})
    out = str(tmp_path / "out")
    for half in (suppliers[:100_000], suppliers[100_000:]):
        add_file(folder, "suppliers", half)
        jobs.live_suppliers(spark, folder, out)
    before = Layer.at(spark, out, "live_suppliers").tables["suppliers"].folders
    scanned = []

    def measured_lookup(stored, *args, **options):
        scanned.append(count_scanned_rows(stored))
        return lookup(stored, *args, **options)

    monkeypatch.setattr(joins, "lookup", measured_lookup)
    changed = [
        {"supplier_id": key, "updated_at": "2025-02-02"}
        for key in ("S000007", "S150000", "T")
    ]
    add_file(folder, "suppliers", changed)
    assert (
        jobs.live_suppliers(spark, folder, out)
        .groupBy("updated_at")
        .count()
        .orderBy("count")
        .first()[1]
        == 3
    )
    after = Layer.at(spark, out, "live_suppliers").tables["suppliers"].folders
    assert (
        sum(after.values()) == 200_001
        and sum(after[part] for part in after.keys() - before.keys()) < 25_000
    )
    assert 0 < sum(scanned) < 40_000


def test_the_reject_feed_fails_on_a_malformed_quantity(spark, tmp_path):
    with pytest.raises(MalformedValueError, match="qty_rejected"):
        jobs.rejected_receipts_feed(
            spark, write_tables(tmp_path, {"receipts_qc": [{"qty_rejected": "1.5"}]})
        )


def test_a_running_stream_publishes_after_each_good_batch(spark, tmp_path):
    folder = write_tables(tmp_path / "in", {})
    layer = Layer(spark, tmp_path / "out")
    layer.create_missing(live_marts.SPEND_SCHEMAS)
    step = partial(
        live_marts.update_weekly_spend, raw_contracts=read_raw(spark, folder, CONTRACTS)
    )
    stream = runner.start(
        stream_raw(spark, folder, LINES), layer, step, every="200 milliseconds"
    )
    try:
        for key, amount, total, is_held in [
            ("L1", "1", 1, False),
            ("L2", "2,5", 1, True),
            ("L2", "2", 3, False),
        ]:
            add_file(
                folder,
                "po_lines",
                [{"po_line_id": key, "po_date": "2025-01-01", "amount": amount}],
            )
            stream.processAllAvailable()
            seen = Layer(spark, layer.path)
            assert seen.read(live_marts.WEEKLY_SPEND).first().amount_total == total
            assert (live_marts.WEEKLY_SPEND in seen.notes[HELD_BACK]) == is_held
    finally:
        stream.stop()
