"""Large-table code paths match the small-table results while avoiding a shuffle for most rows."""

import gzip
from datetime import date

import pytest

from tallyard.crosscheck import get_job_sql
from tallyard.entities import LINES, TEXT, Entity
from tallyard.errors import MalformedValueError
from tallyard.operators import sieve
from tallyard.plans import jobs
from tallyard.plans.inputs import RawTables
from tallyard.session import parts_unsorted
from tallyard.sources.csv_reader import read_csv
from tallyard.sources.csv_writer import write_csv
from tallyard.storage.scratch import create_local_df
from tests.shuffles import (
    LINE_COUNT,
    NAME_BYTES,
    measure_shuffle_bytes,
    make_wide_lines,
)
from tests.support import assert_same_table, query, rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large", "as_on_a_cluster")


@pytest.mark.parametrize("job", [jobs.clean_lines, jobs.upsert_lines])
def test_most_lines_are_written_without_shuffle(spark, tmp_path, job):
    tables = {
        "po_lines": make_wide_lines(),
        "contracts": [{"contract_id": "C", "status": "Действует"}],
        "po_line_updates": [{"po_line_id": "L7", "extract_date": date(2026, 1, 1)}],
    }
    input_dir = write_tables(tmp_path, tables)
    result_rows = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: result_rows.extend(rows(job(spark, input_dir)))
        )
        < LINE_COUNT * NAME_BYTES / 5
    )
    assert len(result_rows) == LINE_COUNT


@pytest.mark.parametrize("words", [2, sieve.WORDS], ids=["overfull", "roomy"])
@pytest.mark.parametrize("job", [jobs.clean_lines, jobs.upsert_lines])
def test_filter_false_positives_do_not_affect_results(
    spark, odd_dir, monkeypatch, job, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    assert_same_table(
        job(spark, odd_dir).drop("load_dttm"), query(odd_dir, get_job_sql(job))
    )


def test_dropped_duplicates_are_not_parsed_even_with_downstream_filter(spark, tmp_path):
    # Synthetic test data with deliberately malformed values.
    lines = [
        {"po_id": "P1", "po_line_id": None, "amount": "5"},
        {"po_id": "P2", "po_line_id": None, "amount": "5,00"},
        {"po_id": "P3", "po_line_id": "1", "amount": "7", "qty_ordered": "1.5"},
    ]
    input_dir = write_tables(tmp_path / "raw tables", {"po_lines": lines})
    cleaned_df = RawTables(spark, input_dir).cleaned(LINES)
    assert sorted(rows(cleaned_df.filter("amount > 1").select("po_id"))) == [
        ("P1",),
        ("P3",),
    ]
    with pytest.raises(MalformedValueError, match="qty_ordered"):
        jobs.clean_lines(spark, input_dir)


def test_concurrent_writers_are_enabled_only_inside_context_manager(spark, settings):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    settings({config_key: "0"})
    with parts_unsorted(spark):
        assert spark.conf.get(config_key) == "4"
    assert spark.conf.get(config_key) == "0"


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
def test_compressed_extracts_round_trip(spark, tmp_path, encoding):
    # In UTF-16, the synthetic second value contains bytes that look like a line terminator.
    entity = Entity("pairs", "a", {"a": TEXT, "b": TEXT})
    record = ("x\ny", "ĀਅĀ")
    df = create_local_df(spark, [record], entity.raw_schema)
    output_dir = tmp_path / "pairs.csv"
    write_csv(df, str(output_dir), entity, encoding=encoding, compression="gzip")
    content = b"".join(
        gzip.decompress(part_file.read_bytes())
        for part_file in output_dir.glob("part-*")
    )
    assert content.decode(encoding) == 'a,b\r\n"x\ny",ĀਅĀ\r\n'
    assert rows(read_csv(spark, str(output_dir), entity, encoding=encoding)) == [record]
