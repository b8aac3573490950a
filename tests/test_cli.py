"""End-to-end CLI tests, from synthetic extracts to a saved report."""

import pytest

from tallyard.cli import main
from tallyard.registry import get_all_jobs
from tests.worked_example import write_extracts

pytestmark = pytest.mark.usefixtures("spark")


def test_generate_refresh_resume_query_and_report(spark, tmp_path, capsys):
    extracts_dir, warehouse_dir, report_dir = (
        str(tmp_path / name) for name in ("my extracts", "my warehouse", "report")
    )
    assert (
        main(
            [
                "generate",
                extracts_dir,
                "--suppliers=9",
                "--contracts=20",
                "--lines=777",
                "--receipts=900",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "refresh",
                extracts_dir,
                warehouse_dir,
                "--stop-after=stg",
                "--count-lines-once",
            ]
        )
        == 0
    )
    assert main(["resume", warehouse_dir]) == 0
    assert "dm_q3_no_contract_depts" in capsys.readouterr().out

    counts_sql = "SELECT (SELECT count(*) FROM dds.po_lines) || '/' || count(*) AS counts FROM dm.dm_q3_contract_share"
    assert main(["sql", warehouse_dir, counts_sql]) == 0
    assert "777/3" in capsys.readouterr().out

    assert (
        main(
            [
                "run",
                "daily_backlog",
                warehouse_dir,
                "--since=2025-06-01",
                "--as-of=2025-06-30",
                "--save",
                report_dir,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(report_dir).select("backlog_date").distinct().count() == 30
    )


def test_every_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_reports_malformed_data_and_invalid_arguments(tmp_path, capsys):
    # A synthetic extract, deliberately corrupted with an unterminated quote.
    extracts_dir = write_extracts(tmp_path / "extracts", suppliers='header\n"open')
    assert main(["refresh", extracts_dir, str(tmp_path / "warehouse")]) == 1
    assert "suppliers.csv ends inside quotes" in capsys.readouterr().err
    assert main(["run", "abc_classes", extracts_dir, "--as-of=2025-01-01"]) == 1
    assert "does not take as_of" in capsys.readouterr().err


def test_reports_missing_table_and_reversed_date_range(odd_dir, tmp_path, capsys):
    assert main(["run", "abc_classes", str(tmp_path)]) == 1
    assert "po_lines.parquet" in capsys.readouterr().err
    assert main(["run", "daily_backlog", odd_dir, "--as-of=2023-01-01"]) == 1
    assert "ends before it starts" in capsys.readouterr().err
