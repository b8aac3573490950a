"""Test the physical plan properties needed to scale to large and skewed tables."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyard.entities import ENTITIES, LINES, RECEIPTS
from tallyard.matching.names import find_similar_names
from tallyard.operators.expansion import repeat_rows
from tallyard.operators.joins import lookup
from tallyard.plans import marts, staging
from tallyard.plans.cleaning import STANDARD_RULES, build_cleaned_table
from tallyard.plans.inputs import RawTables
from tallyard.plans.jobs import load_landed_drops
from tallyard.storage.scratch import create_local_df
from tests.support import row_multiset

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_shuffle_keys(df):
    """Return the first key column of each hash-partitioned shuffle in the plan, sorted by name."""
    return sorted(
        re.findall(
            r"Exchange hashpartitioning\((?:coalesce\()?(\w+)#", get_query_plan(df)
        )
    )


def test_partial_deduplication_runs_before_shuffle(spark, odd_dir):
    plan = get_query_plan(RawTables(spark, odd_dir).cleaned(LINES))
    assert re.search(
        r"Exchange hashpartitioning\(po_line_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_unused_trailing_columns_are_pruned(spark, odd_dir):
    plan = get_query_plan(RawTables(spark, odd_dir).cleaned(LINES, through="po_date"))
    assert "ReadSchema: struct<po_id:string,po_line_id:string,po_date:string>" in plan


def test_delay_mart_shuffles_full_lines_only_for_deduplication(spark, odd_dir):
    tables = RawTables(spark, odd_dir)
    mart_df = marts.supplier_delay(tables.counted_lines(), tables.cleaned(RECEIPTS))
    # One of the two shuffles is on the receipts side.
    assert get_shuffle_keys(mart_df).count("po_line_id") == 2
    assert re.search(
        r"HashAggregate\(keys=\[contract_id#\d+, supplier_id#\d+\], functions=\[partial_",
        get_query_plan(mart_df),
    )


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key", "xxhash64(id) AS id"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key").filter(
        "id <> count"
    )
    rows_per_task = row_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_task.total() == 90_000 and max(rows_per_task.values()) < 15_000


def test_repeat_rows_distributes_high_fanout_across_tasks(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    repeated_df = repeat_rows(
        spark.range(2000, numPartitions=1).withColumn("copies", F.lit(4200)), "copies"
    )
    rows_per_task = [
        row["count"]
        for row in repeated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 8_400_000 and max(rows_per_task) < 840_000


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_cleaned_lines_are_deduplicated_once(spark, request, tables):
    read_staged = RawTables(spark, request.getfixturevalue(tables)).raw
    lines_df = build_cleaned_table(
        LINES, read_staged, STANDARD_RULES, datetime(2026, 1, 1)
    )
    assert get_query_plan(lines_df).count(
        "Window [row_number"
    ) == 1 and "po_id" not in get_shuffle_keys(lines_df)


def test_landed_files_are_parsed_once_per_entity_across_drops(
    spark, odd_dir, monkeypatch
):
    scans, read_records = [], staging.read_records
    monkeypatch.setattr(
        staging,
        "read_records",
        lambda *args: scans.append(args[1]) or read_records(*args),
    )
    assert load_landed_drops(spark, odd_dir).filter(
        "outcome = 'loaded'"
    ).count() > 2 * len(ENTITIES)
    assert len(scans) == len(set(scans))


def test_name_matching_avoids_pair_explosion_on_repeated_characters(spark):
    # Comparing every pair of character positions in these names would take over ten billion steps.
    suppliers = [("A", "я" * 100_000, None), ("B", "я" * 100_001, None)]
    result_df = find_similar_names(
        create_local_df(
            spark, suppliers, "supplier_id string, supplier_name string, inn string"
        )
    )
    assert row_multiset(result_df) == {("A", "B", 1, False): 1}
