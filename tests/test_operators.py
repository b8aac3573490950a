"""Test the relational operators against plain Python on skewed data where a third of the rows share one key."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallyard.operators import expansion, pairs, sampling
from tallyard.operators.components import connected_components
from tallyard.operators.joins import lookup, lookup_as_of
from tallyard.operators.medians import lower_medians
from tallyard.operators.pairs import JoinSide, tiled_join
from tallyard.operators.running import BLOCK_COLUMN, BlockedWindow
from tallyard.operators.sampling import WeightedChoice, exact_sample_predicate
from tallyard.storage.scratch import create_local_df, materialize
from tests.support import assert_frequencies, row_multiset, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_skewed_keys(count):
    rng = random.Random(count)
    return [
        rng.choice(["hot", "hot", None, "", f"k{n % 30}", f"k{n % 300}"])
        for n in range(count)
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_blocked_window_carries_running_aggregates_across_blocks(spark, by):
    records = [
        (key, n, None if n % 7 == 0 else n * 37 % 101 - 50)
        for n, key in enumerate(generate_skewed_keys(900))
    ]
    window = BlockedWindow(by=by, order=[F.desc("n")])
    blocked_df = window.cut(
        create_local_df(spark, records, "key string, n int, value int")
    )
    assert blocked_df.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count() > 1

    preceding_values, expected = defaultdict(list), []
    for key, n, value in reversed(records):
        values = preceding_values[key if by else None]
        expected.append((n, sum(values), max(values, default=None)))
        values += [] if value is None else [value]
    result_df = window.max_before(
        window.sum_before(blocked_df, total="value"), peak="value"
    )
    assert row_multiset(result_df.select("n", "total", "peak")) == Counter(expected)


@pytest.mark.parametrize(
    ("match_nulls", "null_label"), [(False, None), (True, "for null")]
)
def test_lookup_distinguishes_null_and_empty_join_keys(spark, match_nulls, null_label):
    keys_df = create_local_df(spark, [[None], [""], ["a"], ["b"]], "key string")
    labels_df = create_local_df(
        spark,
        [(None, "for null"), ("", "for empty"), ("a", "for a")],
        "key string, label string",
    )
    result = dict(rows(lookup(keys_df, labels_df, "key", match_nulls=match_nulls)))
    assert result == {None: null_label, "": "for empty", "a": "for a", "b": None}


def test_lookup_as_of_returns_version_effective_on_date(spark):
    history = [("a", 2, "old"), ("a", 5, None), ("a", None, "never")]
    versions_df = create_local_df(spark, history, "key string, since int, v string")
    events_df = create_local_df(
        spark,
        [("a", day) for day in (1, 2, 4, 4, 5, None)] + [("b", 9)],
        "key string, day int",
    )
    result_df = lookup_as_of(events_df, versions_df, "key", "day", "since").select(
        "day", "since", "v"
    )
    assert row_multiset(result_df) == Counter(
        [(2, 2, "old"), (4, 2, "old"), (4, 2, "old"), (5, 5, None)]
    )


def test_medians_are_exact_for_close_and_tied_values(spark):
    rng = random.Random(1)
    records = [
        (
            key,
            Decimal(
                rng.choice(
                    [
                        0,
                        -5,
                        1,
                        10**17,
                        10**6 + rng.randrange(40),
                        10**6 + rng.randrange(4000),
                    ]
                )
            )
            / 100,
        )
        for key in generate_skewed_keys(2000)
    ]
    groups = defaultdict(list)
    for key, price in records:
        if key is not None and price > 0:
            groups[key].append(price)
    medians_df = lower_medians(
        create_local_df(spark, records, "key string, price decimal(18,2)"),
        "key",
        "price",
    )
    assert row_multiset(medians_df) == Counter(
        (key, len(prices), median_low(prices)) for key, prices in groups.items()
    )


def test_tiled_join_emits_each_pair_once_and_distributes_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 8)
    sizes = {"large": (60, 30), "small": (1, 2)}
    left, right = (
        JoinSide(
            create_local_df(
                spark,
                [
                    (key, n, *row_counts)
                    for key, row_counts in sizes.items()
                    for n in range(row_counts[side])
                ],
                f"key string, {name} int, a_rows int, b_rows int",
            ),
            name,
            f"{name}_rows",
        )
        for side, name in enumerate("ab")
    )
    joined = rows(
        tiled_join(left, right, ["key"]).select("key", "a", "b", F.spark_partition_id())
    )
    expected = [
        (key, a, b)
        for key, (a_rows, b_rows) in sizes.items()
        for a in range(a_rows)
        for b in range(b_rows)
    ]
    assert Counter(pair[:3] for pair in joined) == Counter(expected)
    assert max(Counter(pair[3] for pair in joined).values()) < len(expected) / 3


def test_repeat_rows_is_exact_at_chunk_boundaries(spark):
    repeat_counts = [
        1,
        2,
        expansion.RANGE_CHUNK_SIZE,
        expansion.RANGE_CHUNK_SIZE + 1,
        3 * expansion.RANGE_CHUNK_SIZE,
    ]
    repeated_df = expansion.repeat_rows(
        create_local_df(
            spark, [(n, n) for n in repeat_counts], "id int, copies bigint"
        ),
        "copies",
    )
    assert row_multiset(repeated_df) == {(n,): n for n in repeat_counts}


def test_repartitions_only_when_most_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        materialize(spark.range(100_000, numPartitions=num_files))
        for num_files in (1, cores)
    )
    assert expansion.on_all_cores(multi_file_df, "id") is multi_file_df
    rows_per_task = row_multiset(
        expansion.on_all_cores(single_file_df, "id").select(F.spark_partition_id())
    )
    assert rows_per_task.total() == 100_000 and len(rows_per_task) >= min(cores, 10) / 2


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, spoke) for spoke in range(1000, 1100)),
        (7000, 7000),
        (8000, None),
    ]
    result = dict(
        rows(
            connected_components(
                create_local_df(spark, edges * 2, "a int, b int"), "a", "b"
            )
        )
    )
    assert result == dict.fromkeys(chain, 0) | dict.fromkeys(
        [2000, *range(1000, 1100)], 1000
    )


@pytest.mark.parametrize("size", [0, 1, 333, 1000])
def test_exact_sample_selects_smallest_hashes(spark, monkeypatch, size):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    df = spark.range(1000).withColumn("lot", F.xxhash64("id"))
    sampled_df = df.filter(exact_sample_predicate(df, F.col("lot"), lambda _: size))
    assert (
        sorted(rows(sampled_df.select("lot"))) == sorted(rows(df.select("lot")))[:size]
    )


def test_exact_sample_raises_on_oversized_sample_or_tied_hashes(spark):
    with pytest.raises(ValueError, match="11 of 10"):
        exact_sample_predicate(
            spark.range(10), F.xxhash64("id"), lambda count: count + 1
        )
    with pytest.raises(ValueError, match="same ticket"):
        exact_sample_predicate(
            spark.range(10), F.xxhash64(F.lit(1)), lambda count: count // 2
        )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1, "b": 2, "c": 0, "d": 4},
        {"whale": 900, **{f"k{n}": 1 for n in range(99)}},
    ],
)
def test_weighted_choice_frequencies_match_weights(spark, weights):
    sampler = WeightedChoice(
        create_local_df(spark, list(weights.items()), "key string, weight bigint"),
        "key",
        "weight",
    )
    sampled_keys = [
        key for _, key in rows(sampler.assign(spark.range(60_000), F.xxhash64("id")))
    ]
    assert len(sampled_keys) == 60_000
    assert_frequencies(sampled_keys, weights)


def test_weighted_choice_assigns_null_when_all_weights_are_zero(spark):
    sampler = WeightedChoice(
        create_local_df(spark, [("a", 0)], "key string, weight bigint"), "key", "weight"
    )
    assert rows(sampler.assign(spark.range(1), F.xxhash64("id"))) == [(0, None)]
