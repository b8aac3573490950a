"""Tests for parsing, exact ratios and random value generation."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyard.entities import DATE, INT, KEY, MONEY, TEXT
from tallyard.errors import MalformedValueError, data_errors
from tallyard.functions.draws import RowRandomGenerator
from tallyard.functions.measures import days_late, mean, percent, week_start_of
from tallyard.functions.parsing import is_malformed, parse
from tallyard.storage.scratch import create_local_df
from tests.support import rows

WELL_FORMED = {
    KEY: {" a ": " a ", "": "", None: None},
    TEXT: {
        "  a b ": "a b",
        "   ": None,
        "": None,
        "\ta\xa0": "\ta\xa0",
        "007": "007",
        None: None,
    },
    DATE: {
        "2025-03-07": date(2025, 3, 7),
        " 2024-2-29 ": date(2024, 2, 29),
        "0001-1-1": date.min,
        None: None,
    },
    INT: {
        " 12 ": 12,
        "+007": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
        None: None,
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "+3": Decimal(3),
        "0.004" + "9" * 60: Decimal(0),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        None: None,
    },
}
MALFORMED_VALUES = {
    DATE: [
        "",
        " ",
        "2025",
        "2025-03",
        "2025-02-30",
        "31.12.2025",
        "2025-03-07 x",
        "2025-03-07\n",
        "0000-01-01",
    ],
    INT: ["", "1.5", "1.0", "2147483648", "1 2", "\t1", "١٢", "+", "0x1"],
    MONEY: ["", "1250,50", "1e3", ".5", "5.", "NaN", "9999999999999999.995", "1" * 50],
}


def create_raw_df(spark, values):
    return create_local_df(spark, [[value] for value in values], "raw string")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", WELL_FORMED)
def test_parses_well_formed_values(spark, settings, kind, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(
            rows(
                create_raw_df(spark, WELL_FORMED[kind]).select(
                    "raw", parse("raw", kind)
                )
            )
        )
        == WELL_FORMED[kind]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", MALFORMED_VALUES)
def test_detects_and_rejects_malformed_values(spark, settings, kind, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    raw_df = create_raw_df(spark, [*WELL_FORMED[kind], *MALFORMED_VALUES[kind]])
    assert [
        raw for (raw,) in rows(raw_df.where(is_malformed("raw", kind)))
    ] == MALFORMED_VALUES[kind]
    with pytest.raises(
        MalformedValueError, match=f"raw is not a valid {kind.value}: <>"
    ), data_errors():
        raw_df.select(parse("raw", kind)).collect()


def test_unrelated_error_is_not_reported_as_malformed_value(spark):
    with pytest.raises(AnalysisException), data_errors():
        create_raw_df(spark, ["1"]).select(parse("raw", INT)).select("no_such_column")


def round_half_up(ratio):
    return Decimal(math.floor(abs(ratio) * 100 + Fraction(1, 2))).scaleb(-2) * (
        -1 if ratio < 0 else 1
    )


cents_strategy = st.one_of(st.integers(-300, 300), st.integers(-(10**13), 10**13))


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.tuples(cents_strategy, cents_strategy), min_size=100, max_size=200))
@example(
    [
        (20100, 20000),
        (-20100, 20000),
        (49_999_999_999, 10**15),
        (1, 20000),
        (-1, 20000),
        (5, 0),
    ]
)
def test_ratios_are_exact_and_rounded_once(spark, pairs):
    amounts = [[Decimal(cents).scaleb(-2) for cents in pair] for pair in pairs]
    df = create_local_df(spark, amounts, "a decimal(28,2), b decimal(28,2)")
    expected = [
        (
            (round_half_up(Fraction(100 * a, b)), round_half_up(Fraction(a, b)))
            if b
            else (None, None)
        )
        for a, b in pairs
    ]
    assert rows(df.select(percent("a", "b"), mean("a", "b"))) == expected


def test_days_late_is_zero_for_early_deliveries_and_null_dates(spark):
    promised_date = date(2025, 1, 10)
    date_pairs = [
        (date(2025, 1, 13), promised_date),
        (date(2025, 1, 1), promised_date),
        (None, promised_date),
        (promised_date, None),
    ]
    df = create_local_df(spark, date_pairs, "delivered date, promised date")
    assert rows(df.select(days_late("delivered", "promised"))) == [
        (3,),
        (0,),
        (0,),
        (0,),
    ]


def test_weeks_start_on_monday(spark):
    dates_df = create_local_df(
        spark,
        [[date(2025, 12, 28)], [date(2025, 12, 29)], [date(2026, 1, 1)]],
        "day date",
    )
    assert [
        monday.day for (monday,) in rows(dates_df.select(week_start_of("day")))
    ] == [22, 29, 29]


def test_random_values_depend_only_on_seed_label_and_row(spark):
    def generate_values(seed, label, num_partitions):
        return rows(
            spark.range(100, numPartitions=num_partitions).select(
                RowRandomGenerator(seed, "row", ("id",)).ticket(label)
            )
        )

    assert generate_values(1, "a", 1) == generate_values(1, "a", 7)
    assert (
        len(
            {
                *generate_values(1, "a", 1),
                *generate_values(2, "a", 1),
                *generate_values(1, "b", 1),
            }
        )
        == 300
    )


def test_random_values_match_distributions_and_are_uncorrelated(spark):
    rng = RowRandomGenerator(42, "row", ("id",))
    columns = {
        "die": rng.integer("die", 1, 6),
        "uniform": rng.uniform("uniform", 2, 4),
        "normal": F.log(rng.log_normal("normal", 5, 1.2)),
        "exponential": F.log(rng.pareto("pareto", 2)),
        "weighted": rng.weighted("weighted", {0: 3, 1: 1}),
    }
    sample_df = (
        spark.range(100_000).withColumns(columns).drop("id").toArrow().to_pandas()
    )
    assert sorted(sample_df.die.unique()) == [1, 2, 3, 4, 5, 6]
    assert list(sample_df.mean()) == pytest.approx([3.5, 3, 5, 0.5, 0.25], abs=0.025)
    assert list(sample_df.var()) == pytest.approx(
        [35 / 12, 1 / 3, 1.44, 0.25, 3 / 16], rel=0.04
    )
    assert (sample_df.corr().abs() > 0.015).sum().sum() == len(columns)
