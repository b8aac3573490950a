"""Synthetic departments, suppliers and supplier contracts."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import (
    CONTRACT_EXPIRED,
    CONTRACT_ACTIVE,
    DEPARTMENT_ACTIVE,
    SUPPLIER_ACTIVE,
    SUPPLIER_BLOCKED,
)
from tallyard.functions.draws import RowRandomGenerator
from tallyard.operators.sampling import WeightedChoice, exact_sample_predicate
from tallyard.synthetic import vocabulary as words
from tallyard.synthetic.scenario import Scenario, generate_sequence, format_serial_id

# Suppliers: the unreliable fraction (unlabelled in the extracts), late-order rate ranges by reliability,
# the blocked fraction, and the Pareto shape that gives 80% of orders to 20% of suppliers.
UNRELIABLE_SHARE = 0.2
UNRELIABLE_LATE_RATE = (0.08, 0.12)
RELIABLE_LATE_RATE = (0.005, 0.015)
BLOCKED_SHARE = 0.05
ORDER_WEIGHT_SHAPE = 1.16

# Minimum supplier and contract ages, in days.
MIN_SUPPLIER_AGE = 60
MIN_CONTRACT_AGE = 120

# Contracts: currency weights, agreed lead times and the active fraction. Then, in days: term length,
# minimum and maximum time remaining on an active contract, and time since an expired contract ended.
CURRENCIES = {"RUB": 60, "USD": 20, "CNY": 20}
AGREED_LEAD_DAYS = (7, 10, 14, 21, 30, 45)
IN_FORCE_SHARE = 0.82
TERM_DAYS = (180, 540)
DAYS_LEFT = (30, 360)
MAX_DAYS_LEFT = 365
DAYS_SINCE_END = (1, 360)


def departments(spark: SparkSession, count: int, scenario: Scenario) -> DataFrame:
    """Generate active departments, using the predefined names first and numbered names for the rest."""
    rng = scenario.draws("department", "n")
    predefined_name = F.try_element_at(
        F.lit(list(words.DEPARTMENT_NAMES)), F.col("n").cast("int")
    )
    return generate_sequence(spark, count).select(
        format_serial_id("DEP", "n", 3).alias("dept_id"),
        F.coalesce(
            predefined_name, F.format_string(words.NUMBERED_DEPARTMENT, "n")
        ).alias("dept_name"),
        rng.one_of("plant", words.SITES).alias("plant"),
        format_serial_id(words.COST_CENTER_PREFIX, "n", 4).alias("cost_center"),
        rng.one_of("manager", words.MANAGERS).alias("manager"),
        F.lit(DEPARTMENT_ACTIVE).alias("status"),
    )


def by_reliability(
    unreliable_value: Column | float, reliable_value: Column | float
) -> Column:
    """Return `unreliable_value` where `is_unreliable` is true, and `reliable_value` otherwise."""
    return F.when(F.col("is_unreliable"), unreliable_value).otherwise(reliable_value)


def typical_late_rate() -> Column:
    """Return the mean late-order rate for each row's supplier reliability group."""
    return by_reliability(fmean(UNRELIABLE_LATE_RATE), fmean(RELIABLE_LATE_RATE))


def mark_unreliable(df: DataFrame, scenario: Scenario) -> DataFrame:
    """Add `is_unreliable`, true for all rows of an exact-size random sample of the suppliers in `df`.

    `df` is scanned several times, so it should be materialized or cheap to compute.
    """
    sample_key = scenario.draws("supplier", "supplier_id").ticket("unreliable")
    supplier_ids = df.select("supplier_id").dropna().distinct()
    in_sample = exact_sample_predicate(
        supplier_ids, sample_key, lambda count: round(count * UNRELIABLE_SHARE)
    )
    return df.withColumn("is_unreliable", F.isnotnull("supplier_id") & in_sample)


def with_order_weight(suppliers: DataFrame, scenario: Scenario) -> DataFrame:
    """Add the Pareto-distributed `order_weight` used to sample suppliers for contracts and orders."""
    weight = scenario.draws("supplier", "supplier_id").pareto(
        "weight", ORDER_WEIGHT_SHAPE
    )
    return suppliers.withColumn("order_weight", weight)


def _random_company_name(rng: RowRandomGenerator) -> Column:
    syllables = [
        rng.one_of(f"syllable {index}", words.NAME_SYLLABLES)
        for index in range(words.SYLLABLES_PER_NAME)
    ]
    name = F.initcap(F.concat(*syllables, rng.one_of("ending", words.NAME_ENDINGS)))
    return F.concat(
        rng.one_of("form", words.LEGAL_FORMS), F.lit(' "'), name, F.lit('"')
    )


def suppliers(spark: SparkSession, count: int, scenario: Scenario) -> DataFrame:
    """Generate suppliers, appending the internal `is_unreliable`, `late_order_rate` and `order_weight` columns."""
    rng = scenario.draws("supplier", "supplier_id")
    created_at = scenario.past_day(rng, "created", MIN_SUPPLIER_AGE)
    late_rate = by_reliability(
        rng.uniform("late", *UNRELIABLE_LATE_RATE),
        rng.uniform("late", *RELIABLE_LATE_RATE),
    )
    supplier_ids = generate_sequence(spark, count).select(
        format_serial_id("SUP", "n", 5).alias("supplier_id")
    )
    suppliers_df = mark_unreliable(supplier_ids, scenario).select(
        "supplier_id",
        _random_company_name(rng).alias("supplier_name"),
        rng.digits("inn", 10).alias("inn"),
        rng.digits("kpp", 9).alias("kpp"),
        rng.digits("ogrn", 13).alias("ogrn"),
        rng.one_of("region", words.REGIONS).alias("region"),
        rng.one_of("city", words.CITIES).alias("city"),
        F.when(rng.chance("blocked", BLOCKED_SHARE), SUPPLIER_BLOCKED)
        .otherwise(SUPPLIER_ACTIVE)
        .alias("status"),
        rng.one_of("terms", words.PAYMENT_TERMS).alias("payment_terms"),
        created_at.alias("created_at"),
        F.date_add(
            created_at,
            rng.integer("updated", 0, F.datediff(scenario.today, created_at)),
        ).alias("updated_at"),
        "is_unreliable",
        late_rate.alias("late_order_rate"),
    )
    return with_order_weight(suppliers_df, scenario)


def build_supplier_sampler(suppliers: DataFrame, *columns: str) -> WeightedChoice:
    """Build a sampler for `supplier_id` and `columns`, weighted by `order_weight` rounded to three decimal places."""
    weight = F.round(F.col("order_weight") * 1000).cast("bigint").alias("weight")
    return WeightedChoice(
        suppliers.select("supplier_id", *columns, weight), "supplier_id", "weight"
    )


def contracts(
    spark: SparkSession,
    count: int,
    supplier_sampler: WeightedChoice,
    scenario: Scenario,
) -> DataFrame:
    """Generate contracts with their supplier's `payment_terms` and end dates consistent with their status."""
    rng = scenario.draws("contract", "n")
    today = scenario.today
    start_date = scenario.past_day(rng, "start", MIN_CONTRACT_AGE)
    term_end = start_date + rng.integer("term", *TERM_DAYS)
    is_active = rng.chance("in force", IN_FORCE_SHARE)
    active_end_date = F.least(
        F.greatest(term_end, today + rng.integer("left", *DAYS_LEFT)),
        today + MAX_DAYS_LEFT,
    )
    expired_end_date = F.least(term_end, today - rng.integer("ago", *DAYS_SINCE_END))
    return supplier_sampler.assign(
        generate_sequence(spark, count), rng.ticket("supplier")
    ).select(
        format_serial_id("CTR", "n", 6).alias("contract_id"),
        "supplier_id",
        F.format_string(
            words.CONTRACT_NUMBER, F.year(start_date), rng.digits("number", 5)
        ).alias("contract_no"),
        rng.one_of("category", words.CATEGORIES).alias("category"),
        rng.weighted("currency", CURRENCIES).alias("currency"),
        rng.one_of("lead time", AGREED_LEAD_DAYS).alias("agreed_lead_time_days"),
        "payment_terms",
        start_date.alias("start_date"),
        F.when(is_active, active_end_date)
        .otherwise(expired_end_date)
        .alias("end_date"),
        F.when(is_active, CONTRACT_ACTIVE).otherwise(CONTRACT_EXPIRED).alias("status"),
    )
