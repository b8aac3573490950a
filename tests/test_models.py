"""Test the models against exact solutions, simple baselines on held-out rows, and synthetic ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyard.entities import CONTRACTS, LINES, RECEIPTS, SUPPLIERS
from tallyard.models import (
    anomalies,
    delivery_risk,
    demand,
    jobs,
    recommendations,
    regression,
)
from tallyard.plans.inputs import RawTables
from tallyard.registry import get_package_jobs
from tests.support import (
    assert_same_table,
    to_pandas_df,
    query_to_pandas,
    rows,
    write_tables,
)

CUTOFF_DATE = "2025-07-01"

LINE_OUTCOMES_SQL = f"""
    SELECT po_line_id, supplier_id, po_date >= '{CUTOFF_DATE}' AS is_scored,
           max(receipt_date) FILTER (po_date >= '{CUTOFF_DATE}' OR receipt_date < '{CUTOFF_DATE}') - po_date AS lead_days,
           promised_delivery_date - po_date AS promise, (lead_days > promise)::DOUBLE AS outcome
    FROM typed_lines LEFT JOIN clean_receipts USING (po_line_id)
    WHERE po_line_id IS NOT NULL AND promised_delivery_date - po_date IS NOT NULL
    GROUP BY po_line_id, supplier_id, po_date, promised_delivery_date"""

RECEIPT_OUTCOMES_SQL = f"""
    SELECT receipt_id, supplier_id, receipt_date >= '{CUTOFF_DATE}' AS is_scored, is_rejected::DOUBLE AS outcome
    FROM clean_receipts JOIN typed_lines USING (po_line_id)
    WHERE receipt_id IS NOT NULL AND receipt_date IS NOT NULL"""


def assign_line_ids(records):
    return [{"po_line_id": f"L{n}", **record} for n, record in enumerate(records)]


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.late_delivery_risk, LINE_OUTCOMES_SQL),
        (jobs.reject_risk, RECEIPT_OUTCOMES_SQL),
    ],
    ids=["late", "reject"],
)
def test_risk_models_beat_mean_baseline_and_match_supplier_baseline_auc(
    spark, large_sample_dir, job, statement
):
    actuals = query_to_pandas(large_sample_dir, statement)
    predictions = to_pandas_df(job(spark, large_sample_dir))
    scored = predictions.merge(actuals[actuals.is_scored])
    assert len(predictions) == len(scored) == actuals.is_scored.sum()
    assert predictions.iloc[:, 2].between(0, 1).all()

    train = actuals[~actuals.is_scored].dropna(subset="outcome")
    scored = scored.dropna(subset="outcome")
    risk = scored.iloc[:, 2]
    by_supplier = train.groupby("supplier_id").outcome
    supplier_baseline = scored.supplier_id.map(
        (by_supplier.sum() + 1) / (by_supplier.size() + 10)
    ).fillna(0.1)
    assert ((risk - scored.outcome) ** 2).mean() < (
        (train.outcome.mean() - scored.outcome) ** 2
    ).mean()
    assert (
        compute_roc_auc(risk, scored.outcome)
        >= compute_roc_auc(supplier_baseline, scored.outcome) - 0.02
    )


def test_lead_time_model_beats_promised_days_baseline(spark, large_sample_dir):
    actuals = query_to_pandas(large_sample_dir, LINE_OUTCOMES_SQL)
    predictions = to_pandas_df(jobs.lead_times(spark, large_sample_dir))
    scored = predictions.merge(actuals[actuals.is_scored])
    assert len(predictions) == len(scored) == actuals.is_scored.sum()
    assert (scored.promised_days == scored.promise).all() and (
        scored.predicted_days >= 0
    ).all()
    scored = scored[scored.lead_days.between(0, 180)]
    mse = (
        scored[["predicted_days", "promised_days"]]
        .sub(scored.lead_days, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_days <= 0.97 * mse.promised_days


@pytest.mark.parametrize(
    "model",
    [
        delivery_risk.late_delivery_risk,
        delivery_risk.lead_times,
        delivery_risk.reject_risk,
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(spark, sample_dir, model):
    tables = RawTables(spark, sample_dir)
    lines_df = tables.cleaned(LINES)
    receipts_df = tables.cleaned(RECEIPTS)
    is_holdout = F.col("receipt_date") >= jobs.RISK_CUTOFF
    if model is delivery_risk.reject_risk:
        masked_df = receipts_df.withColumn(
            "qty_rejected", F.when(is_holdout, 9).otherwise(F.col("qty_rejected"))
        )
    else:
        masked_df = receipts_df.where(~is_holdout)
    result_df = model(
        lines_df.drop("po_status"),
        masked_df.drop("qty_accepted", "reject_reason"),
        jobs.RISK_CUTOFF,
    )
    assert_same_table(result_df, model(lines_df, receipts_df, jobs.RISK_CUTOFF))


@pytest.mark.parametrize("job", [jobs.late_delivery_risk, jobs.lead_times])
def test_training_set_includes_all_pre_cutoff_lines_with_receipts(
    spark, odd_dir, monkeypatch, job
):
    training_labels = []
    original_fit = regression.GeneralizedLinearRegression.fit

    def spy_fit(estimator, train_df):
        training_labels.extend(
            to_pandas_df(train_df.where("weight > 0").select("outcome")).outcome
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(regression.GeneralizedLinearRegression, "fit", spy_fit)
    job(spark, odd_dir)
    train = (
        query_to_pandas(odd_dir, LINE_OUTCOMES_SQL)
        .query("not is_scored")
        .dropna(subset="outcome")
    )
    assert sorted(training_labels) == sorted(
        train.lead_days - train.promise if job is jobs.lead_times else train.outcome
    )


def test_prediction_confidence_grows_smoothly_with_sample_size(spark, tmp_path):
    def predict_risks(sample_size):
        training_dates = {
            "po_date": "2025-01-01",
            "promised_delivery_date": "2025-01-10",
        }
        scoring_dates = {
            "po_date": "2026-01-01",
            "promised_delivery_date": "2026-01-10",
        }
        lines = [
            training_dates | {"supplier_id": ("late", "punctual")[n % 2]}
            for n in range(sample_size)
        ]
        lines = assign_line_ids(
            [
                *lines,
                scoring_dates | {"supplier_id": "late"},
                scoring_dates | {"supplier_id": "punctual"},
            ]
        )
        receipt_dates = ("2025-01-20", "2025-01-09")
        receipts = [
            {
                "receipt_id": f"R{n}",
                "po_line_id": f"L{n}",
                "receipt_date": receipt_dates[n % 2],
            }
            for n in range(sample_size)
        ]
        input_dir = write_tables(
            tmp_path / str(sample_size), {"po_lines": lines, "receipts_qc": receipts}
        )
        return list(
            to_pandas_df(jobs.late_delivery_risk(spark, input_dir))
            .sort_values("supplier_id")
            .late_probability
        )

    assert all(0.3 < risk < 0.7 for risk in predict_risks(2))
    late_risk, punctual_risk = predict_risks(49)
    assert (
        late_risk > 0.75
        and punctual_risk < 0.25
        and predict_risks(50) == pytest.approx([late_risk, punctual_risk], abs=0.03)
    )


def test_forecast_is_robust_to_missing_week_in_prior_year(spark):
    first_week = jobs.FIRST_FORECAST_WEEK
    weeks_df = spark.range(-100, 0).selectExpr(
        "int(id) AS week", "explode(sequence(1, IF(pmod(id, 52) < 20, 900, 300)))"
    )
    lines_df = weeks_df.withColumns(
        {
            "category": F.lit("c"),
            "po_date": F.date_add(F.lit(first_week), F.col("week") * 7),
        }
    )
    baseline_total, total_with_gap = (
        to_pandas_df(
            demand.forecast_category_demand(df, first_week)
        ).forecast_lines.sum()
        for df in (lines_df, lines_df.where("week != -60"))
    )
    assert baseline_total > 2 * 13 * 300 and total_with_gap == pytest.approx(
        baseline_total, rel=0.04
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_price_effects_match_closed_form_ridge_solution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    log_prices_sql = "SELECT supplier_id, item_id, ln(unit_price) AS y FROM typed_lines WHERE unit_price > 0"
    lines = query_to_pandas(input_dir, log_prices_sql).dropna()
    supplier_dummies = pd.get_dummies(lines.supplier_id, dtype=float)
    design = np.hstack([supplier_dummies, pd.get_dummies(lines.item_id, dtype=float)])
    penalty = np.diag(10.0 * (np.arange(design.shape[1]) < supplier_dummies.shape[1]))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ lines.y)[
        : supplier_dummies.shape[1]
    ]
    result = (
        to_pandas_df(jobs.supplier_price_effects(spark, input_dir))
        .set_index("supplier_id")
        .sort_index()
    )
    assert dict(result.line_count) == dict(supplier_dummies.sum())
    assert list(result.price_factor) == pytest.approx(list(np.exp(effects)), rel=0.005)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_mixture_model_matches_twenty_reference_em_iterations(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts_sql = "SELECT supplier_id, sum(lines_total)::INT AS n, sum(lines_delayed)::INT AS x FROM delay_trend GROUP BY 1"
    counts = query_to_pandas(input_dir, counts_sql).sort_values("supplier_id")
    n = counts.n
    x = counts.x
    w = 0.2
    p = 0.10
    q = 0.01
    for _ in range(21):
        log_odds = (
            np.log(w / (1 - w))
            + x * np.log(p / q)
            + (n - x) * np.log((1 - p) / (1 - q))
        )
        m = (1 + np.tanh(log_odds / 2)) / 2
        w = (m.sum() + 1) / (len(m) + 2)
        p = (m @ x + 1) / (m @ n + 2)
        q = ((1 - m) @ x + 1) / ((1 - m) @ n + 2)
    result = to_pandas_df(jobs.unreliable_suppliers(spark, input_dir)).sort_values(
        "supplier_id"
    )
    assert result.iloc[:, :3].values.tolist() == counts.values.tolist()
    assert list(result.log_odds) == pytest.approx(list(log_odds))
    assert list(result.is_unreliable) == list(log_odds > 0)


def test_supplier_clusters_are_compact_and_converged(spark, large_sample_dir):
    result = (
        to_pandas_df(jobs.supplier_segments(spark, large_sample_dir))
        .set_index("supplier_id")
        .sort_index()
    )
    expected = query_to_pandas(
        large_sample_dir,
        """SELECT supplier_id, avg(late::INT), avg(rejected::INT), avg((contract_id IS NULL)::INT)
           FROM (SELECT po_line_id, supplier_id, contract_id, bool_or(is_rejected) IS TRUE AS rejected,
                        bool_or(receipt_date > promised_delivery_date) IS TRUE AS late
                 FROM typed_lines JOIN clean_receipts USING (po_line_id) GROUP BY ALL)
           GROUP BY 1 HAVING count(supplier_id) >= 10""",
    )
    features = result.drop(columns="segment")
    assert features.values == pytest.approx(
        expected.set_index("supplier_id").sort_index().values
    )
    scaled = features / features.std()
    centroids = scaled.groupby(result.segment).mean()
    squared_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[range(len(scaled)), result.segment].sum()
        <= 0.45 * ((scaled - scaled.mean()) ** 2).sum().sum()
    )


def test_forecast_beats_last_quarter_baseline(spark, large_sample_dir):
    result = to_pandas_df(jobs.category_demand(spark, large_sample_dir))
    lines = query_to_pandas(
        large_sample_dir,
        "SELECT category, date_trunc('week', po_date)::DATE AS week FROM typed_lines",
    )
    history = lines[lines.week < "2025-09-29"].dropna()
    assert (
        len(result) == 13 * history.category.nunique()
        and (result.forecast_lines >= 0).all()
    )
    actual_counts = lines.value_counts().to_dict()
    assert list(result.actual_lines) == [
        actual_counts.get(key, 0) for key in zip(result.category, result.week_start)
    ]
    baseline = result.category.map(
        history[history.week >= "2025-06-30"].category.value_counts() / 13
    ).fillna(0)
    assert (result.forecast_lines - result.actual_lines).abs().sum() < (
        baseline - result.actual_lines
    ).abs().sum()


def test_future_lines_do_not_leak_into_forecast(spark, sample_dir):
    lines_df = RawTables(spark, sample_dir).cleaned(LINES)
    start = jobs.FIRST_FORECAST_WEEK
    forecasts = (
        demand.forecast_category_demand(df, start)
        for df in (lines_df, lines_df.where(F.col("po_date") < start))
    )
    assert_same_table(*(forecast_df.drop("actual_lines") for forecast_df in forecasts))


def test_short_history_produces_flat_forecast(spark, tmp_path):
    days = [date(2025, 9, 28) - timedelta(days=offset) for offset in range(91)]
    lines = assign_line_ids({"category": "A", "po_date": f"{day}"} for day in days)
    input_dir = write_tables(tmp_path, {"po_lines": lines})
    assert list(
        to_pandas_df(jobs.category_demand(spark, input_dir)).forecast_lines
    ) == pytest.approx([7] * 13)


def test_imputed_categories_match_most_frequent_category_per_item(
    spark, large_sample_dir
):
    lines = query_to_pandas(
        large_sample_dir,
        "SELECT po_line_id, item_id, item_name, category FROM typed_lines",
    )
    result = to_pandas_df(jobs.missing_categories(spark, large_sample_dir)).merge(lines)
    assert (
        len(result) == (lines.category.isna() & lines.item_name.notna()).sum()
        and result.category.isna().all()
    )
    category_modes = (
        lines.value_counts(["item_id", "category"])
        .reset_index()
        .drop_duplicates("item_id")
    )
    labeled = result.drop(columns="category").merge(category_modes)
    assert (labeled.predicted_category == labeled.category).mean() >= 0.85


def test_category_imputation_ignores_case_and_falls_back_to_mode(spark, tmp_path):
    labeled = [
        ("Масло густое", "Смазки"),
        ("Ящик малый", "Тара"),
        ("Ящик большой", "Тара"),
        (None, "Литьё"),
    ]
    expected = {"МАСЛО 5": "Смазки", "масло 5": "Смазки", "ящик": "Тара", "???": "Тара"}
    records = [
        {"item_name": name, "category": category}
        for name, category in [*labeled, *dict.fromkeys(expected).items()]
    ]
    result_df = jobs.missing_categories(
        spark, write_tables(tmp_path, {"po_lines": assign_line_ids(records)})
    )
    assert dict(rows(result_df.drop("po_line_id"))) == expected


def test_recommends_only_reliable_active_unused_suppliers_in_purchased_categories(
    spark, tmp_path
):
    supplier_categories = {
        "used": "bolts",
        "good": "bolts",
        "late": "bolts",
        "blocked": "bolts",
        "other trade": "paint",
    }
    records = [
        {"dept_id": "D2", "supplier_id": name, "category": category}
        for name, category in supplier_categories.items()
    ] * 6
    receipt_dates = dict.fromkeys(supplier_categories, "2025-01-09") | {
        "late": "2025-01-20"
    }
    lines = assign_line_ids(
        record | {"promised_delivery_date": "2025-01-10"}
        for record in [
            *records,
            {"dept_id": "D1", "supplier_id": "used", "category": "bolts"},
        ]
    )
    receipts = [
        {
            **line,
            "receipt_id": line["po_line_id"],
            "receipt_date": receipt_dates[line["supplier_id"]],
        }
        for line in lines
    ]
    suppliers = [
        {
            "supplier_id": s,
            "status": "Заблокирован" if s == "blocked" else "Действующий",
        }
        for s in supplier_categories
    ]
    input_dir = write_tables(
        tmp_path, {"po_lines": lines, "receipts_qc": receipts, "suppliers": suppliers}
    )
    result_df = jobs.alternative_suppliers(spark, input_dir)
    assert rows(
        result_df.select("dept_id", "position", "supplier_id", "demand_covered")
    ) == [("D1", 1, "good", 1.0)]


def test_recommendation_precision_beats_popularity_baseline(spark, large_sample_dir):
    tables = RawTables(spark, large_sample_dir)
    split_date = "2024-07-01"
    train_df = tables.cleaned(LINES).where(F.col("po_date") < split_date)
    result = to_pandas_df(
        recommendations.recommend_suppliers(
            train_df, tables.cleaned(RECEIPTS), tables.cleaned(SUPPLIERS)
        )
    )
    interactions = query_to_pandas(
        large_sample_dir,
        f"SELECT dept_id, supplier_id, count(*) FILTER (po_date < '{split_date}') AS earlier FROM typed_lines GROUP BY ALL",
    ).dropna()
    existing_pairs = interactions[interactions.earlier > 0]
    new_pairs = interactions[interactions.earlier == 0]
    assert (
        result.merge(existing_pairs).empty
        and result.groupby("dept_id").size().max() == 10
    )

    by_popularity = (
        existing_pairs.groupby("supplier_id")
        .earlier.sum()
        .sort_values(ascending=False)
        .index
    )
    baseline = pd.DataFrame(
        {"dept_id": department, "supplier_id": supplier}
        for department, used_suppliers in existing_pairs.groupby("dept_id").supplier_id
        for supplier in by_popularity.difference(used_suppliers, sort=False)[:10]
    )
    assert len(result.merge(new_pairs)) / len(result) > len(
        baseline.merge(new_pairs)
    ) / len(baseline)


def test_detects_mistyped_prices_in_realistic_data(spark, sample_dir):
    tables = RawTables(spark, sample_dir)
    is_mistyped = F.col("po_line_id").endswith("77")
    lines_df = tables.cleaned(LINES).withColumn(
        "unit_price", F.col("unit_price") * F.when(is_mistyped, 10).otherwise(1)
    )
    scores = to_pandas_df(
        anomalies.score_anomalies(lines_df, tables.cleaned(CONTRACTS)).withColumn(
            "planted", is_mistyped
        )
    )
    assert compute_roc_auc(scores.anomaly_score, scores.planted.eq(True)) > 0.9


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark, tmp_path):
    base_line = {"item_id": "I", "supplier_id": "S", "dept_id": "D", "buyer": "B"}
    base_line |= {"contract_id": "K", "po_date": "2025-01-01"}
    lines = assign_line_ids(
        base_line | {"unit_price": f"{100 + n % 9}", "qty_ordered": f"{8 + n % 5}"}
        for n in range(200)
    )
    injected = {
        "price": {"unit_price": "1040"},
        "quantity": {"qty_ordered": "5000"},
        "supplier": {"supplier_id": "stranger"},
        "buyer": {"buyer": "outsider"},
        "contract": {"contract_id": None},
    }
    lines += [
        lines[4] | overrides | {"po_line_id": reason}
        for reason, overrides in injected.items()
    ]
    input_dir = write_tables(
        tmp_path,
        {"po_lines": lines, "contracts": [{"contract_id": "K", "supplier_id": "S"}]},
    )
    scores = to_pandas_df(jobs.purchase_anomalies(spark, input_dir))
    top = scores.nlargest(5, "anomaly_score")
    assert len(scores) == len(lines) and dict(zip(top.po_line_id, top.main_reason)) == {
        name: name for name in injected
    }


@pytest.mark.parametrize("job", get_package_jobs("models").values())
def test_models_return_finite_values_on_edge_case_data(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    values = rows(
        result_df.select(
            F.lit(0.0), *(name for name, dtype in result_df.dtypes if dtype == "double")
        )
    )
    assert values and np.isfinite(np.array(values, dtype=float)).all()
