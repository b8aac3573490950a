"""Check that sketch estimates stay within their documented error bounds of the exact values."""

import pytest

from tallyard.quality.jobs import dominant_line_keys
from tallyard.reports.jobs import amount_quantiles, department_activity
from tests.support import to_pandas_df, query_to_pandas, rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups_df = query_to_pandas(
        folder,
        """SELECT category, contract_id IS NOT NULL AS has_contract, count(*) AS line_count, list(amount) AS amounts
           FROM typed_lines WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    estimates_df = to_pandas_df(amount_quantiles(spark, folder))
    assert len(estimates_df) == len(groups_df) == len(estimates_df.merge(groups_df))
    for group in estimates_df.merge(groups_df).to_dict("records"):
        count = group["line_count"]
        amounts = group["amounts"]
        for p in (50, 90, 99):
            estimate = group[f"p{p}_amount"]
            tolerance = count / 1000 + 1
            assert estimate in amounts
            assert (
                (amounts < estimate).sum() + 1 - tolerance
                <= p * count / 100
                <= (amounts <= estimate).sum() + tolerance
            )


def test_distinct_counts_are_within_tolerance_per_month_and_overall(spark, folder):
    exact_df = query_to_pandas(
        folder,
        """SELECT dept_id, order_month, count(*) AS line_count, count(DISTINCT po_id) AS "order",
                  count(DISTINCT supplier_id) AS supplier, count(DISTINCT item_id) AS item
           FROM (SELECT *, date_trunc('month', po_date)::DATE AS order_month FROM typed_lines)
           WHERE dept_id IS NOT NULL AND po_date IS NOT NULL GROUP BY dept_id, ROLLUP (order_month)""",
    )
    estimates_df = to_pandas_df(department_activity(spark, folder))
    joined_df = estimates_df.merge(exact_df)
    assert len(estimates_df) == len(exact_df) == len(joined_df)
    for name in ("order", "supplier", "item"):
        assert (
            (joined_df[f"{name}_estimate"] - joined_df[name]).abs()
            <= 0.05 * joined_df[name]
        ).all()


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_values(spark, folder):
    lines_df = query_to_pandas(
        folder, "SELECT supplier_id, contract_id, dept_id, item_id FROM po_lines"
    )
    exact_shares = (lines_df.melt().value_counts() / len(lines_df)).to_dict()
    estimated_shares = {
        (column, value): count / len(lines_df)
        for column, value, count in rows(dominant_line_keys(spark, folder))
    }
    assert {
        key for key, share in exact_shares.items() if share >= 0.01
    } <= estimated_shares.keys()
    assert all(
        exact_shares[key] >= 0.005 and abs(exact_shares[key] - estimate) <= 0.005
        for key, estimate in estimated_shares.items()
    )
