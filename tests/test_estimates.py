"""Test approximate aggregates against exact values, and ML models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.plans.learning.account_coding import (
    account_suggestion,
    suggest_accounts,
)
from tallyhouse.plans.learning.forecasts import cost_forecast
from tallyhouse.plans.learning.peer_groups import COST_LINES, cost_centre_peer_groups
from tallyhouse.plans.quality.profiles import (
    approx_amount_percentiles,
    approx_ledger_cardinalities,
)
from tallyhouse.sources.store import VersionedTableStore
from tests.comparison import collect_as_dict, run_sql
from tests.extracts import make_posting

RESULT_ACCOUNTS = [{"account_sk": key, "account_type": "Result"} for key in (1, 2, 3)]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, model_of
):
    rows = [
        make_posting(f"{year}-01-01", 1, voucher_no=voucher, supplier_sk=voucher % 50)
        for year, vouchers in ((2023, range(20_000)), (2024, range(15_000, 21_000)))
        for voucher in vouchers
    ]
    rows += [
        make_posting("2023-01-01", None, account_sk=1, flat_code=flat_code)
        for flat_code in ("", "a", "A")
    ]
    rows += [make_posting("junk", 1, account_sk=2)]

    def estimate_cardinalities(postings):
        counts_df = approx_ledger_cardinalities(spark, model_of(postings=postings))
        return collect_as_dict(counts_df.drop("row_count"), keys=3)

    result = estimate_cardinalities(rows)
    assert result == {
        (None, False, 2023): (pytest.approx(20_000, rel=0.05), 50, 0),
        (None, False, 2024): (pytest.approx(6_000, rel=0.05), 50, 0),
        (None, True, None): (pytest.approx(21_000, rel=0.05), 50, 0),
        (1, False, 2023): (0, 0, 3),
        (1, True, None): (0, 0, 3),
    }
    assert estimate_cardinalities(rows[::-3] + rows[::-1]) == result


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, model_of):
    rng = random.Random(6)
    abs_amounts = {
        None: [Decimal(int(rng.lognormvariate(9, 2))) / 100 for _ in range(30_000)],
        1: [Decimal("0.07")],
        2: [Decimal("1234567890123456.78"), Decimal("9999999999999999.99"), Decimal(0)],
    }
    rows = [
        make_posting("junk", amount * rng.choice([1, -1]), account_sk=account)
        for account in abs_amounts
        for amount in abs_amounts[account]
    ]
    rows.append(make_posting("junk", None, account_sk=3))
    result = collect_as_dict(approx_amount_percentiles(spark, model_of(postings=rows)))
    assert result.keys() == abs_amounts.keys()
    for account, (count, max_amount, *estimates) in result.items():
        values = sorted(abs_amounts[account])
        assert (count, max_amount) == (len(values), values[-1])
        rank_tolerance = 0.001 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance <= quantile * count
            )
            assert quantile * count <= bisect_right(values, estimate) + rank_tolerance


def test_suggestions_outperform_majority_class_baseline(spark, tables):
    majority_account = run_sql(
        """SELECT mode(account_sk) FROM postings JOIN accounts USING (account_sk)
           WHERE supplier_sk IS NOT NULL AND lower(account_type) = 'result'
             AND time_sk BETWEEN '20200101' AND '20241231'""",
        tables / "sf0.01",
    )[0][0].as_py()
    predictions = account_suggestion(spark, str(tables / "sf0.01")).collect()
    baseline_correct = sum(row.account_sk == majority_account for row in predictions)
    model_correct = sum(
        row.account_sk == row.suggested_account_sk for row in predictions
    )
    assert model_correct > max(0.55 * len(predictions), 4 * baseline_correct)


def test_suggestions_are_trained_on_prior_years_only(spark, model_of, tmp_path):
    def make_invoice_line(day, account, supplier, text, voucher=None):
        keys = {"account_sk": account, "supplier_sk": supplier, "voucher_no": voucher}
        return make_posting(day, 1, voucher_text=text, **keys)

    training_rows = [make_invoice_line("2024-03-01", 1, 10, "roof repair")] * 3
    training_rows += [make_invoice_line("2024-03-01", 2, 20, "Snö 1")] * 2
    holdout = {
        1: (99, "SNÖ 77"),
        2: (20, None),
        3: (20, "roof repair"),
        4: (99, None),
        5: (99, "?"),
    }
    rows = training_rows + [
        make_invoice_line("2025-03-01", 3, *features, voucher)
        for voucher, features in holdout.items()
    ]
    model = model_of(accounts=RESULT_ACCOUNTS, postings=rows)
    suggestions_df = account_suggestion(spark, model, str(tmp_path))
    expected = {1: 2, 2: 2, 3: 1, 4: 1, 5: 1}
    assert (
        collect_as_dict(suggestions_df.select("voucher_no", "suggested_account_sk"))
        == expected
    )

    unseen_df = spark.sql("SELECT 5L AS supplier_sk, 'mer snö' AS voucher_text")
    votes_df = VersionedTableStore(spark, tmp_path).read("account_votes")
    assert suggest_accounts(unseen_df, votes_df).first().suggested_account_sk == 2


def test_suggestion_is_null_without_training_data(spark, model_of):
    rows = [make_posting("2025-03-01", 1, account_sk=1, supplier_sk=1)]
    suggestions_df = account_suggestion(
        spark, model_of(accounts=RESULT_ACCOUNTS, postings=rows)
    )
    assert [row.suggested_account_sk for row in suggestions_df.collect()] == [None]


def test_forecast_outperforms_seasonal_naive_baseline(spark, tables):
    forecast_df = cost_forecast(spark, str(tables / "sf0.1"))
    errors_df = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(prev_year - actual))"
    )
    forecast_error, baseline_error = errors_df.first()
    assert forecast_error < 0.8 * float(baseline_error)


@pytest.mark.parametrize("growth", [1.05, 1.5, 0.7])
def test_forecast_captures_seasonality_and_trend_without_leakage(
    spark, model_of, growth
):
    def compute_heating_cost(year, month):
        return int((3000 if month < 4 else 1000) * growth ** (year - 2020 + month / 12))

    months = [(year, month) for year in range(2020, 2025) for month in range(1, 13)][
        :56
    ]
    history = [
        make_posting(f"{y}-{m:02}-15", compute_heating_cost(y, m), account_sk=1)
        for y, m in months
    ]
    history.append(make_posting("2021-01-01", None, account_sk=2))
    future = [
        make_posting("2024-09-01", 10**9, account_sk=account) for account in (1, 3)
    ]

    def run_forecast(postings):
        forecast_df = cost_forecast(
            spark, model_of(accounts=RESULT_ACCOUNTS, postings=postings)
        )
        return collect_as_dict(
            forecast_df.select("account_sk", "month_start", "forecast"), keys=2
        )

    result = run_forecast(history)
    assert len(result) == 24
    for (account, month), forecast in result.items():
        expected = compute_heating_cost(month.year, month.month) if account == 1 else 0
        assert forecast == pytest.approx(expected, rel=0.01)
    assert run_forecast(history + future) == result


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_have_low_within_cluster_variance(spark, tables, scale):
    cost_centres_pdf = cost_centre_peer_groups(spark, str(tables / scale)).toPandas()
    features = cost_centres_pdf[list(COST_LINES)].to_numpy()
    labels = cost_centres_pdf.peer_group.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_equal_cost_mixes_share_a_peer_group(spark, model_of):
    row_index_by_line = {1: 2, 2: 3, 3: 1}
    debits = [
        (1, 1, 30),
        (1, 2, 10),
        (2, 1, 3),
        (2, 2, 1),
        (2, 2, -9),
        (3, 2, 5),
        (4, 3, 5),
    ]
    model = model_of(
        code_lists=[
            {
                "code_sk": key,
                "list_name": "statement_line",
                "name": str(key),
                "row_index": row_index,
            }
            for key, row_index in row_index_by_line.items()
        ],
        accounts=[
            {"account_sk": key, "pnl_group": str(key)} for key in row_index_by_line
        ],
        postings=[
            make_posting("junk", amount, cost_centre_sk=cost_centre, account_sk=account)
            for cost_centre, account, amount in [*debits, (None, 1, 5)]
        ],
    )
    result = collect_as_dict(cost_centre_peer_groups(spark, model))
    assert result.keys() == {1, 2, 3}
    assert result[1] == result[2]
    assert (result[1][:4], result[3][:4]) == ((0.75, 0.25, 0, 0), (0, 1, 0, 0))
    assert result[1][4] != result[3][4]
