"""Tests for ledger and source data quality checks, using hand-computed expected values."""

from datetime import date, datetime

from tallyhouse.plans.quality import book_checks, source_checks
from tallyhouse.plans.workforce.contract_periods import schedule_month_slices
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting

ACCOUNTS = [
    {"account_sk": 1, "account_type": "Result", "level1_id": 0, "level2_id": 5},
    {"account_sk": 2, "account_type": "result", "level1_id": 0},
    {"account_sk": 3, "account_type": "BALANCE"},
]


def test_unbalanced_vouchers_include_diagnostics(spark, model_of):
    lines = [
        (1, 1, 5),
        (1, 2, -5),
        (2, 1, 5),
        (2, 1, 5),
        (2, 2, -5),
        (3, 1, 7),
        (3, None, None),
    ]
    postings = [
        make_posting("junk", amount, voucher_no=voucher_no, sequence_no=sequence_no)
        for voucher_no, sequence_no, amount in [*lines, (None, 1, 9)]
    ]
    result = collect_as_dict(
        book_checks.unbalanced_vouchers(spark, model_of(postings=postings))
    )
    assert result == {2: (5, 3, 0, 1, None), 3: (7, 2, 1, 0, None)}


def test_detects_incorrect_and_missing_opening_balances(spark, model_of):
    opening_balances = [
        {"account_sk": 3, "time_sk": f"{year}0101", "opening_balance": amount}
        for year, amount in ((2020, 100), (2021, 130), (2022, 125))
    ]
    postings = [
        make_posting("2020-06-01", 30, account_sk=account) for account in (1, 3)
    ]
    model = model_of(
        accounts=ACCOUNTS, opening_balances=opening_balances, postings=postings
    )
    result_df = book_checks.opening_balance_rollforward(spark, model)
    assert collect_as_dict(result_df.select(result_df.columns[3:])) == {
        2022: (130, 125, -5),
        2023: (125, 0, -125),
    }


def test_postings_created_on_or_after_closing_day_are_late(spark, model_of):
    loads = [(None, 1, 1), ("2025-02-10 23:59:59", 20, 1)]
    loads += [("2025-02-11", 300, 1), ("2025-03-01", 4000, 3)]
    postings = [
        make_posting("2025-01-31", amount, created=created, account_sk=account)
        for created, amount, account in loads
    ]
    model = model_of(accounts=ACCOUNTS, postings=postings)
    result_df = book_checks.late_postings_after_close(spark, model)
    assert result_df.collect() == [(None, date(2025, 1, 1), 4, 2, 21, 300, 18)]


def test_detects_overlapping_budget_versions(spark, model_of):
    versions = [
        (1, "V1", "2024-12-01", 1),
        (1, "v1", None, 20),
        (1, "V2", "2024-11-01", 300),
    ]
    versions += [(1, None, "2024-12-01", 4000), (2, "V1", None, 5), (2, "v1", None, 5)]
    columns = ("account_sk", "budget_version", "created", "budget_t0")
    budget_lines = [{"time_sk": 20250101} | dict(zip(columns, row)) for row in versions]
    result_df = book_checks.budget_version_overlap(
        spark, model_of(budget_lines=budget_lines)
    )
    assert result_df.collect() == [(None, 1, None, 2025, 3, 4321, "v1", 21, 4300)]


def test_freshness_per_company_and_source(spark, model_of):
    loads = [
        (1, "2025-09-01"),
        (1, "2025-09-13 23:00"),
        (2, "2025-09-16"),
        (None, None),
    ]
    postings = [
        {"company_sk": company, "created": created} for company, created in loads
    ]
    result_df = source_checks.data_freshness(
        spark, model_of(postings=postings, budget_lines=[{}])
    )
    latest_load = datetime(2025, 9, 16)
    assert collect_as_dict(result_df, keys=2) == {
        ("postings", 1): (2, datetime(2025, 9, 13, 23), latest_load, 2),
        ("postings", 2): (1, latest_load, latest_load, -1),
        ("postings", None): (1, None, latest_load, None),
        ("budget_lines", None): (1, None, None, None),
    }


def test_dimension_members_are_counted_regardless_of_ledger_usage(spark, model_of):
    postings = [
        make_posting("2024-01-01", None, account_sk=key, customer_sk=2)
        for key in (1, 1, 9)
    ]
    customers = codes("customer", 1, "1", "", " ", None)
    model = model_of(accounts=ACCOUNTS, code_lists=customers, postings=postings)
    counts = collect_as_dict(source_checks.dimension_row_counts(spark, model), keys=2)
    assert [counts["account", year] for year in (2024, 2025)] == [(3, 1), (3, None)]
    assert (counts["customer", 2024], counts["project", 2024]) == (
        (3, None),
        (None, None),
    )
    assert collect_as_dict(
        source_checks.account_level_counts(spark, model), keys=2
    ) == {
        ("result", None): (2, 2, 1, None, None, None),
        ("balance", None): (1, None, None, None, None, None),
    }


def test_schedule_is_sliced_once_per_employment(spark, model_of):
    employment_periods = [
        ("2023-01-01", "2024-01-20"),
        ("2024-01-25", None),
        ("2024-02-10", None),
    ]
    employment_periods.append((None, "2024-01-12"))
    model = model_of(
        work_schedules=[
            {"employee_no": 1, "valid_from": "2024-01-10", "valid_to": "2024-02-10"}
        ],
        employments=[
            {"employee_no": 1, "hire_date": start, "leave_date": end}
            for start, end in employment_periods
        ],
    )
    slices = schedule_month_slices(spark, model).collect()
    assert sorted(
        f"{row.period_start:%m-%d} {row.period_end:%m-%d}" for row in slices
    ) == [
        "01-01 01-12",
        "01-10 01-20",
        "01-25 01-31",
        "02-01 02-10",
    ]
