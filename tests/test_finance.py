"""Tests for statements, budget follow-ups and the month-end pack, using hand-computed values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.operators.scopes import equals
from tallyhouse.operators.star import UnknownAttributeError
from tallyhouse.plans.finance import budget, statements
from tallyhouse.plans.periods import calendar_views, comparisons
from tallyhouse.plans.reports import month_end, presentation
from tallyhouse.sources.store import VersionedTableStore
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting

RENT, REPAIRS, MISPLACED, BANK = 1, 2, 3, 4
REPORT_LAYOUT = [
    ("Rents", 1, 0),
    ("Repairs", 2, None),
    ("Gross", 3, 1),
    ("Finance", 8, 0),
    ("Net", 9, 1),
]


@pytest.fixture
def books(model_of):
    def build_model(code_lists=(), **tables):
        statement_lines = (
            {
                "code_sk": row_index,
                "list_name": "statement_line",
                "name": name,
                "row_index": row_index,
            }
            | {"is_subtotal": is_subtotal}
            for name, row_index, is_subtotal in REPORT_LAYOUT
        )
        result_account = {"account_type": "Result"}
        accounts = [
            {
                "account_sk": RENT,
                "account_no": 3011,
                "pnl_group": "RENTS",
                **result_account,
            },
            {
                "account_sk": REPAIRS,
                "account_no": 4210,
                "pnl_group": "Repairs",
                **result_account,
            },
            {"account_sk": MISPLACED, "pnl_group": "Gross", **result_account},
            {"account_sk": BANK, "account_type": "balance", "balance1_name": "Assets"},
        ]
        return model_of(
            code_lists=[*statement_lines, *code_lists], accounts=accounts, **tables
        )

    return build_model


def on(account, day, amount, **columns):
    return make_posting(day, amount, account_sk=account, **columns)


def make_budget_line(day, **amounts):
    return {"account_sk": REPAIRS, "time_sk": day, **amounts}


def test_subtotals_sum_preceding_detail_lines(spark, books):
    amounts = {RENT: -100, REPAIRS: 30, MISPLACED: 5000, BANK: 70}
    model = books(
        postings=[
            on(account, "2024-05-01", amount) for account, amount in amounts.items()
        ],
        budget_lines=[
            make_budget_line(20240101, budget_t0=25),
            make_budget_line(-1, budget_t0=9),
        ],
    )
    statement_df = statements.income_statement(spark, model)
    assert collect_as_dict(
        statement_df.select("line_name", "is_subtotal", "actual", "budget_t0")
    ) == {
        "Rents": (False, -100, None),
        "Repairs": (False, 30, 25),
        "Gross": (True, -70, 25),
        "Finance": (False, None, None),
        "Net": (True, -70, 25),
    }
    rents_df = statements.operating_result_by_line(spark, model).where(
        "line_name = 'Rents'"
    )
    by_month = collect_as_dict(
        rents_df.select("month_start", "month_thousands", "ytd_thousands")
    )
    april_to_june = [by_month[date(2024, month, 1)] for month in (4, 5, 6)]
    assert april_to_june == [(None, None), (-0.1, -0.1), (None, -0.1)]


def test_balance_carries_forward_within_year_only(spark, books):
    model = books(
        opening_balances=[
            {"account_sk": BANK, "time_sk": "20240201", "opening_balance": 100}
        ],
        postings=[
            on(BANK, "2024-03-31", -30),
            on(BANK, "2025-02-01", 5),
            on(RENT, "2024-03-01", 9),
        ],
    )
    balances_df = statements.balance_sheet(spark, model)
    by_month = collect_as_dict(
        balances_df.select(
            "month_start", "opening_balance", "movement", "closing_balance"
        )
    )
    assert len(by_month) == 24
    assert (
        by_month[date(2024, 1, 1)] == by_month[date(2025, 1, 1)] == (None, None, None)
    )
    assert by_month[date(2024, 3, 1)] == (100, -30, 70)
    assert by_month[date(2024, 12, 1)] == (100, None, 70)
    assert by_month[date(2025, 3, 1)] == (None, None, 5)
    rollup_df = statements.balance_hierarchy_rollup(spark, model).where(
        "year = 2024 AND depth < 2"
    )
    closing_balances = collect_as_dict(
        rollup_df.select("depth", "balance1_name", "closing_balance")
    )
    assert closing_balances == {0: (None, 70), 1: ("Assets", 70)}


@pytest.fixture
def repairs(books):
    amounts_by_day = {"2024-07-31": 1, "2024-08-26": 20, "2024-09-01": 300}
    amounts_by_day |= {"2025-07-31": 40, "2025-08-25": 60}
    return books(
        postings=[
            on(REPAIRS, day, amount)
            for day, amount in (amounts_by_day | {"2025-10-01": 7}).items()
        ],
        budget_lines=[
            make_budget_line(20250101, budget_t0=150),
            make_budget_line(20251201, budget_t0=250, budget_t2=500),
            make_budget_line(20260101, budget_t0=1, account_sk=RENT),
        ],
    )


def test_variances_between_measures(spark, repairs):
    result_df = budget.compare_measures(spark, repairs).where("year = 2025")
    assert collect_as_dict(result_df.drop("cost_centre_sk", "year"), keys=2) == {
        ("actual", "budget_t0"): (107, 400, -293, -0.7325),
        ("actual", "budget_t1"): (107, None, 107, None),
        ("actual", "budget_t2"): (107, 500, -393, -0.786),
        ("budget_t2", "budget_t0"): (500, 400, 100, 0.25),
    }


def test_full_year_includes_open_months(spark, repairs):
    by_month = collect_as_dict(
        budget.budget_follow_up_closed_month(spark, repairs).drop("cost_centre_sk")
    )
    assert len(by_month) == 20
    assert by_month[date(2025, 6, 1)] == (None, 150, 107, 400, 400, None)
    assert by_month[date(2025, 8, 1)] == (100, 150, 107, 400, 300, 0.25)


def test_partial_period_is_compared_with_same_days_of_prior_period(spark, repairs):
    by_period = collect_as_dict(budget.result_follow_up(spark, repairs), keys=3)
    period_end = date(2025, 8, 31)
    assert by_period[REPAIRS, "week", date(2025, 8, 25)] == (
        period_end,
        60,
        40,
        20,
        100,
        400,
        500,
    )
    assert by_period[REPAIRS, "year", date(2025, 1, 1)] == (
        period_end,
        100,
        40,
        21,
        100,
        400,
        500,
    )
    assert by_period[REPAIRS, "week", date(2024, 12, 30)][4:] == (None, 400, 500)
    assert by_period[RENT, "week", date(2020, 1, 1)] == (date(2020, 1, 5), *[None] * 6)

    by_year = collect_as_dict(
        comparisons.closed_months_year_on_year(spark, repairs), keys=2
    )
    assert by_year["Repairs", 2025] == (100, 21, 79, 79 / 21)
    by_week = collect_as_dict(
        comparisons.time_items_weekly(spark, repairs).drop("company_sk")
    )
    assert by_week[date(2025, 8, 25)] == (60, 40, 20, 2.0, 100, 21)


def test_auditor_report_subtotals_count_distinct_vouchers(spark, books):
    invoice = {"voucher_type_sk": 20, "supplier_sk": 1}
    model = books(
        code_lists=codes("voucher_type", 20, "LF"),
        suppliers=[{"supplier_sk": key, "supplier_no": "S1"} for key in (1, 2)],
        opening_balances=[
            {"account_sk": BANK, "time_sk": "20240101", "opening_balance": 100}
        ],
        postings=[
            on(REPAIRS, "2024-01-05", 30, voucher_no=1, **invoice),
            on(BANK, "2024-01-05", -30, voucher_no=1),
            on(REPAIRS, "2024-02-05", 5, voucher_no=65, **invoice | {"supplier_sk": 2}),
        ],
    )
    result = collect_as_dict(
        statements.auditor_report(spark, model).drop("year", "company_code"), keys=5
    )
    assert result[3, 4210, "S1", False, "LF"] == (None, 35, None, 35, 2)
    assert result[0, None, None, False, None] == (100, None, -30, 70, 1)
    assert result[0, None, None, True, None] == (100, 35, -30, 105, 2)

    axes = ["supplier_no"], "line_name"
    january_df = statements.auditor_report(spark, model, *axes, equals("month_no", 1))
    assert january_df.where("row_depth = 0 AND is_column_total").first()[-2:] == (
        100,
        1,
    )
    with pytest.raises(UnknownAttributeError):
        statements.auditor_report(spark, model, ["colour"])


def test_month_end_pack_is_published_atomically(spark, books, tmp_path, monkeypatch):
    amounts_by_day = {
        "2024-02-01": "7900.49",
        "2024-09-01": 1,
        "2025-07-01": 9000,
        "2025-08-31": "-999.5",
    }
    postings = [
        on(REPAIRS, day, amount)
        for day, amount in (amounts_by_day | {"2025-09-01": 5}).items()
    ]
    postings += [on(RENT, "2024-01-01", "-0.79"), on(RENT, "2025-01-01", "-0.80")]
    model = books(
        postings=postings, budget_lines=[make_budget_line(20250801, budget_t0="-0.4")]
    )

    def publish(today=None):
        return month_end.month_end_report_pack(spark, model, str(tmp_path), today)

    publish(date(2025, 9, 10))
    publish()
    summary_df = publish().orderBy("sort_position", "ordinal")
    assert [row.figure_text for row in summary_df.collect()] == [
        *(None, "-1", None, "1.3 %"),
        *("-1,000", "8,001", "0", "1.3 %"),
    ]
    store = VersionedTableStore(spark, tmp_path)
    assert len(store.tables) == 10
    expected_packs = ("2025-07", 9000, "9,000"), ("2025-08", Decimal("8000.5"), "8,001")
    for month, amount, text in expected_packs:
        statement_df = store.read(f"{month}-income_statement").where(
            "year = 2025 AND sort_position = 2"
        )
        assert statement_df.select("actual", "actual_text").collect() == [
            (amount, text)
        ]

    original_segment_report = month_end.segment_report
    failing_col = F.raise_error("the source broke off").cast("decimal(28,2)")
    monkeypatch.setattr(
        month_end,
        "segment_report",
        lambda *args: original_segment_report(*args).withColumn("amount", failing_col),
    )
    with pytest.raises(SparkRuntimeException):
        publish(date(2025, 10, 11))
    assert VersionedTableStore(spark, tmp_path).version == store.version


def test_rows_are_ordered_by_sort_key_not_name(spark, books):
    segment_name_pairs = zip(codes("segment", 20, "2", "10", "2"), "ABC")
    segments = [row | {"name": name} for row, name in segment_name_pairs]
    posting_keys = [(20, REPAIRS), (20, RENT), (21, REPAIRS), (22, RENT), (None, BANK)]
    postings = [
        on(account, "junk", 1, segment_sk=segment) for segment, account in posting_keys
    ]
    result_df = presentation.sorted_report_axis(
        spark, books(code_lists=segments, postings=postings)
    )
    assert collect_as_dict(
        result_df.select("segment_name", "line_name", "sort_position"), keys=2
    ) == {
        (None, None): 1,
        ("B", "Repairs"): 2,
        ("A", "Rents"): 3,
        ("C", "Rents"): 3,
        ("A", "Repairs"): 4,
    }


def test_default_month_depends_on_cutoff_day(spark, repairs):
    default_months_df = calendar_views.default_period_labels(spark, repairs).where(
        "is_default_month"
    )
    assert collect_as_dict(
        default_months_df.select("cutoff_day", "month_start", "result_actual")
    ) == {
        **dict.fromkeys((1, 5, 11, 15), (date(2025, 8, 1), 60)),
        **dict.fromkeys((20, 25), (date(2025, 7, 1), 40)),
    }


def test_period_bounds_use_calendar_not_posting_dates(spark, repairs):
    by_period = collect_as_dict(calendar_views.period_bounds(spark, repairs), keys=2)
    # 1 September 2024 was a Sunday.
    expected_september = (date(2024, 9, 2), date(2024, 9, 30), 21, 0, None, None)
    expected_q3 = (
        date(2024, 7, 1),
        date(2024, 9, 30),
        66,
        2,
        date(2024, 7, 31),
        date(2024, 8, 26),
    )
    assert by_period["month", date(2024, 9, 1)] == expected_september
    assert by_period["quarter", date(2024, 7, 1)] == expected_q3
