"""Edge-case tests for the expression helpers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import day_sets, formats
from tallyhouse.functions.blanks import null_safe_add_sql, safe_divide_sql
from tallyhouse.functions.dates import (
    last_closed_day,
    period_start,
    periods_between,
    subtract_year,
)
from tallyhouse.functions.parsing import parse_date_key, float_to_integer, parse_integer
from tallyhouse.functions.sql import literal
from tallyhouse.operators.display import (
    MILLIONS,
    THOUSANDS,
    UNITS,
    apply_positive_sign,
    apply_scale,
)


@pytest.fixture
def values(spark):
    """Return a function that evaluates Columns or SQL expressions to a list of Python values."""

    def evaluate(expressions):
        columns = [
            F.expr(expr) if isinstance(expr, str) else expr for expr in expressions
        ]
        return list(spark.range(1).select(*columns).first())

    return evaluate


def test_null_safe_add_treats_null_as_zero_unless_all_terms_are_null(values):
    null_sql = "int(NULL)"
    sums = [
        null_safe_add_sql("5", null_sql),
        null_safe_add_sql(null_sql, "-5"),
        null_safe_add_sql(null_sql, null_sql),
        null_safe_add_sql("5", "-5"),
    ]
    assert values(sums) == [5, -5, None, 0]


def test_safe_divide_returns_null_when_undefined(values):
    ratios = [
        safe_divide_sql("1", "4"),
        safe_divide_sql("1", "0"),
        safe_divide_sql("NULL", "4"),
    ]
    assert values(ratios) == [0.25, None, None]


def test_sql_literals_round_trip(values):
    constants = [
        "it's",
        "' OR 1=1 --",
        "a\\",
        "\\n\n",
        "${spark.app.name}",
        "50%_",
        "Å🏠",
        "",
    ]
    constants += [True, -7, 2**63 - 1, date(2024, 2, 29), None]
    assert values(map(literal, constants)) == constants


def test_parse_integer_is_strict(values):
    cases = {" 320 ": 320, "0310": 310, "+5": 5, "-7": -7, "0" * 30 + "1": 1}
    cases |= dict.fromkeys(["", "EXT", "12.0", "1\t", "1\n", "1 2", "١٢", str(2**63)])
    assert values(parse_integer(F.lit(text)) for text in cases) == list(cases.values())


def test_float_to_integer_accepts_only_whole_numbers_in_range(values):
    numbers = [401.0, -0.0, -(2.0**63), 401.5, 2.0**63, float("nan"), float("-inf")]
    keys = values(float_to_integer(F.lit(number)) for number in numbers)
    assert keys == [401, 0, -(2**63), None, None, None, None]


def test_parse_date_key_requires_valid_eight_digit_date(values):
    cases = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    cases |= dict.fromkeys(
        ["20230229", "00000101", "2023-04-05", "202404", "20230101\n", ""]
    )
    assert values(parse_date_key(F.lit(key)) for key in cases) == list(cases.values())


def test_number_formatting_rounds_half_away_from_zero(values):
    cases = {
        "-1234567.50": "-1,234,568",
        "2.50": "3",
        "0.50": "1",
        "-0.49": "0",
        "int(NULL)": None,
    }
    assert values(formats.format_number(F.expr(number)) for number in cases) == list(
        cases.values()
    )
    assert values([formats.format_number(F.lit(1204), decimals=2)]) == ["1,204.00"]
    assert values([formats.format_key(F.lit(10005415.5))]) == ["10005416"]


def test_format_percent_is_exact_at_rounding_boundaries(values):
    cases = {
        ("-3.45", "100.00"): "-3.5 %",
        ("344999999999.99", "10000000000000.00"): "3.4 %",
        ("-0.04", "100.00"): "0.0 %",
        ("5000.00", "1.00"): "500000.0 %",
        ("9999999999999999.99", "0.01"): "99999999999999999900.0 %",
        ("1.00", "0.00"): None,
    }
    formatted = (
        formats.format_percent(F.expr(numerator), F.expr(denominator))
        for numerator, denominator in cases
    )
    assert values(formatted) == list(cases.values())


def test_format_timestamp_ignores_session_time_zone(values, configure):
    configure({"spark.sql.session.timeZone": "Europe/Stockholm"})
    dst_gap_timestamp = F.expr("TIMESTAMP_NTZ '2024-03-31 02:30:59.99'")
    assert values([formats.format_timestamp(dst_gap_timestamp)]) == [
        "2024-03-31 02:30:59"
    ]


def test_apply_scale_skips_measures_with_their_own_unit(values):
    names = ["Actual", "% of budget", "Margin %", "Cost/m2", "VakansGRAD"]
    assert (
        values(apply_scale("-2500", name, THOUSANDS) for name in names)
        == [-2.5] * 2 + [-2500] * 3
    )
    assert values(
        apply_scale("-2500", "Actual", unit) for unit in (UNITS, MILLIONS)
    ) == [-2500, -0.0025]


def test_apply_positive_sign_preserves_sign_of_differences_and_ratios(values):
    names = ["Actual", "Margin %", "Fg ÅR-1", "DIFF budget", "Actual-Budget", "Cost/m2"]
    assert values(apply_positive_sign("-5", name) for name in names) == [
        5,
        5,
        5,
        -5,
        -5,
        -5,
    ]


@pytest.mark.parametrize(
    "today, closed_through",
    [
        ("2021-03-10", "2021-01-31"),
        ("2021-03-11", "2021-02-28"),
        ("2021-01-05", "2020-11-30"),
    ],
)
def test_month_closes_on_eleventh_of_following_month(today, closed_through):
    assert last_closed_day(date.fromisoformat(today), 11) == date.fromisoformat(
        closed_through
    )


def test_subtract_year_preserves_month_end(values):
    days = [date(2021, 2, 28), date(2024, 2, 28), date(2024, 2, 29)]
    expected = [date(2020, 2, 29), date(2023, 2, 28), date(2023, 2, 28)]
    assert values(subtract_year(literal(day)) for day in days) == expected


def test_periods_between_across_year_boundary(values):
    grains = ["day", "week", "month", "quarter", "tertial", "year"]
    sunday = date(2024, 12, 29)
    wednesday = date(2025, 1, 1)
    counts = values(
        periods_between(wednesday, literal(sunday), grain) for grain in grains
    )
    assert counts == [-3, -1, -1, -1, -1, -1]
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")


def test_day_set_bitmask_operations(values):
    day_mask = f"({day_sets.day_range('3', '5')} | {day_sets.day_range('31', '32')})"
    assert values([day_sets.min_day(day_mask), day_sets.latest(day_mask)]) == [3, 32]
    run_boundaries = [day_sets.run_starts(day_mask), day_sets.run_ends(day_mask)]
    assert values(run_boundaries) == [1 << 3 | 1 << 31, 1 << 5 | 1 << 32]
    assert values([day_sets.day_range("5", "4"), day_sets.day_range("20", "10")]) == [
        0,
        0,
    ]
