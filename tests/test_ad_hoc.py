"""Tests for ad hoc report options: typed filters, sorting, formats, full-year and area metrics."""

import pytest

from tallyhouse.model import CALENDAR
from tallyhouse.operators.calendar import _get_attribute_type
from tallyhouse.plans.reports.ad_hoc import Report, ad_hoc_report
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting


def make_area_row(day, cost_centre_sk, area_m2):
    return {
        "time_sk": day.replace("-", ""),
        "cost_centre_sk": cost_centre_sk,
        "area_m2": area_m2,
    }


@pytest.fixture
def report(spark, model_of):
    """Return a report runner over two districts with one cost centre each.

    Only the first district is in the operations segment.
    """
    properties = zip(codes("property", 1, "P1", "P2"), ("North", "South"), ("2", "1"))
    model = model_of(
        code_lists=[
            *(
                row | {"is_current": 1, "group_name": name, "group_code": code}
                for row, name, code in properties
            ),
            *codes("counterparty", 3, "999", "EXT"),
            {"code_sk": 5, "list_name": "follow_up", "flag_ops": 1},
            {
                "code_sk": 6,
                "list_name": "statement_line",
                "name": "Rents",
                "row_index": 1,
            },
            {
                "code_sk": 7,
                "list_name": "statement_line",
                "name": "Maintenance",
                "row_index": 30,
            },
        ],
        accounts=[
            {"account_sk": 1, "account_no": 4921, "pnl_group": "maintenance"},
            {"account_sk": 2, "account_no": 500, "pnl_group": "rents"},
        ],
        cost_centres=[
            {"cost_centre_sk": 1, "cost_centre_no": "2100", "property_no": "P1"},
            {"cost_centre_sk": 2, "cost_centre_no": "1100", "property_no": "P2"},
        ],
        postings=[
            make_posting(
                "2023-02-10", 800, account_sk=1, cost_centre_sk=1, follow_up_sk=5
            ),
            make_posting(
                "2024-02-10", 1200, account_sk=1, cost_centre_sk=1, follow_up_sk=5
            ),
            make_posting(
                "2024-02-11", 600, account_sk=2, cost_centre_sk=2, counterparty_sk=3
            ),
            make_posting("2024-11-01", 7, counterparty_sk=4),
        ],
        budget_lines=[
            {"time_sk": day, "budget_t0": 1000} for day in (20240101, 20241201)
        ],
        floor_areas=[
            *(
                make_area_row("2023-02-28", 1, 80),
                make_area_row("2024-02-15", 1, 90),
                make_area_row("2024-02-29", 1, 100),
            ),
            *(make_area_row("2024-01-31", 2, 150), make_area_row("2024-03-31", 2, 999)),
        ],
    )

    def run_report(**settings):
        report_config = Report.from_settings({"measures": ["actual"]} | settings)
        return ad_hoc_report(spark, model, report_config)

    return run_report


FEBRUARY_QUERY = {"grains": ["month"], "where": [["period_code", "equals", 202402]]}


@pytest.mark.parametrize(
    "test, expected",
    [
        (["account_no", "starts_with", "4"], 2000),
        (["account_no", "equals", "4921"], 2000),
        (["account_no", "below", "1000"], 607),
        (["counterparty_code", "equals", 999], 600),
        (["calendar_date", "above", "2024-02-10"], 607),
        (["is_first_day", "equals", "true"], 7),
    ],
)
def test_filter_literal_is_cast_to_attribute_type(report, test, expected):
    assert report(where=[test]).first().actual == expected


@pytest.mark.parametrize(
    "test",
    [
        ["account_no", "equals", "rent"],
        ["counterparty_code", "below", 9],
        ["month_start", "above", 1],
    ],
)
def test_rejects_filter_literal_of_incompatible_type(report, test):
    with pytest.raises(ValueError, match=f"{test[0]} is of type"):
        report(where=[test])


def test_calendar_schema_matches_types_inferred_from_names(spark):
    assert all(
        dtype == _get_attribute_type(name)
        for name, dtype in CALENDAR.days(spark).dtypes[1:]
    )


def test_labels_include_sort_positions(report):
    result_df = report(by=["line_name", "district", "month_name"]).drop("actual")
    assert collect_as_dict(result_df, keys=3) == {
        ("Rents", "South", "February"): (1, 1, 2),
        ("Maintenance", "North", "February"): (2, 2, 2),
        (None, None, "November"): (0, 0, 11),
    }


def test_time_item_format_overrides_measure_format(report):
    measures = ["actual", "row_count", "budget_used"]
    result_df = report(
        measures=measures,
        time_items=["ytd", "yoy_pct"],
        formatted=True,
        **FEBRUARY_QUERY,
    )
    assert collect_as_dict(
        result_df.select("time_item", *(f"{name}_text" for name in measures))
    ) == {
        "Year to date": ("1,800", "3.00", "180.0 %"),
        "Change on previous year %": ("125.0 %", "100.0 %", None),
    }


def test_reports_full_year_alongside_ytd(report):
    settings = {"time_items": ["ytd", "full_year"], "segments": ["operating_result"]}
    result_df = report(measures=["actual", "budget"], **settings, **FEBRUARY_QUERY)
    assert collect_as_dict(result_df.select("time_item", "actual", "budget")) == {
        "Year to date": (600, 1000),
        "Full year": (607, 2000),
    }


def test_area_is_computed_per_time_item_and_segment(report):
    settings = {
        "time_items": ["value", "ytd", "prev_year"],
        "segments": ["operations", "operating_result"],
    }
    result_df = report(per_area=True, **settings, **FEBRUARY_QUERY)
    area_df = result_df.select(
        "business_segment_ordinal", "time_item", "area_m2", "actual_per_m2"
    )
    assert collect_as_dict(area_df, keys=2) == {
        (0, "Value"): (100, 12),
        (0, "Year to date"): (100, 12),
        (0, "Previous year"): (80, 10),
        (1, "Value"): (100, 6),
        (1, "Year to date"): (250, 2.4),
        (1, "Previous year"): (80, None),
    }
    with pytest.raises(ValueError, match="cannot be set beside"):
        report(per_area=True, time_items=["yoy_pct"], **FEBRUARY_QUERY)


def test_grouping_by_account_attribute_does_not_split_area(report):
    result_df = report(
        per_area=True,
        rollup=["line_name", "district"],
        time_items=["ytd"],
        **FEBRUARY_QUERY,
    )
    area_df = result_df.where("actual > 0").select(
        "depth", "line_name", "district", "area_m2"
    )
    assert collect_as_dict(area_df, keys=3) == {
        (0, None, None): 250,
        (1, "Rents", None): 250,
        (1, "Maintenance", None): 250,
        (2, "Rents", "South"): 150,
        (2, "Maintenance", "North"): 100,
    }


@pytest.mark.parametrize("by", [[], ["district"]])
def test_district_mean_weights_districts_equally(report, by):
    result_df = report(
        by=by, per_area=True, district_mean=True, time_items=["ytd"], **FEBRUARY_QUERY
    )
    means_df = result_df.select("actual_district_avg", "actual_per_m2_district_avg")
    assert set(means_df.collect()) == {(900, 8)}
    segment_df = report(
        by=by, district_mean=True, segments=["operations"], **FEBRUARY_QUERY
    )
    assert {row.actual_district_avg for row in segment_df.collect()} == {1200}
