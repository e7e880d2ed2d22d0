"""Tests for area, district, dwelling and project metrics, using hand-computed expected values."""

from datetime import date

import pytest

from tallyhouse.plans.investments import projects
from tallyhouse.plans.properties import estate
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting


@pytest.fixture
def model(model_of):
    """Build a model with cost centres 1 and 2 in the North district, 3 in South and 4 in West."""
    districts = zip(codes("property", 1, "P1", "P2", "P3"), ("North", "South", "West"))
    costs = [("2024-01-10", 1, 100), ("2024-01-20", 1, 200)]
    costs += [("2024-03-01", 2, 600), ("2024-03-01", 3, 100)]
    areas = [("20240115", 1, 999), *[("20240131", 1, 50)] * 2, ("20240229", 2, 200)]
    areas += [("20240331", 3, 100), ("20260131", 4, 10)]
    return model_of(
        code_lists=[
            *(row | {"is_current": 1, "group_name": name} for row, name in districts),
            {
                "code_sk": 4,
                "list_name": "statement_line",
                "name": "Operations",
                "row_index": 2,
            },
            {"code_sk": 5, "list_name": "follow_up", "flag_ops": 1},
        ],
        accounts=[{"account_sk": 1, "pnl_group": "Operations", "account2_no": 4513}],
        cost_centres=[
            {"cost_centre_sk": key, "cost_centre_no": "2100", "property_no": code}
            for key, code in enumerate(("P1", "p1", "P2", "P3"), 1)
        ],
        postings=[
            make_posting(
                day,
                amount,
                cost_centre_sk=key,
                account_sk=1,
                follow_up_sk=5,
                flat_code=f"A{key}",
            )
            for day, key, amount in costs
        ],
        floor_areas=[
            dict(zip(("time_sk", "cost_centre_sk", "area_m2"), row)) for row in areas
        ],
    )


def test_drill_across_does_not_fan_out_or_drop_rows(spark, model):
    result = collect_as_dict(
        estate.ledger_area_drill_across(spark, model).drop("segment_sk"), keys=2
    )
    assert len(result) == 5
    assert result[1, date(2024, 1, 1)] == (300, 2, date(2024, 1, 31), 100)
    assert result[2, date(2024, 2, 1)] == (None, None, date(2024, 2, 29), 200)
    assert result[2, date(2024, 3, 1)] == (600, 1, None, None)


def test_cost_per_floor_area_uses_latest_snapshot_per_cost_centre(spark, model):
    assert collect_as_dict(estate.cost_per_floor_area(spark, model), keys=2) == {
        (1, 2024): (900, 300, 3),
        (2, 2024): (100, 100, 1),
        (3, 2026): (None, 10, None),
    }


def test_averages_over_dimension_members_not_postings(spark, model):
    districts_df = estate.average_per_district(spark, model).drop("level1_id", "year")
    assert collect_as_dict(districts_df) == {
        "North": (900, 2, 500),
        "South": (100, 2, 500),
    }
    cost_centres_df = estate.average_per_cost_centre(spark, model).drop(
        "line_name", "year"
    )
    assert collect_as_dict(cost_centres_df) == {
        "North": (2, 900, 450),
        "South": (1, 100, 100),
    }


def test_benchmark_includes_area_snapshot_for_twelve_months(spark, model):
    monthly = collect_as_dict(estate.district_area_benchmark(spark, model), keys=2)
    assert len(monthly) == 3 * 68
    assert monthly["North", date(2024, 1, 1)] == (300, 100, 3, 3, 3)
    assert monthly["North", date(2024, 12, 1)] == (900, 300, 3, 2, 2.5)
    assert monthly["North", date(2025, 1, 1)] == (600, 200, 3, 2, 7 / 3)
    assert monthly["North", date(2025, 2, 1)] == (600, None, None, 1, 7)
    assert monthly["West", date(2024, 12, 1)] == (None, None, None, 2, 2.5)

    yearly_df = estate.district_area_benchmark(
        spark, model, time_item="prev_year", grain="year"
    )
    assert collect_as_dict(yearly_df, keys=2)["South", date(2025, 1, 1)] == (
        100,
        100,
        1,
        2,
        2.5,
    )


def test_dwelling_register_aggregates_postings(spark, model):
    first_date = date(2024, 1, 10)
    last_date = date(2024, 1, 20)
    assert collect_as_dict(estate.dwelling_register(spark, model))["A1"] == (
        2,
        first_date,
        last_date,
        300,
        last_date,
    )


@pytest.fixture
def portfolio(model_of):
    def make_project_details(project_sk, planned_end, **columns):
        return {
            "project_sk": project_sk,
            "manager": "Kim",
            "planned_end": planned_end,
            **columns,
        }

    def make_project_posting(day, amount, **columns):
        return make_posting(day, amount, **{"project_sk": 1} | columns)

    return model_of(
        code_lists=codes("voucher_type", 1, "ye"),
        projects=[
            {"project_sk": 1, "approved_amount": 500, "final_inspection": "2020-02-29"},
            *({"project_sk": key, "approved_amount": 10} for key in (2, 3, 4)),
        ],
        project_details=[
            make_project_details(1, "2020-02-20", contractor_sk=7, phase_order=3),
            make_project_details(2, "2025-09-14", phase_order=2),
            make_project_details(3, "2025-09-15"),
            make_project_details(9, "2020-01-01"),
        ],
        postings=[
            make_project_posting(
                "2020-02-29", 1, supplier_sk=7, amount_t0=100, amount_t1=125
            ),
            make_project_posting("2022-02-28", 20, supplier_sk=8),
            make_project_posting("2022-03-01", 300),
            make_project_posting("2022-03-01", 4000, voucher_type_sk=1),
            make_project_posting("junk", 50_000),
            make_project_posting("2022-03-01", 600_000, project_sk=2, supplier_sk=7),
            make_project_posting("2022-03-01", 7_000_000, project_sk=4),
        ],
    )


def test_portfolio_delays_and_contractor_share(spark, portfolio):
    rows = projects.project_portfolio_follow_up(spark, portfolio).collect()
    assert rows == [("Kim", None, 2, 3, 2, 5.0, 520, 600_321, 1, 600_020)]


def test_project_warranties_and_estimate_revisions(spark, portfolio):
    (row,) = projects.project_warranties(spark, portfolio).collect()
    assert row[3:] == (date(2022, 2, 28), date(2025, 2, 28), 20, 320, False)
    revisions_df = projects.project_estimate_revisions(spark, portfolio).where(
        "project_sk = 1"
    )
    variances = collect_as_dict(revisions_df.drop("project_sk", "project_no"), keys=2)
    assert variances["amount_t1", "amount_t0"] == (125, 100, 25, 0.25)
    assert variances["actual", "amount_proj_current"] == (50_321, None, 50_321, None)
