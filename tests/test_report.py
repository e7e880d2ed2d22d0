"""How scopes, filters, axes, totals and statement lines interact, using hand-computed results."""

import pytest

from tallyhouse.model import open_model
from tallyhouse.model.investments import INVESTMENT_LINES, RESULT_LINES
from tallyhouse.model.measures import ACTUAL, AVERAGE_DEBIT, BUDGETED
from tallyhouse.model.segments import SEGMENTS
from tallyhouse.operators.display import THOUSANDS
from tallyhouse.operators.report import Figure, evaluate_figures
from tallyhouse.operators.scopes import Scope, keep_filters, equals, whatever
from tallyhouse.operators.statements import pivot_measures, aggregate_over_members
from tallyhouse.operators.time_items import LTM_AVG, YOY_DIFF, YOY_PCT, YTD
from tallyhouse.plans.reports.ad_hoc import Report, ad_hoc_report, selectable_pivot
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting, write_extracts

RENT = equals("account_no", 3011)
CAPITALISED = equals("account_no", 3871)
PLAIN_AND_CAPITALISED_MEASURES = {
    "plain": ACTUAL,
    "capitalised": ACTUAL.within(CAPITALISED),
}


def accounts(*account_numbers):
    return [
        {"account_sk": n, "account_no": n, "account2_no": n // 10 * 10}
        for n in account_numbers
    ]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    source = write_extracts(
        tmp_path_factory.mktemp("in"),
        accounts=accounts(3011, 3871),
        postings=[
            make_posting("2024-01-10", 10, account_sk=3011),
            make_posting("2024-02-10", 4, account_sk=3871),
            make_posting("2024-01-10", -30, account_sk=3011, company_sk=1),
            make_posting("2024-05-10", 100, account_sk=3871, company_sk=2),
        ],
    )
    return open_model(spark, source).star_for(ACTUAL)


def test_scope_overrides_filter_on_same_attribute_only(star):
    assert tuple(
        evaluate_figures(star, PLAIN_AND_CAPITALISED_MEASURES, where=RENT).first()
    ) == (-20, 104)
    assert tuple(
        evaluate_figures(
            star, PLAIN_AND_CAPITALISED_MEASURES, where=equals("account2_no", 3010)
        ).first()
    ) == (-20, None)


def test_rows_outside_filter_add_no_groups_but_count_in_totals(star):
    assert collect_as_dict(
        evaluate_figures(
            star, PLAIN_AND_CAPITALISED_MEASURES, where=RENT, rollup=["company_sk"]
        ),
        keys=2,
    ) == {
        (1, None): (10, 4),
        (1, 1): (-30, None),
        (0, None): (-20, 104),
    }


def test_scope_on_grouping_column_repeats_value_for_every_group(star):
    assert collect_as_dict(
        evaluate_figures(star, PLAIN_AND_CAPITALISED_MEASURES, ["account_no"])
    ) == {3011: (-20, 104), 3871: (104, 104)}
    capitalised_df = evaluate_figures(
        star,
        {"capitalised": PLAIN_AND_CAPITALISED_MEASURES["capitalised"]},
        rollup=["account_no"],
    )
    assert collect_as_dict(capitalised_df, keys=2) == {
        (0, None): 104,
        (1, 3011): 104,
        (1, 3871): 104,
    }


def test_keep_filters_preserves_grouping_filter(star):
    figures = {"plain": ACTUAL, "capitalised": ACTUAL.within(keep_filters(CAPITALISED))}
    assert collect_as_dict(evaluate_figures(star, figures, ["account_no"])) == {
        3011: (-20, None),
        3871: (104, 104),
    }


def test_scope_can_remove_grouping_filter_without_adding_one(star):
    figures = {"own": ACTUAL, "all": ACTUAL.within(whatever("account_no"))}
    assert collect_as_dict(evaluate_figures(star, figures, ["account_no"], RENT)) == {
        3011: (-20, 84)
    }


def test_filter_overrides_apply_to_time_series(star):
    figures = {
        name: Figure(measure, time=YTD)
        for name, measure in PLAIN_AND_CAPITALISED_MEASURES.items()
    }
    march_rent = Scope(RENT, equals("period_code", "202403"))
    result_df = evaluate_figures(
        star, figures, ["company_sk", "account_no"], march_rent, grains=["month"]
    )
    assert collect_as_dict(
        result_df.select("company_sk", *PLAIN_AND_CAPITALISED_MEASURES)
    ) == {None: (10, 4), 1: (-30, None)}
    result_df = evaluate_figures(
        star, figures, ["company_sk"], march_rent, grains=["month"]
    )
    assert collect_as_dict(
        result_df.select("company_sk", *PLAIN_AND_CAPITALISED_MEASURES)
    ) == {None: (10, 4), 1: (-30, None)}


def test_totals_use_base_aggregates_not_displayed_values(star):
    figures = {"unsigned": Figure(ACTUAL, positive=True), "mean": AVERAGE_DEBIT}
    assert collect_as_dict(
        evaluate_figures(star, figures, rollup=["account_no"]), keys=2
    ) == {
        (1, 3011): (20, 10),
        (1, 3871): (104, 52),
        (0, None): (84, 38),
    }


def test_mean_over_members_is_unweighted(star):
    assert tuple(aggregate_over_members(star, AVERAGE_DEBIT, "company_sk").first()) == (
        2,
        107,
        53.5,
    )


def test_pivot_keeps_all_columns_and_applies_pivot_column_filters(star):
    not_summer = equals("tertial", 1, 3)
    pivot_df = pivot_measures(
        star, {"sum": ACTUAL}, ["year"], "tertial", [1, 2, 3], not_summer
    )
    assert pivot_df.first().asDict() == {
        "year": 2024,
        "sum_1": -16,
        "sum_2": None,
        "sum_3": None,
    }
    rent_or_summer = RENT | equals("tertial", 2)
    pivot_df = pivot_measures(
        star, {"sum": ACTUAL}, ["account_no"], "tertial", [1, 2], rent_or_summer
    )
    assert collect_as_dict(pivot_df) == {3011: (-20, None), 3871: (None, 100)}


def test_invalid_report_definitions_raise_value_error(spark, star, model_of):
    with pytest.raises(ValueError, match="needs a grain"):
        evaluate_figures(star, {"ytd": Figure(ACTUAL, time=YTD)})
    with pytest.raises(ValueError, match="year"):
        evaluate_figures(
            star, PLAIN_AND_CAPITALISED_MEASURES, ["year"], grains=["month"]
        )
    with pytest.raises(ValueError, match="account_no"):
        evaluate_figures(
            star,
            PLAIN_AND_CAPITALISED_MEASURES,
            where=RENT | equals("year", 2024),
            grains=["month"],
        )
    with pytest.raises(ValueError, match="unknown measure profit"):
        selectable_pivot(spark, model_of(), measures=["profit"])
    with pytest.raises(ValueError, match="season"):
        selectable_pivot(spark, model_of(), column="season")


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    activities = ["2000", "4410", "1110", "7120", "7510"]

    def make_project_posting(activity, actual, day="2024-01-10", **overrides):
        keys = {
            "account_sk": 1110,
            "voucher_type_sk": 10,
            "follow_up_sk": 20,
            "cost_centre_sk": 1,
        }
        return make_posting(
            day, actual, activity_sk=activities.index(activity), **keys | overrides
        )

    source = write_extracts(
        tmp_path_factory.mktemp("in"),
        accounts=accounts(1110, 7998),
        cost_centres=[{"cost_centre_sk": 1, "cost_centre_no": "2990"}],
        code_lists=[
            *codes("activity", 0, *activities),
            *codes("voucher_type", 10, "LF", "YE"),
            *({**row, "flag_au": 1} for row in codes("follow_up", 20, "900", "907")),
        ],
        postings=[
            make_project_posting("2000", 1000),
            make_project_posting("4410", 100),
            make_project_posting("4410", 7, voucher_type_sk=11),
            make_project_posting("1110", 200, day="2024-02-10"),
            make_project_posting("7120", -50),
            make_project_posting("7510", 25),
            make_project_posting("2000", 10, account_sk=7998, follow_up_sk=21),
        ],
    )
    return open_model(spark, source)


def evaluate_statement(project, measure, *conditions):
    lines = INVESTMENT_LINES | {"result": RESULT_LINES["total"]}
    figures = {name: Figure(measure, (line,)) for name, line in lines.items()}
    return evaluate_figures(
        project.star_for(ACTUAL), figures, where=Scope(*conditions)
    ).first()


def test_investment_totals_double_count_vat_and_grants(project):
    statement = evaluate_statement(project, ACTUAL)
    assert (
        statement.investments,
        statement.gross,
        statement.net,
        statement.result,
    ) == (968, 943, 1260, 10)


def test_some_terms_use_actuals_in_budget_report(project):
    statement = evaluate_statement(project, BUDGETED)
    assert (statement.investments, statement.abortive, statement.land) == (
        1275,
        10,
        None,
    )


def test_offsetting_terms_return_zero_not_null(project):
    statement = evaluate_statement(project, ACTUAL, equals("voucher_type_sk", 11))
    assert (statement.investments, statement.vat, statement.net, statement.result) == (
        -7,
        None,
        0,
        0,
    )


def test_inner_scope_takes_precedence_and_time_calculation_applies_per_term(project):
    figures = {
        name: Figure(ACTUAL, (SEGMENTS["au"], INVESTMENT_LINES[name]), LTM_AVG)
        for name in ("investments", "abortive")
    }
    february = equals("period_code", "202402")
    result_df = evaluate_figures(
        project.star(), figures, where=february, grains=["month"]
    )
    # Spending within the segment is 1,275 over two months; each other term falls in one month.
    assert tuple(result_df.select(*figures).first()) == (1275 / 2 - 107 - 10 - 200, 10)


def test_absolute_value_is_applied_last_and_percentages_are_not_scaled(model_of):
    star = model_of(
        postings=[make_posting("2023-05-01", 3000), make_posting("2024-05-01", 1000)]
    ).star()
    figures = {
        "change": Figure(ACTUAL, time=YOY_DIFF, scale=THOUSANDS, positive=True),
        "share": Figure(ACTUAL, time=YOY_PCT, scale=THOUSANDS),
    }
    row = evaluate_figures(
        star, figures, where=equals("year", 2024), grains=["year"]
    ).first()
    assert (row.change, row.share) == (2, pytest.approx(-2 / 3))


def test_ad_hoc_report_combines_all_six_calculation_groups(spark, project):
    report = Report.from_settings(
        {
            "measures": ["actual"],
            "where": [["calendar_date", "between", "2024-01-01", "2024-01-20"]],
            "grains": ["year"],
            "positive": True,
            "segments": ["au"],
            "result_lines": ["staff", "total"],
            "investment_lines": ["vat", "net"],
            "time_items": ["ytd"],
            "scale": "thousands",
        }
    )
    result_df = ad_hoc_report(spark, project, report)
    assert collect_as_dict(
        result_df.select("result_line", "investment_line_ordinal", "actual"), keys=2
    ) == {
        ("Total personalkostnad", 0): None,
        ("Total personalkostnad", 1): None,
        ("Total resultatposter", 0): 0,
        ("Total resultatposter", 1): 0.01,
    }
