"""Tests for dimension lookups, the blank member and null comparison semantics."""

from datetime import date

import pytest

from tallyhouse.model import CALENDAR, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL, ROWS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import (
    Scope,
    above,
    below,
    between,
    equals,
    is_not,
    known,
    starts_with,
)
from tallyhouse.operators.star import Dimension, StarSchema, UnknownAttributeError
from tallyhouse.plans.reports.ad_hoc import OVERHEAD_CELL
from tests.comparison import collect_as_dict, get_physical_plan
from tests.extracts import (
    generate_edge_case_tables,
    codes,
    make_posting,
    write_extracts,
)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    source_dir = write_extracts(
        tmp_path_factory.mktemp("in"),
        accounts=[{"account_sk": 1, "account_no": 2}, {"account_sk": 2}],
        code_lists=codes("function", 1, "Öst", "Ost", "öst ") + codes("kind", 4, "Öst"),
        postings=[
            make_posting("2024-02-29", 1, account_sk=1, function_sk=1),
            make_posting("2024-03-01", 2, account_sk=2, function_sk=2),
            make_posting("2023-02-29", 3, account_sk=-1, function_sk=3),
            make_posting("2019-12-31", 4, function_sk=4),
        ],
    )
    return open_model(spark, source_dir).star(ACTUALS)


@pytest.mark.parametrize(
    "condition, passing",
    [
        (is_not("account_no", 2), {2, 3, 4}),
        (below("account_no", 1), {2, 3, 4}),
        (equals("account_no", 0), {2, 3, 4}),
        (above("account_no", 0), {1}),
        (known("account_member"), {1, 2}),
        (equals("function_code", "ÖST"), {1}),
        (equals("function_code", ""), {4}),
        (starts_with("function_code", "ö"), {1, 3}),
        (equals("account_no", 2) | equals("function_code", "ost"), {1, 2}),
        (~Scope(known("account_member"), above("actual", 1)), {1, 3, 4}),
        (HAS_DATE, {1, 2}),
        (below("year", 2024), {3, 4}),
        (equals("year", 1999), set()),
        (equals("is_last_day", True), {1}),
        (between("calendar_date", date(2024, 3, 1), date(2024, 3, 31)), {2}),
    ],
)
def test_conditions_handle_nulls_case_and_accents(star, condition, passing):
    assert {
        row.actual for row in star.rows("actual", where=condition).collect()
    } == passing


def test_null_and_unmatched_keys_map_to_blank_member(star):
    assert collect_as_dict(
        evaluate_figures(star, {"actual": ACTUAL}, ["account_member"])
    ) == {1: 1, 2: 2, None: 7}


def test_unused_dimensions_are_not_scanned(star):
    assert get_physical_plan(star.rows("actual", "account_no")).count("FileScan") == 2


def test_unknown_attribute_error_includes_attribute_name(star):
    with pytest.raises(UnknownAttributeError, match="acount_no"):
        star.rows("acount_no")


def test_attribute_names_are_unique_across_model(star):
    names = [name for dimension in star.dimensions for name in dimension.attributes]
    names += [*star.fact.columns, *star.calendar.attributes()]
    assert len(names) == len(set(names))


def test_filter_and_negation_counts_sum_to_total(model_of):
    tables = generate_edge_case_tables(seed=2)
    star = model_of(**tables).star(ACTUALS)
    counts = {
        "inside": ROWS.within(OVERHEAD_CELL),
        "outside": ROWS.within(~OVERHEAD_CELL),
    }
    assert sum(evaluate_figures(star, counts).first()) == len(tables["postings"])


def test_snowflake_lookup_uses_current_row_with_lowest_key(model_of):
    versions = [(1, "P1", 0), (2, "p1", 1), (3, "P1", 1), (4, "P2", None)]
    model = model_of(
        code_lists=[
            {
                "code_sk": key,
                "list_name": "property",
                "code": code,
                "is_current": is_current,
            }
            for key, code, is_current in versions
        ],
        cost_centres=[
            {"cost_centre_sk": key, "property_no": f"P{key}"} for key in (1, 2)
        ],
        postings=[
            make_posting("2024-01-01", 10 * key, cost_centre_sk=key)
            for key in (1, 2, 3)
        ],
    )
    totals_df = evaluate_figures(
        model.star(ACTUALS), {"actual": ACTUAL}, ["property_sk"]
    )
    assert collect_as_dict(totals_df) == {2: 10, None: 50}


def test_star_schema_accepts_arbitrary_dataframes(spark):
    invoices_df = spark.sql(
        "VALUES (1, 5), (1, 6), (2, 7), (3, 8) AS t(vendor, amount)"
    )
    vendors_df = spark.sql("VALUES (1, 'SE'), (2, 'DK') AS t(vendor, country)")
    star = StarSchema(invoices_df, [Dimension.of(vendors_df, "vendor")], CALENDAR)
    totals_df = evaluate_figures(
        star, {"amount": Measure("Invoiced", "amount")}, ["country"]
    )
    assert collect_as_dict(totals_df) == {"SE": 11, "DK": 7, None: 8}
