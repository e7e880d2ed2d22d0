"""Tests for business segment and maintenance reports against hand-calculated results."""

import pytest

from tallyhouse.plans.segments import business, maintenance
from tests.comparison import collect_as_dict
from tests.extracts import codes, make_posting

# Per segment: base attributes that match its filter, overrides that still match, and overrides
# that each violate exactly one condition.
CASES = {
    business.segment_operating_result: (
        {},
        {"line.row_index": [6]},
        {"line.row_index": [7]},
    ),
    business.segment_management: (
        {"centre.flag_mgmt": 1, "project.flag_mgmt": 1, "follow_up.flag_mgmt": 1},
        {
            "account.flag_mgmt": [0, 1],
            "line.row_index": [4, 6],
            "counterparty.code": ["x999"],
        },
        {
            "account.flag_mgmt": [2],
            "centre.flag_mgmt": [None],
            "project.flag_mgmt": [0],
            "follow_up.flag_mgmt": [2],
            "follow_up.group_code": ["917"],
            "account.account_no": [3541, 4798],
            "counterparty.code": [" 6009 ", "06010", "999", "9999"],
            "line.row_index": [5, 7],
        },
    ),
    business.segment_shared_cost_centre: (
        {"centre.cost_centre_no": "2998", "follow_up.flag_cc": 1},
        {"line.row_index": [4], "follow_up.group_code": ["917 "]},
        {
            "account.flag_cc": [2],
            "counterparty.flag_cc": [2],
            "follow_up.flag_cc": [None],
            "follow_up.group_code": ["917"],
            "centre.cost_centre_no": [" 2998", "2990"],
            "line.row_index": [5],
        },
    ),
    business.segment_management_external: (
        {
            f"{name}.flag_ext": 1
            for name in ("centre", "follow_up", "project", "counterparty")
        },
        {"line.row_index": [9], "follow_up.group_code": ["917"]},
        {"account.flag_ext": [2]}
        | {
            f"{name}.flag_ext": [None]
            for name in ("centre", "follow_up", "project", "counterparty")
        },
    ),
    business.segment_au: (
        {"centre.cost_centre_no": "2990", "follow_up.flag_au": 1},
        {"account.account_no": [7699], "line.row_index": [5]},
        {
            "account.flag_au": [2],
            "follow_up.flag_au": [0],
            "follow_up.group_code": ["917"],
            "centre.cost_centre_no": ["2998"],
            "account.account_no": [7700],
            "line.row_index": [7],
        },
    ),
    business.segment_operations: (
        {"centre.cost_centre_no": "2100", "follow_up.flag_ops": 1},
        {"centre.label": ["1100"], "line.row_index": [9]},
        {
            "centre.cost_centre_no": ["1200", None],
            "follow_up.flag_ops": [2],
            "follow_up.group_code": ["917"],
        },
    ),
    business.segment_lth: (
        {"account.account2_no": 4513, "account.account_no": 4513},
        {"account.account_no": [1], "follow_up.group_code": ["917"]},
        {"account.account2_no": [4514, None]},
    ),
    business.segment_admin: (
        {
            "centre.adm_op_id": "10",
            "centre.label": "1100 Finance",
            "centre.cost_centre_no": "1100",
        },
        {"centre.cost_centre_no": ["2100"]},
        {
            "centre.adm_op_id": ["010"],
            "centre.label": ["Finance"],
            "follow_up.group_code": ["917"],
        },
    ),
}


def build_variant_tables(variants):
    """Build one posting per variant with its own dimension rows. The n-th has amount 2 ** n."""
    tables = {
        name: []
        for name in "postings accounts cost_centres projects code_lists".split()
    }
    for n, attributes in enumerate(variants):
        dimension_rows = {
            "account": ("accounts", {"account_sk": n, "pnl_group": str(n)}),
            "centre": ("cost_centres", {"cost_centre_sk": n}),
            "project": ("projects", {"project_sk": n}),
            "line": (
                "code_lists",
                {"code_sk": n, "list_name": "statement_line", "name": str(n)},
            ),
            "follow_up": ("code_lists", {"code_sk": 100 + n, "list_name": "follow_up"}),
            "counterparty": (
                "code_lists",
                {"code_sk": 200 + n, "list_name": "counterparty"},
            ),
        }
        for name, value in attributes.items():
            dimension, column = name.split(".")
            dimension_rows[dimension][1][column] = value
        for table, row in dimension_rows.values():
            tables[table].append(row)
        foreign_keys = dict.fromkeys(("account_sk", "cost_centre_sk", "project_sk"), n)
        foreign_keys |= {"follow_up_sk": 100 + n, "counterparty_sk": 200 + n}
        tables["postings"].append(make_posting("2024-05-01", 2**n, **foreign_keys))
    return tables


@pytest.mark.parametrize("job", CASES)
def test_segment_excludes_postings_that_fail_any_condition(spark, model_of, job):
    base_attributes, *override_sets = CASES[job]
    passing, failing = (
        [
            base_attributes | {name: value}
            for name, values in overrides.items()
            for value in values
        ]
        for overrides in override_sets
    )
    rows = job(
        spark, model_of(**build_variant_tables([base_attributes, *passing, *failing]))
    ).collect()
    assert f"{int(sum(row.actual for row in rows)):b}" == "1" * (1 + len(passing))


@pytest.fixture
def upkeep(model_of):
    """Return a maintenance model factory: two cost centres, two projects and overlapping rules."""

    def make_rule(rule_sk, report, line_no, line_name, **conditions):
        return {
            "rule_sk": rule_sk,
            "report": report,
            "line_no": line_no,
            "line_name": line_name,
            **conditions,
        }

    def make_actual(amount, account_sk, shared_sk):
        foreign_keys = {
            "account_sk": account_sk,
            "cost_centre_sk": shared_sk,
            "project_sk": shared_sk,
        }
        return make_posting("2025-03-01", amount, **foreign_keys)

    def build_model(*orders):
        repair_keys = {
            "time_sk": "20250301",
            "account_sk": 1,
            "cost_centre_sk": 1,
            "project_sk": 1,
        }
        return model_of(
            code_lists=[
                {
                    "code_sk": 1,
                    "list_name": "statement_line",
                    "name": "Upkeep",
                    "row_index": 3,
                },
                codes("property", 2, "P1")[0]
                | {"is_current": 1, "group_name": "North"},
            ],
            accounts=[
                {"account_sk": key, "account_no": number, "pnl_group": "upkeep"}
                for key, number in ((1, 4210), (2, 4510), (3, None))
            ],
            cost_centres=[
                {"cost_centre_sk": 1, "cost_centre_no": "2100", "property_no": "P1"},
                {"cost_centre_sk": 2, "cost_centre_no": "2998"},
            ],
            projects=[
                {"project_sk": 1, "unit_code": "FV"},
                {"project_sk": 2, "unit_code": "OM"},
            ],
            maintenance_rules=[
                make_rule(1, "segment", 20, "Repairs", account_to=4299),
                make_rule(2, "segment", 10, "Rebuilding", unit_code="om"),
                make_rule(
                    3, "segment", 10, "Another name", account_from=4999, account_to=4200
                ),
                make_rule(
                    4, "development", 1, "Painting", account_from=4500, unit_code="OM"
                ),
                make_rule(
                    5, "Development", 1, "Paint", account_from=4510, account_to=4510
                ),
                make_rule(6, "development", 2, None, account_from=4400),
                make_rule(7, "development", 3, "Damage", follow_up_code="902"),
            ],
            postings=[
                *(
                    make_actual(1, 1, 1),
                    make_actual(20, 1, 2),
                    make_actual(300, 2, 2),
                    make_actual(4000, 3, 1),
                ),
                make_actual(50_000, 9, 1),
            ],
            budget_lines=[repair_keys | {"time_sk": 20250101, "budget_t0": 500}],
            order_list=[
                repair_keys | {"frozen_on": "2025-08-31"} | order for order in orders
            ],
        )

    return build_model


@pytest.mark.parametrize(
    "axis, first, second",
    [
        ("district", "North", None),
        ("cost_centre_no", "2100", "2998"),
        ("unit_code", "FV", "OM"),
    ],
)
def test_maintenance_lines_aggregate_by_any_attribute(
    spark, upkeep, axis, first, second
):
    report_df = maintenance.maintenance_segment_report(
        spark, upkeep(), [axis], ["actual"]
    )
    assert collect_as_dict(report_df, keys=3) == {
        (first, 20, "Repairs"): 1,
        (first, None, "Other maintenance"): 4000,
        (second, 20, "Repairs"): 20,
        (second, 10, "Rebuilding"): 300,
    }


def test_latest_snapshot_orders_are_included_regardless_of_status_and_date(
    spark, upkeep
):
    orders = [
        {"amount_orig": 100, "order_status": "started"},
        {"amount_orig": 9000, "order_status": "Cancelled"},
        {"amount_orig": 5, "time_sk": None},
        {"amount_orig": 777, "frozen_on": "2025-07-31"},
    ]
    report_df = maintenance.maintenance_segment_report(spark, upkeep(*orders))
    assert collect_as_dict(report_df.where("property_sk = 2"), keys=4) == {
        (2, 2025, 20, "Repairs"): (4, 1, 500, 9100),
        (2, None, 20, "Repairs"): (1, None, None, 5),
        (2, 2025, None, "Other maintenance"): (1, 4000, None, None),
    }


def test_development_total_does_not_double_count_overlapping_lines(spark, upkeep):
    report_df = maintenance.maintenance_development_report(spark, upkeep())
    assert collect_as_dict(report_df, keys=5) == {
        (2, 2025, False, 1, "Painting"): (1, 300, None),
        (2, 2025, False, 2, None): (1, 300, None),
        (2, 2025, False, None, "Other maintenance"): (1, 20, None),
        (2, 2025, True, None, None): (2, 320, None),
    }


def test_maintenance_report_supports_large_rule_sets_and_any_measure(
    spark, upkeep, as_if_huge
):
    rules_df = spark.range(20_000).selectExpr(
        *(
            f"id AS {name}"
            for name in ("rule_sk", "line_no", "account_from", "account_to")
        ),
        *(
            f"string(NULL) AS {name}"
            for name in ("line_name", "unit_code", "follow_up_code")
        ),
        "'segment' AS report",
    )
    report_df = maintenance.maintenance_segment_report(
        spark, upkeep(), [], ["budget_used"], rules_df
    )
    assert collect_as_dict(report_df.drop("line_name")) == {
        4210: 21 / 500,
        4510: None,
        None: None,
    }
