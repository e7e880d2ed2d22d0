"""The many-to-many join of voucher texts to order cases, checked against hand-computed results."""

import pytest

from tallyhouse.plans.loads.refresh import order_list_latest
from tallyhouse.plans.orders import cases
from tests.comparison import collect_as_dict
from tests.conftest import LARGE_TABLE_CONF
from tests.extracts import make_posting


@pytest.fixture(params=[{}, LARGE_TABLE_CONF], ids=["small", "huge"])
def model(request, configure, model_of):
    configure(request.param)
    orders = [
        ("WO-1", "ordered", "2025-07-31", None),
        ("wo-1", "done", "2025-08-31", 7.0),
        ("wo-1", "done", "2025-08-31", 7.5),
        ("WO-2", "cancelled", "2025-07-31", None),
        (None, "cancelled", None, None),
    ]
    posting_rows = [
        ("Wo-1", 1, 1),
        ("Wo-1", 1, 1),
        ("WO-2", 20, 2),
        ("WO-2 ", 300, 1),
        (None, 4000, 1),
    ]
    return model_of(
        accounts=[{"account_sk": 1, "account2_no": 4513}],
        order_list=[
            dict(zip(("case_no", "order_status", "frozen_on", "company_sk"), order))
            for order in orders
        ],
        postings=[
            make_posting("2025-08-01", amount, voucher_text=text, account_sk=account)
            for text, amount, account in posting_rows
        ],
    )


def test_posting_is_counted_once_per_status_and_once_in_total(spark, model):
    assert collect_as_dict(
        cases.actuals_by_order_status(spark, model).drop("year"), keys=2
    ) == {
        (False, "ordered"): (2, 2),
        (False, "done"): (2, 2),
        (False, "cancelled"): (1, 20),
        (True, None): (3, 22),
    }


def test_filters_propagate_across_join_in_both_directions(spark, model):
    orders = cases.orders_behind_postings(spark, model).collect()
    assert sorted(row.case_no for row in orders) == ["WO-1", "wo-1", "wo-1"]
    assert [
        row.actual for row in cases.postings_behind_orders(spark, model).collect()
    ] == [20]


def test_order_list_keeps_only_latest_global_snapshot(spark, model):
    rows = order_list_latest(spark, model).select("case_no", "company_sk").collect()
    assert len(rows) == 2 and set(rows) == {("wo-1", 7), ("wo-1", None)}
