"""Base measures and filter conditions shared across reports."""

from collections.abc import Iterable, Mapping
from typing import TypeVar

from tallyhouse.functions.formats import PERCENT_FORMAT, TWO_DECIMAL_FORMAT
from tallyhouse.model.ledger import ACTUALS, LEDGER_AMOUNTS
from tallyhouse.operators.measures import Measure
from tallyhouse.operators.scopes import equals

Item = TypeVar("Item")

RESULT_ACCOUNTS = equals("account_type", "result")
BALANCE_ACCOUNTS = equals("account_type", "balance")
CANCELLED = equals("order_status", "cancelled")

ROWS = Measure("Rows", "1", format=TWO_DECIMAL_FORMAT)
POSTINGS = Measure("Postings", f"CASE WHEN scenario = '{ACTUALS}' THEN 1 END")
ACTUAL = Measure("Actual", "actual")
DEBIT = Measure("Debit", "CASE WHEN actual > 0 THEN actual END")
CREDIT = Measure("Credit", "CASE WHEN actual < 0 THEN actual END")
BUDGETED = Measure("Budget", "budget_t0")
ORDERED = Measure("Ordered", "amount_orig")
FLOOR_AREA = Measure("Floor area", "area_m2")

# Each ledger row has amounts for only one scenario, so these two measures can be summed per row.
# BALANCE is the closing balance when aggregated over a full year or the year to date.
OVER_BUDGET = Measure("Actual-Budget", "coalesce(actual, -budget_t0)")
BALANCE = Measure("Balance", "coalesce(opening_balance, actual)")

BUDGET_SHARE = Measure(
    "Budget share %", BUDGETED.amount, per=ACTUAL.amount, format=PERCENT_FORMAT
)
BUDGET_USED = Measure(
    "Förbrukningsgrad", ACTUAL.amount, per=BUDGETED.amount, format=PERCENT_FORMAT
)
ACTUAL_PER_POSTING = Measure(
    "Actual/posting", ACTUAL.amount, POSTINGS.amount, format=TWO_DECIMAL_FORMAT
)
AVERAGE_DEBIT = Measure(
    "Debit/posting",
    DEBIT.amount,
    per="CASE WHEN actual > 0 THEN 1 END",
    format=TWO_DECIMAL_FORMAT,
)

# Measures that users can select by name: the sum of each amount column, plus the measures above.
MEASURES = {column: Measure(column, column) for column in LEDGER_AMOUNTS} | {
    "row_count": ROWS,
    "posting_count": POSTINGS,
    "actual": ACTUAL,
    "debit": DEBIT,
    "credit": CREDIT,
    "budget": BUDGETED,
    "ordered": ORDERED,
    "over_budget": OVER_BUDGET,
    "closing_balance": BALANCE,
    "budget_share": BUDGET_SHARE,
    "budget_used": BUDGET_USED,
    "actual_per_posting": ACTUAL_PER_POSTING,
    "average_debit": AVERAGE_DEBIT,
}


def select_by_name(
    catalogue: Mapping[str, Item], names: Iterable[str], item_type: str
) -> dict[str, Item]:
    """Return the named catalogue entries. Unknown names raise a ValueError listing valid ones."""
    names = list(names)
    if unknown := [name for name in names if name not in catalogue]:
        raise ValueError(
            f"unknown {item_type} {', '.join(unknown)}; choose among {', '.join(catalogue)}"
        )
    return {name: catalogue[name] for name in names}


def get_measures(*names: str) -> dict[str, Measure]:
    """Look up measures by name in ``MEASURES``."""
    return select_by_name(MEASURES, names, "measure")
