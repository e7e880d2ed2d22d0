"""The ledger fact table: a union of actuals, budget, opening balances and open orders.

Each scenario has its own amount columns, so summing a column never mixes scenarios.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal
from tallyhouse.operators.summaries import get_latest_snapshot
from tallyhouse.sources.schemas import (
    AMOUNT_TYPE,
    BUDGET_AMOUNTS,
    LEDGER_KEYS,
    POSTING_AMOUNTS,
    declare_columns,
)
from tallyhouse.sources.shaping import cast_columns, drop_columns

# Values of the ledger's scenario column.
ACTUALS = "Utfall"
BUDGET = "Budget"
OPENING = "Opening"
ORDERS = "Order"
SCENARIOS = (ACTUALS, BUDGET, OPENING, ORDERS)

_AMOUNTS_BY_SCENARIO = {
    ACTUALS: POSTING_AMOUNTS,
    BUDGET: BUDGET_AMOUNTS,
    OPENING: declare_columns(AMOUNT_TYPE, "opening_balance"),
    ORDERS: declare_columns(AMOUNT_TYPE, "match_dw match_erp amount_orig"),
}
LEDGER_AMOUNTS = {
    name: AMOUNT_TYPE for amounts in _AMOUNTS_BY_SCENARIO.values() for name in amounts
}
LEDGER_COLUMNS = {
    "scenario": "string",
    "voucher_no": "bigint",
    "time_sk": "string",
    "posting_date": "date",
    "posting_period": "bigint",
    **LEDGER_KEYS,
    **LEDGER_AMOUNTS,
    **declare_columns("string", "voucher_text flat_code web_url follow_up_text"),
}

# Audit columns stored with the ledger so that every source field of a posting is preserved.
TRACE_COLUMNS = {
    "sequence_no": "bigint",
    "transaction_date": "date",
    **declare_columns("timestamp_ntz", "posting_ts created"),
}
STORED_COLUMNS = LEDGER_COLUMNS | TRACE_COLUMNS

# Source columns that hold ingestion metadata rather than accounting data.
_DELIVERY_COLUMNS = ("sequence_no", "transaction_date", "created")
# Budget amount columns that are not used in reports.
_UNREPORTED_BUDGETS = ("budget", "budget_proj_orig", "budget_proj_current")


def get_required_scenarios(amount_exprs: Iterable[str]) -> list[str]:
    """Return the scenarios whose amount columns are referenced by the expressions.

    An expression that references no amount column requires all scenarios.
    """
    required = set()
    for expr in amount_exprs:
        tokens = set(re.findall(r"\w+", expr.lower()))
        referenced = [
            scenario
            for scenario, columns in _AMOUNTS_BY_SCENARIO.items()
            if tokens & columns.keys()
        ]
        required.update(referenced or SCENARIOS)
    return [scenario for scenario in SCENARIOS if scenario in required]


def add_scenario_column(df: DataFrame, scenario: str) -> DataFrame:
    """Prepend a literal ``scenario`` column that identifies the source of the rows."""
    return df.selectExpr(f"{literal(scenario)} AS scenario", "*")


def prepare_budget(budget_lines: DataFrame) -> DataFrame:
    """Build the budget table. Versions are not filtered, so reports sum all budget versions."""
    budget_df = drop_columns(
        budget_lines, "voucher_no", *_DELIVERY_COLUMNS, *_UNREPORTED_BUDGETS
    )
    return add_scenario_column(budget_df, BUDGET)


def prepare_order_list(order_list: DataFrame) -> DataFrame:
    """Cast the order list's foreign keys to integers to match the dimension keys."""
    key_types = {
        name: data_type
        for name, data_type in LEDGER_KEYS.items()
        if name in order_list.columns
    }
    return cast_columns(order_list, key_types)


def postings_to_ledger(postings: DataFrame) -> DataFrame:
    """Convert batch or streaming postings to ledger rows."""
    return _conform_to_ledger_schema(postings, ACTUALS)


def budget_to_ledger(budget: DataFrame) -> DataFrame:
    """Convert the budget table to ledger rows."""
    return _conform_to_ledger_schema(drop_columns(budget, "budget_version"), BUDGET)


def opening_balances_to_ledger(opening_balances: DataFrame) -> DataFrame:
    """Convert opening balances to ledger rows."""
    return _conform_to_ledger_schema(opening_balances, OPENING)


def order_list_to_ledger(order_list: DataFrame) -> DataFrame:
    """Convert the latest snapshot of the prepared order list to ledger rows."""
    return _conform_to_ledger_schema(
        get_latest_snapshot(order_list, "frozen_on"), ORDERS
    )


def _conform_to_ledger_schema(df: DataFrame, scenario: str) -> DataFrame:
    """Select and cast ``STORED_COLUMNS`` by name, filling missing columns with null."""
    source_exprs = {name: name for name in df.columns} | {"scenario": literal(scenario)}
    source_exprs.setdefault("posting_date", "posting_ts")
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in STORED_COLUMNS.items()
        )
    )
