"""Assign maintenance report lines using rules maintained by the financial controllers.

A rule matches on an account number range, a project unit and a follow-up code. A null rule field is
a wildcard, and a null attribute matches only a wildcard. The ledger is pre-aggregated by these
three attributes, so rules are joined only to subtotals and the number of rules is not limited.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model.segments import MAINTENANCE_ROW
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scopes import equals

MAINTENANCE = equals("row_index", MAINTENANCE_ROW)

# Project unit codes: NY is new construction and OM is redevelopment.
DEVELOPMENT_PROJECTS = equals("unit_code", "NY", "OM")

RULE_ATTRIBUTES = ("account_no", "unit_code", "follow_up_code")
OTHER_LINE = "Other maintenance"


def with_matching_rules(
    subtotals: DataFrame, keys: Sequence[str], rules: DataFrame, report: str
) -> DataFrame:
    """Add a ``matches`` array with the ``rule_sk`` and ``line`` of each matching report rule.

    ``subtotals`` must be unique on ``keys``, which must include ``RULE_ATTRIBUTES``. Matches are
    sorted by ``rule_sk``. Each ``line`` holds its ``line_no`` and its first rule's ``line_name``.
    """
    line_name_expr = "min_by(line_name, rule_sk) OVER (PARTITION BY line_no)"
    report_rules_df = rules.where(F.lower("report") == report).selectExpr(
        "struct(lower(unit_code) AS unit, lower(follow_up_code) AS follow_up) AS _codes",
        "account_from",
        "account_to",
        f"struct(rule_sk, struct(line_no, {line_name_expr} AS line_name) AS line) AS _rule",
    )
    # Expand each row to all four code/null combinations so wildcard rules match in an equi-join.
    join_key_variants = ", ".join(
        f"struct({unit} AS unit, {follow_up} AS follow_up)"
        for unit in ("lower(unit_code)", "string(NULL)")
        for follow_up in ("lower(follow_up_code)", "string(NULL)")
    )
    in_account_range = (
        "(account_from IS NULL OR account_no >= account_from)"
        " AND (account_to IS NULL OR account_no <= account_to)"
    )
    matches = F.expr(
        f"sort_array(collect_set(_rule) FILTER (WHERE {in_account_range})) AS matches"
    )
    subtotal_columns = [
        F.first(name).alias(name) for name in subtotals.columns if name not in keys
    ]
    exploded_df = subtotals.selectExpr(
        "*", f"explode(array({join_key_variants})) AS _codes"
    )
    return (
        lookup_join(exploded_df, report_rules_df, ["_codes"])
        .groupBy(*keys)
        .agg(matches, *subtotal_columns)
    )
