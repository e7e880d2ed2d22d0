"""Business segment definitions. They overlap and are unrelated to the letting segment dimension.

The codes and account numbers below are company-specific. A membership flag is 1 for included, 2 for
excluded, and 0 or null for unspecified.
"""

from tallyhouse.operators.measures import Line
from tallyhouse.operators.scopes import Scope, below, equals, is_not, starts_with

# Row indexes in the income statement layout.
OPERATIONS_ROW = 2
MAINTENANCE_ROW = 3
DEPRECIATION_ROW = 5
ADMINISTRATION_ROW = 6
OPERATING_RESULT_ROW = 7

# Follow-up group 917 contains items that are excluded from ordinary follow-up reporting.
ORDINARY_FOLLOW_UP = is_not("follow_up_group_code", "917")


def _include_flag_scope(flag: str, *dimensions: str) -> Scope:
    return Scope(*(equals(f"{dimension}_flag_{flag}", 1) for dimension in dimensions))


def _exclude_flag_scope(flag: str, *dimensions: str) -> Scope:
    return Scope(*(is_not(f"{dimension}_flag_{flag}", 2) for dimension in dimensions))


OPERATING_RESULT = Scope(below("row_index", OPERATING_RESULT_ROW))
MANAGEMENT = Scope(
    _include_flag_scope("mgmt", "cost_centre", "project", "follow_up"),
    _exclude_flag_scope("mgmt", "account"),
    ORDINARY_FOLLOW_UP,
    OPERATING_RESULT,
    is_not("row_index", DEPRECIATION_ROW),
    is_not("account_no", 3541, 4798),
    is_not("counterparty_no", 999, 6009, 6010, 9999),
)
SHARED_COST_CENTRE = Scope(
    equals("cost_centre_no", "2998"),
    _include_flag_scope("cc", "follow_up"),
    _exclude_flag_scope("cc", "account", "counterparty"),
    ORDINARY_FOLLOW_UP,
    below("row_index", DEPRECIATION_ROW),
)
MANAGEMENT_EXTERNAL = Scope(
    _include_flag_scope("ext", "cost_centre", "project", "follow_up", "counterparty"),
    _exclude_flag_scope("ext", "account"),
)
AU = Scope(
    equals("cost_centre_no", "2990"),
    _include_flag_scope("au", "follow_up"),
    _exclude_flag_scope("au", "account"),
    ORDINARY_FOLLOW_UP,
    OPERATING_RESULT,
    below("account_no", 7700),
)
OPERATIONS = Scope(
    starts_with("cost_centre_no", "2"),
    _include_flag_scope("ops", "follow_up"),
    ORDINARY_FOLLOW_UP,
)
LTH = Scope(equals("account2_no", 4513))
ADMINISTRATION = Scope(
    equals("adm_op_id", "10"), starts_with("cost_centre_label", "1"), ORDINARY_FOLLOW_UP
)

# Listed in report order, with the display labels familiar to report users.
SEGMENTS = {
    "operating_result": Line.of("Resultaträkning", OPERATING_RESULT),
    "management": Line.of("Total förvaltning", MANAGEMENT),
    "shared_cost_centre": Line.of("Kst 2998", SHARED_COST_CENTRE),
    "management_external": Line.of("Total förvaltning ext", MANAGEMENT_EXTERNAL),
    "au": Line.of("AU", AU),
    "operations": Line.of("Drift", OPERATIONS),
    "lth": Line.of("LTH", LTH),
    "administration": Line.of("Adm Kst", ADMINISTRATION),
}
