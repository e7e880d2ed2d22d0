"""Line definitions for the investment statement and the investment business's result items.

The codes, account numbers and labels below are company-specific. Terms with a fixed measure always
use actuals, even in a budget report.
"""

from tallyhouse.model.measures import ACTUAL
from tallyhouse.operators.measures import Line, Term
from tallyhouse.operators.scopes import Scope, equals, is_not

# Exclude depreciation runs, asset transfers and year-end entries, which are not expenditure.
SPENDING = is_not("voucher_type_code", "AM", "AT", "YE", "YEM")
STAFF_ACCOUNTS = equals("level1_name", "Utgifter/kostnader för personal")
OTHER_EXTERNAL_ACCOUNTS = equals(
    "level1_name", "Övriga externa rörelseutgifter/kostnader"
)
ABANDONED_DESIGN = Scope(
    equals("account_no", 4921, 6399, 7998), equals("follow_up_code", "907")
)

_SPENDING_TERM = Term(Scope(SPENDING), ACTUAL)
_ABORTIVE_TERM = Term(ABANDONED_DESIGN, ACTUAL)
_LAND_TERM = Term(Scope(equals("activity_code", "1110", "1115")))
_PARKING_TERM = Term(Scope(equals("activity_code", "4410")))

INVESTMENTS = Line(
    "Investeringar", (_SPENDING_TERM, -_PARKING_TERM, -_ABORTIVE_TERM, -_LAND_TERM)
)
VAT = Line.of("Investeringsmoms", equals("activity_code", "7510"))
GRANT = Line.of("Investeringsstöd", equals("activity_code", "7120"), SPENDING)
# VAT and grants are already included in spending, so the totals double-count them.
GROSS = Line.total("Summa investeringar brutto", INVESTMENTS, VAT, GRANT)
LAND = Line("Mark och aktier", (_LAND_TERM,))
PARKING = Line("P-lösen", (_PARKING_TERM,))
ABORTIVE = Line("Förgävesprojektering", (_ABORTIVE_TERM,))
NET = Line.total("Summa investeringar netto", GROSS, LAND, PARKING, ABORTIVE)

INVESTMENT_LINES = {
    "investments": INVESTMENTS,
    "vat": VAT,
    "grant_amount": GRANT,
    "gross": GROSS,
    "land": LAND,
    "parking": PARKING,
    "abortive": ABORTIVE,
    "net": NET,
}

_RESULT_DETAILS = {
    "staff": Line.of(
        "Total personalkostnad", STAFF_ACCOUNTS, equals("function_code", "NYP")
    ),
    "capitalised": Line(
        "Avgår PL-aktivering", (Term(Scope(equals("account_no", 3871)), ACTUAL),)
    ),
    "other_administration": Line.of(
        "Övriga administrativa kostnader inkl juridiska kostnader/tvist samt projekt och fastighet"
        " + övr int",
        OTHER_EXTERNAL_ACCOUNTS,
    ),
    "abortive": ABORTIVE,
}
RESULT_LINES = _RESULT_DETAILS | {
    "total": Line.total(
        "Total resultatposter", *_RESULT_DETAILS.values(), never_blank=True
    )
}
