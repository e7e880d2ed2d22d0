"""Display scaling and sign handling. The measure's name determines whether they apply."""

from tallyhouse.functions.sql import Sql

UNITS = 1
THOUSANDS = 1_000
MILLIONS = 1_000_000
SCALES = {"units": UNITS, "thousands": THOUSANDS, "millions": MILLIONS}


def has_own_unit(measure_name: str) -> bool:
    """Check whether the name denotes a percentage, a per-unit value or a degree (Swedish "grad")."""
    name = measure_name.lower()
    return name.endswith("%") or "/" in name or "grad" in name


def has_meaningful_sign(measure_name: str) -> bool:
    """Check whether the name denotes a ratio or a difference. "år-1" only means last year."""
    name = measure_name.lower()
    return "/" in name or "diff" in name or ("-" in name and "år-" not in name)


def apply_scale(value: Sql, measure_name: str, scale: int) -> Sql:
    """Divide the value by ``scale`` without rounding, unless the measure has its own unit."""
    if scale == UNITS or has_own_unit(measure_name):
        return value
    return f"(double({value}) / {scale})"


def apply_positive_sign(value: Sql, measure_name: str) -> Sql:
    """Remove the value's debit or credit sign, unless the sign is meaningful for the measure."""
    return value if has_meaningful_sign(measure_name) else f"abs({value})"
