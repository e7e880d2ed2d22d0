"""Approximate ledger profiling and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import narrow_totals
from tallyhouse.functions.sql import alias_expressions
from tallyhouse.model import Source, open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.joins import estimate_size_bytes
from tallyhouse.operators.ranking import monetary_unit_sample
from tallyhouse.sources.schemas import AMOUNT_TYPE

_DISTINCT_COUNTS = {
    "vouchers": "voucher_no",
    "suppliers": "supplier_sk",
    "flats": "flat_code",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_ledger_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct vouchers, suppliers and dwellings per account, by year and overall.

    The overall estimate merges the yearly sketches. Theta sketches are exact up to 4,096 values,
    with about 1.6% error beyond that; unlike a running estimate, they do not depend on row order.
    """
    star = open_model(spark, source).star(ACTUALS)
    yearly_sketches = (
        star.rows("account_sk", "year", *_DISTINCT_COUNTS.values(), where=HAS_DATE)
        # Hash first so that empty strings, which the sketch would ignore, are counted.
        .withColumn(
            "flat_code", F.when(F.isnotnull("flat_code"), F.xxhash64("flat_code"))
        )
        .groupBy("account_sk", "year")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(column).alias(name)
                for name, column in _DISTINCT_COUNTS.items()
            ),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(n)).alias(n) for n in _DISTINCT_COUNTS
    ]
    return (
        yearly_sketches.groupingSets(
            [["account_sk", "year"], ["account_sk"]], "account_sk", "year"
        )
        .agg(F.sum("row_count").alias("row_count"), *estimates)
        .selectExpr("account_sk", "year IS NULL AS all_years", "* EXCEPT (account_sk)")
    )


def approx_amount_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of absolute posting amounts per account, as thresholds for review.

    Each estimate is one of the account's amounts, typically with a rank error within 0.02%. The
    sketch stores integer cents, because ``percentile_approx`` would lose precision on large
    amounts by converting them to doubles.
    """
    postings = open_model(spark, source).ledger(ACTUALS).where("actual IS NOT NULL")
    sketches = postings.groupBy("account_sk").agg(
        F.count("*").alias("value_count"),
        F.max(F.abs("actual")).alias("max_amount"),
        F.kll_sketch_agg_bigint((F.abs("actual") * 100).cast("bigint"), 16_384).alias(
            "cents"
        ),
    )
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(cents, {quantile}D) * 0.01 AS {AMOUNT_TYPE})"
        for name, quantile in _QUANTILES.items()
    }
    return sketches.selectExpr("* EXCEPT (cents)", *alias_expressions(quantile_exprs))


def audit_sample(spark: SparkSession, source: Source, points: int = 25) -> DataFrame:
    """Draw a deterministic monetary-unit sample of debit postings, per company and year.

    Selection probability grows with the amount; any posting above ``1 / points`` of the total is
    always selected.
    """
    model = open_model(spark, source)
    debits = model.star_of(model.source("postings").where("actual > 0")).rows(
        "company_sk",
        "year",
        "voucher_no",
        "sequence_no",
        "account_sk",
        "actual",
        where=HAS_DATE,
    )
    order_by = ["voucher_no", "sequence_no", "actual", "account_sk"]
    # Scale the bucket width with the square root of the ledger size to keep both search steps small.
    bits = min(
        max(estimate_size_bytes(model.source("postings")).bit_length() // 2 - 7, 3), 16
    )
    sample = monetary_unit_sample(
        debits, ["company_sk", "year"], order_by, "actual", points, bits
    )
    return narrow_totals(sample)
