"""Cluster cost centres into peer groups by cost mix."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.blanks import safe_divide
from tallyhouse.model import Source, open_model, segments
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Scope, above, equals, known
from tallyhouse.sources.folders import materialise

log = logging.getLogger(__name__)

COST_LINES = {
    "operations_share": segments.OPERATIONS_ROW,
    "maintenance_share": segments.MAINTENANCE_ROW,
    "depreciation_share": segments.DEPRECIATION_ROW,
    "admin_share": segments.ADMINISTRATION_ROW,
}


def assign_peer_groups(
    df: DataFrame, feature_cols: Sequence[str], num_groups: int, max_iter: int = 100
) -> DataFrame:
    """Add a zero-based ``peer_group`` using k-means, warning if it may not have converged."""
    if df.isEmpty():
        return df.withColumn("peer_group", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans_model = KMeans(
        k=num_groups, seed=1, maxIter=max_iter, tol=1e-3, solver="row"
    ).fit(features_df)
    if kmeans_model.summary.numIter >= max_iter:
        log.warning("the peer groups may not have settled after %d passes", max_iter)
    return (
        kmeans_model.setPredictionCol("peer_group")
        .transform(features_df)
        .drop("features")
    )


def cost_centre_peer_groups(
    spark: SparkSession, source: Source, num_groups: int = 5, max_iter: int = 100
) -> DataFrame:
    """Cluster cost centres by cost mix, as an alternative to benchmarking within a district."""
    figures = {
        name: ACTUAL.within(equals("row_index", row_index))
        for name, row_index in COST_LINES.items()
    }
    is_cost_line = equals("row_index", *COST_LINES.values())
    costs_df = evaluate_figures(
        open_model(spark, source).star(ACTUALS),
        figures | {"all_costs": ACTUAL},
        ["cost_centre_sk"],
        Scope(known("cost_centre_sk"), above("actual", 0), is_cost_line),
    )
    share_cols = [
        safe_divide(f"coalesce({name}, 0)", "all_costs").alias(name)
        for name in COST_LINES
    ]
    cost_shares_df = materialise(
        costs_df.select("cost_centre_sk", *share_cols), "cost-mixes"
    )
    return assign_peer_groups(cost_shares_df, list(COST_LINES), num_groups, max_iter)
