"""Tests for query plan properties that matter when tables are large or skewed."""

import re
import uuid
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalogue import discover_jobs
from tallyhouse.model import open_model
from tallyhouse.model.ledger import ACTUALS
from tallyhouse.model.measures import ACTUAL
from tallyhouse.operators import bridge
from tallyhouse.operators.calendar import HAS_DATE
from tallyhouse.operators.joins import (
    PREFILTER_BYTES_CONF,
    can_broadcast,
    filter_by_keys,
    lookup_join,
    approx_filter_by_keys,
    salted_join,
    estimate_num_partitions,
)
from tallyhouse.operators.ranking import top_n_per_group, monetary_unit_sample
from tallyhouse.operators.report import evaluate_figures
from tallyhouse.operators.scopes import Scope, equals
from tallyhouse.operators.summaries import (
    subtotals_with_distinct,
    sums_with_bits,
    sums_with_distinct,
)
from tallyhouse.plans.finance import statements
from tallyhouse.sources import folders
from tests.comparison import (
    CountingWarehouse,
    collect_as_dict,
    measure_aggregation_groups,
    get_physical_plan,
    count_rows_per_file,
    measure_shuffle_bytes,
    measure_shuffle_rows,
)
from tests.extracts import make_posting


def get_posting_scan_columns(plan):
    """Return the column set of each Parquet scan that reads the ``actual`` column."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans if "actual#" in scan]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("segment_report", 1),
        ("investment_statement", 1),
        ("investment_result_items", 1),
        ("selectable_pivot", 1),
        ("opening_balance_rollforward", 1),
        ("income_statement", 2),
        ("balance_sheet", 2),
        ("account_hierarchy_rollup", 2),
        ("time_items_monthly", 2),
        ("time_items_long_periods", 2),
        ("trailing_year_weekly", 2),
        ("blank_aware_drillthrough", 0),
    ],
)
def test_reports_scan_postings_once_and_limit_shuffles(spark, tables, name, shuffles):
    plan = get_physical_plan(discover_jobs()[name](spark, str(tables / "sf0.001")))
    assert len(get_posting_scan_columns(plan)) == 1
    # Ignore the shuffle on _link, which only covers the statement layout's dozen rows.
    assert len(re.findall(r"Exchange hashpartitioning\((?!_link)", plan)) <= shuffles


def test_unused_columns_are_pruned(spark, tables):
    plan = get_physical_plan(
        discover_jobs()["time_items_monthly"](spark, str(tables / "sf0.001"))
    )
    assert get_posting_scan_columns(plan) == [{"time_sk", "cost_centre_sk", "actual"}]


def test_calendar_filters_are_pushed_down_with_lookback(spark, tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    star = open_model(spark, tables / "sf0.001").star(ACTUALS)

    def get_pushed_bounds(where, **axes):
        plan = get_physical_plan(
            evaluate_figures(star, {"actual": ACTUAL}, where=where, **axes)
        )
        return re.findall(r"ThanOrEqual\(time_sk,(\d+)\)", plan)

    may = equals("period_code", "202405")
    assert get_pushed_bounds(may) == ["20240501", "20240531"]
    assert get_pushed_bounds(may, grains=["month"]) == ["20230101", "20241231"]
    # A null number compares as 0, so undated rows pass this filter unless explicitly excluded.
    this_year = equals("rel_year", 0)
    assert get_pushed_bounds(this_year) == []
    assert get_pushed_bounds(Scope(this_year, HAS_DATE)) == ["20250101", "20251231"]
    assert get_pushed_bounds(this_year, grains=["month"]) == ["20240101", "20251231"]


@pytest.fixture
def passes_of(spark, tables):
    """Run a job and return its final plan and the number of postings scans in all Spark jobs."""

    def run_job(name):
        data_dir = tables / "sf0.001"
        counter = spark.sparkContext.accumulator(0)
        result_df = discover_jobs()[name](
            spark, CountingWarehouse(spark, str(data_dir), counter=counter)
        )
        plan = get_physical_plan(result_df)
        result_df.collect()
        return (
            plan,
            counter.value / spark.read.parquet(f"{data_dir}/postings.parquet").count(),
        )

    return run_job


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect intermediate tables to a temporary directory and return its path."""
    monkeypatch.setattr(
        folders, "work_folder", lambda *_: str(tmp_path / uuid.uuid4().hex)
    )
    return tmp_path


@pytest.mark.parametrize(
    "name", ["segment_report", "segment_management", "management_ytd_report"]
)
def test_reports_scan_postings_once_with_large_dimensions(passes_of, as_if_huge, name):
    plan, num_scans = passes_of(name)
    assert set(re.findall(r"SortMergeJoin \[(\w+)#", plan)) == {
        "cost_centre_sk",
        "project_sk",
    }
    assert num_scans == 1


def test_large_dimensions_are_joined_after_pre_aggregation(
    spark, tables, as_if_huge, scratch
):
    star = open_model(spark, tables / "sf0.001").star(ACTUALS)
    report_df = evaluate_figures(
        star, {"actual": ACTUAL}, ["cost_centre_no", "unit_code"]
    )
    plan = get_physical_plan(report_df)
    assert plan.count("SortMergeJoin") == 2 and not get_posting_scan_columns(plan)
    num_key_pairs = star.fact.select("cost_centre_sk", "project_sk").distinct().count()
    assert max(count_rows_per_file(scratch).values()) == num_key_pairs


def test_auditor_report_joins_large_supplier_dimension_after_pre_aggregation(
    passes_of, as_if_huge
):
    plan, num_scans = passes_of("auditor_report")
    assert (
        num_scans == 1
        and "SortMergeJoin [supplier_sk" in plan
        and not get_posting_scan_columns(plan)
    )


def test_auditor_report_does_not_duplicate_voucher_state_per_subtotal(spark, model_of):
    model = model_of(
        postings=[make_posting("2024-03-01", 1, voucher_no=64 * n) for n in range(2000)]
    )
    report_df = statements.auditor_report(spark, model)
    assert max(measure_aggregation_groups(report_df)) <= 2000
    assert [(row.debit, row.voucher_count) for row in report_df.collect()] == [
        (2000, 2000)
    ] * 8


def test_leaf_level_rows_are_not_reshuffled(spark):
    df = spark.range(20_000).selectExpr(
        "2023 + id % 2 AS year",
        "id % 3 AS a",
        "id AS b",
        "id % 2 AS kind",
        "id AS number",
    )
    leaf_df = sums_with_bits(
        df, ["year", "a", "b", "kind"], "number", {"total": "number"}
    )
    report_df = subtotals_with_distinct(
        leaf_df, ["year"], ["a", "b"], "kind", ["total"], tasks=4
    )
    *leaf_counts, subtotal_count = sorted(measure_shuffle_rows(report_df), reverse=True)
    assert subtotal_count < 100 and max(leaf_counts) <= 20_000 and len(leaf_counts) <= 4


def test_auditor_report_scans_postings_once(passes_of):
    assert passes_of("auditor_report")[1] == 1


def test_subtotals_handle_null_keys_and_duplicate_rows(spark):
    data = [(None, None, None, 7, 1)] * 2
    data += [(None, None, "x", 7, 4), (None, "a", None, None, None)]
    df = spark.createDataFrame(
        data, "year int, a string, kind string, number long, amount long"
    )

    def build_report(input_df):
        leaf_df = sums_with_bits(
            input_df, ["year", "a", "kind"], "number", {"total": "amount"}
        )
        return subtotals_with_distinct(
            leaf_df, ["year"], ["a"], "kind", ["total"], tasks=3
        )

    null_key_sums = {(False, None): (2, 1), (False, "x"): (4, 1), (True, None): (6, 1)}
    assert collect_as_dict(build_report(df), keys=5) == {
        **{
            (None, depth, None, *kind): sums
            for depth in (0, 1)
            for kind, sums in null_key_sums.items()
        },
        (None, 1, "a", False, None): (None, 0),
        (None, 1, "a", True, None): (None, 0),
    }
    assert build_report(df.limit(0)).isEmpty()


def test_partition_count_scales_with_table_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": "37"})
    assert [
        estimate_num_partitions(spark.range(size), 8000) for size in (10**6, 10**7)
    ] == [1000, 10_000]
    assert (
        estimate_num_partitions(spark.range(0), 8000)
        == spark.sparkContext.defaultParallelism
    )
    rdd = spark.sparkContext.parallelize([(1, "a")])
    unknown_size_df = spark.createDataFrame(rdd, "id long, text string")
    assert estimate_num_partitions(unknown_size_df.select("id"), 8000) == 37


def test_export_profiles_keys_of_all_large_dimensions_in_one_scan(
    passes_of, as_if_huge
):
    assert passes_of("ledger_star_export")[1] == 2


def test_selective_drill_through_does_not_shuffle_postings(passes_of, as_if_huge):
    plan, num_scans = passes_of("postings_behind_orders")
    assert num_scans == 1 and "Exchange hashpartitioning" not in plan


def test_prefilter_prunes_rows_when_keys_are_too_large_to_broadcast(
    spark, as_if_huge, monkeypatch
):
    df = spark.range(100_000).selectExpr("nullif(concat('WO-', id), 'WO-7') AS text")
    keys_df = spark.range(0, 100_000, 20).selectExpr("concat('WO-', id) AS text")
    prefiltered_df = bridge.prefilter_by_keys(df, keys_df, "text")
    assert (
        prefiltered_df.intersect(keys_df).count() == 5000
        and prefiltered_df.count() < 5050
    )
    assert approx_filter_by_keys(df, F.col("text"), keys_df.limit(0)).count() == 0
    monkeypatch.setattr(bridge, "_KEY_LIST_BYTES", 0)
    matched_df = bridge.semi_join_by_text(df, "text", keys_df, "text")
    assert sorted(matched_df.collect()) == sorted(keys_df.collect())


@pytest.mark.parametrize("sieve_bytes, share", [("4m", 0.01), ("2k", 0.05), ("8", 1.1)])
def test_filter_by_keys_is_exact_and_limits_shuffle_of_wide_rows(
    spark, as_if_huge, configure, sieve_bytes, share
):
    configure({PREFILTER_BYTES_CONF: sieve_bytes})
    keys_df = spark.range(6000)
    df = keys_df.selectExpr("id", "repeat('x', 3000) AS _key")
    filtered_df = filter_by_keys(
        df, F.col("id"), keys_df.where("id % 3 > 0"), keys_df.where("id % 3 = 0")
    )
    assert measure_shuffle_bytes(filtered_df) < share * 6000 * 3000
    assert sorted(filtered_df.collect()) == [
        (n, "x" * 3000) for n in range(6000) if n % 3
    ]


def test_monetary_unit_sample_does_not_materialize_population(spark, scratch):
    df = spark.range(1_000_000).selectExpr(
        "id div 4 AS voucher", "id % 89 + 1 AS amount"
    )
    sample_df = monetary_unit_sample(
        df, [], ["voucher", "amount"], "amount", 25, range_bits=6
    )
    assert sample_df.selectExpr("sum(hits)").first()[0] == 25
    assert sum(count_rows_per_file(scratch).values()) < 20_000


def test_broadcast_depends_on_measured_size(spark, configure):
    df = spark.range(1000)
    lookup_df = spark.range(500).selectExpr("id", "id * 2 AS doubled")
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(df, lookup_df, ["id"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert not can_broadcast(lookup_df)
    assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup_df, ["id"]))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(24_000, numPartitions=48).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(10_000).selectExpr(
        "int(nullif(id div 2, 1)) AS key", "id AS value"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert sorted(map(str, salted_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_salted_join_distributes_hot_and_null_keys(
    spark, skewed, as_if_huge, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "48", "spark.sql.adaptive.enabled": "false"}
    )
    joined_df = salted_join(
        skewed, spark.range(10_000).selectExpr("id AS key", "id"), ["key"]
    )
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .select(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 24_000 / 8


def test_distinct_count_is_exact(spark):
    numbers = [
        None,
        0,
        0,
        -1,
        -64,
        -65,
        63,
        64,
        31,
        32,
        2**63 - 1,
        -(2**63),
        *range(100, 400, 3),
    ]
    df = spark.range(2).select(F.explode(F.lit(numbers)).alias("number"))
    counts = sums_with_distinct(df, [], "number", {"all_rows": "1"}).first()
    assert tuple(counts) == (len(set(numbers) - {None}), 2 * len(numbers))


@pytest.mark.parametrize("levels", [[], ["a"], ["a", "b", "c"]])
def test_subtotal_distinct_counts_are_exact(spark, levels):
    cardinalities = {"year": 2, "a": 3, "b": 4, "c": 30, "kind": 3, "half": 2}
    df = spark.range(6000).selectExpr(
        "id",
        *(
            f"nullif(pmod(hash(id, '{name}'), {n}), 0) AS {name}"
            for name, n in cardinalities.items()
        ),
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE hash(id) % 300 END AS number",
    )
    # A group can have several rows for the same numbers, as it can after a large dimension join.
    leaf_df = sums_with_bits(df, list(cardinalities), "number", {"total": "id"})
    result_df = subtotals_with_distinct(
        leaf_df, ["year"], levels, "kind", ["total"], tasks=5
    )

    rows_by_group = {}
    for row in df.collect():
        for depth in range(len(levels) + 1):
            path = [
                row[name] if index < depth else None
                for index, name in enumerate(levels)
            ]
            for column_key in ((False, row.kind), (True, None)):
                rows_by_group.setdefault(
                    (row.year, depth, *path, *column_key), []
                ).append(row)
    assert collect_as_dict(result_df, keys=len(levels) + 4) == {
        group_key: (
            sum(row.id for row in group_rows),
            len({row.number for row in group_rows} - {None}),
        )
        for group_key, group_rows in rows_by_group.items()
    }


def test_top_n_per_group_returns_ranks_and_group_total(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id % 2, 0) AS side", "id", "id % 997 AS amount"
    )
    top_rows = top_n_per_group(df, ["side"], "id", "amount", 20).collect()
    for side, ids in ((None, range(0, 30_000, 2)), (1, range(1, 30_000, 2))):
        top_ids = sorted(ids, key=lambda member: (-(member % 997), member))[:20]
        total = sum(member % 997 for member in ids)
        ranking = sorted(
            (row.rank, row.id, row.group_total) for row in top_rows if row.side == side
        )
        assert ranking == [
            (rank, member, total) for rank, member in enumerate(top_ids, 1)
        ]


def test_monetary_unit_sample_is_exact_across_partitions_and_duplicates(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9_000, numPartitions=6).selectExpr(
        "int(NULL) AS company",
        "if(id % 3 = 0, 4000, id) AS voucher",
        "CASE WHEN id = 77 THEN 90000 WHEN id % 3 = 0 THEN 40 ELSE id % 89 + 1 END AS amount",
    )
    sorted_rows = sorted((row.voucher, row.amount) for row in df.collect())
    running_totals = list(accumulate(amount for _, amount in sorted_rows))
    sample_points = [Fraction(2 * k - 1, 50) * running_totals[-1] for k in range(1, 26)]
    expected = [
        (None, voucher, amount, hits, running_totals[-1])
        for (voucher, amount), end in zip(sorted_rows, running_totals)
        if (hits := sum(end - amount < point <= end for point in sample_points))
    ]
    sample_df = monetary_unit_sample(
        df, ["company"], ["voucher", "amount"], "amount", 25
    )
    assert sorted(map(tuple, sample_df.collect())) == expected
