"""Table publishing: atomic overwrites, failure handling, reruns and incremental merges."""

import shutil
from datetime import date
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.catalogue import discover_jobs
from tallyhouse.model import PublishedModel
from tallyhouse.operators.upserts import (
    QUARANTINE_TABLE,
    merge_delivery,
    month_locator,
    serial_locator,
)
from tallyhouse.plans.loads import increments, refresh
from tallyhouse.plans.quality.source_checks import load_error_audit
from tallyhouse.plans.specification import get_reference_sql
from tallyhouse.sources.arrivals import MissingProcessedFileError
from tallyhouse.sources.schemas import DIMENSION_KEYS, SOURCE_SCHEMAS
from tallyhouse.sources.shaping import MissingColumnError
from tallyhouse.sources.store import IdempotencyKey, VersionedTableStore
from tallyhouse.sources.warehouse import CatalogWarehouse, FileWarehouse
from tests.comparison import (
    collect_as_dict,
    assert_same_rows,
    with_row_counter,
    get_physical_plan,
    count_rows_per_file,
    run_sql,
)
from tests.extracts import (
    make_arrow_table,
    generate_edge_case_tables,
    codes,
    make_posting,
    write_extracts,
)


def test_failed_update_preserves_previous_table_versions(spark, tmp_path):
    VersionedTableStore(spark, tmp_path).replace(
        {"one": spark.range(1), "two": spark.range(2)}
    )
    snapshot_df = VersionedTableStore(spark, tmp_path).read("one")
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('the source broke off')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="broke off"):
        VersionedTableStore(spark, tmp_path).replace(
            {"one": spark.range(10), "two": failing_df}
        )
    assert VersionedTableStore(spark, tmp_path).read("one").count() == 1

    VersionedTableStore(spark, tmp_path).replace({"one": spark.range(10)})
    store = VersionedTableStore(spark, tmp_path)
    assert (
        store.read("one").count(),
        store.read("two").count(),
        snapshot_df.count(),
    ) == (10, 2, 1)


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = VersionedTableStore(spark, tmp_path)
    second_writer = VersionedTableStore(spark, tmp_path)
    first_writer.replace({"table": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.replace({"table": spark.range(2)})
    assert VersionedTableStore(spark, tmp_path).read("table").count() == 1


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return the source path and the model, refreshed from empty sources and then from that path."""
    base_dir = tmp_path_factory.mktemp("model")
    source = write_extracts(base_dir / "in", **generate_edge_case_tables(seed=4))
    target = str(base_dir / "out")
    refresh.model_refresh(
        spark, write_extracts(base_dir / "empty"), target, date(2024, 1, 1)
    )
    refresh.model_refresh(spark, source, target)
    return source, PublishedModel(FileWarehouse(spark, str(base_dir / "gone")), target)


@pytest.mark.parametrize(
    "name",
    """ledger_amount_sums segment_report cost_per_floor_area time_items_monthly auditor_report
    project_portfolio_follow_up maintenance_segment_report maintenance_development_report
    unbalanced_vouchers late_postings_after_close budget_version_overlap data_freshness
    load_error_audit orphan_key_audit blank_aware_drillthrough formatted_report""".split(),
)
def test_reports_run_on_published_model_without_sources(spark, published, name):
    source, model = published
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, model).toArrow(), run_sql(get_reference_sql(job), source)
    )


def test_published_model_is_isolated_from_source_changes(spark, published, tmp_path):
    source, model = published
    updated_warehouse = FileWarehouse(
        spark, write_extracts(tmp_path, **generate_edge_case_tables(seed=5))
    )
    reopened_model = PublishedModel(
        updated_warehouse, str(Path(source).with_name("out"))
    )
    for name in SOURCE_SCHEMAS.keys() - {"employments", "work_schedules", "fte_facts"}:
        # Skip double columns: the order list's floating-point keys are published as integers.
        columns = [
            column
            for column, dtype in SOURCE_SCHEMAS[name].items()
            if dtype != "double"
        ]
        expected = pq.read_table(f"{source}/{name}.parquet", columns=columns)
        assert_same_rows(
            reopened_model.source(name).select(*columns).toArrow(), expected
        )


@pytest.mark.parametrize("name", ["suppliers", "project_details", "maintenance_rules"])
def test_duplicate_key_in_lookup_table_fails_refresh(spark, model_of, name):
    with pytest.raises(refresh.DimensionKeyError, match=f"{name} has key 1 2 times"):
        refresh.model_refresh(
            spark, model_of(**{name: [{DIMENSION_KEYS[name]: 1}] * 2})
        )


def test_published_ledger_prunes_partitions_by_year_and_scenario(published):
    df = published[1].ledger("Budget").where("year = 2024")
    assert "Filter " not in get_physical_plan(df)


@pytest.mark.parametrize("rebalance, amounts", [(False, [3, 1, 2]), (True, [1, 2, 3])])
def test_ledger_is_sorted_only_when_rebalanced(spark, tmp_path, rebalance, amounts):
    postings = [make_posting(f"2025-01-0{day}", day) for day in (3, 1, 2)]
    source = write_extracts(tmp_path / "in", postings=postings)
    target = tmp_path / "out"
    refresh.ledger_refresh(spark, source, str(target), rebalance)
    [file] = target.glob("data/ledger-*/year=*/scenario=*/*.parquet")
    assert pq.ParquetFile(file).read()["actual"].to_pylist() == amounts


@pytest.mark.parametrize("count, folders", [(0, 3), (200, 3), (200, 50)])
def test_unsorted_write_preserves_null_partitions_and_duplicates(
    spark, tmp_path, count, folders
):
    ids_df = spark.range(0, count, numPartitions=1).selectExpr("id % 100 AS id")
    df = ids_df.selectExpr("id", f"nullif(id % {folders}, 0) AS folder")
    with VersionedTableStore(spark, tmp_path).update() as transaction:
        transaction.replace_unsorted("table", df, partition_by=["folder"])
    assert_same_rows(
        VersionedTableStore(spark, tmp_path).read("table").toArrow(), df.toArrow()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "keys, problem", [([1, 1], "key 1 2 times"), ([None], "a null key")]
)
@pytest.mark.parametrize("job", [refresh.model_refresh, refresh.dimension_refresh])
def test_duplicate_or_null_dimension_key_fails_load(
    spark, model_of, tmp_path, job, keys, problem
):
    model = model_of(projects=[{"project_sk": key} for key in keys])
    with pytest.raises(refresh.DimensionKeyError, match=f"projects has {problem}"):
        job(spark, model, str(tmp_path))
    assert VersionedTableStore(spark, tmp_path).tables == []


@pytest.mark.parametrize(
    "job", [refresh.budget_load, refresh.ledger_refresh, refresh.model_refresh]
)
def test_missing_column_fails_load_even_if_unused(spark, tmp_path, job):
    source = write_extracts(tmp_path / "in")
    invalid_table = make_arrow_table("budget_lines", []).drop_columns(
        "budget_proj_orig"
    )
    pq.write_table(invalid_table, f"{source}/budget_lines.parquet")
    with pytest.raises(
        MissingColumnError, match="budget_lines has no column budget_proj_orig"
    ):
        job(spark, source, str(tmp_path / "out"))
    assert VersionedTableStore(spark, tmp_path / "out").tables == []


@pytest.mark.parametrize(
    "name",
    """ledger_star_export ledger_incremental_merge ledger_month_restatement stream_ledger_ingest
    stream_operating_result month_end_report_pack unbalanced_vouchers segment_report""".split(),
)
def test_missing_amount_column_fails_every_job_before_writing(spark, tmp_path, name):
    source = write_extracts(tmp_path / "in")
    job = discover_jobs()[name]
    invalid_table = make_arrow_table(
        "postings", [make_posting("2025-01-01", 5)]
    ).drop_columns("actual")
    pq.write_table(invalid_table, f"{source}/postings.parquet")
    job_kwargs = (
        {"target": str(tmp_path / "out")}
        if "target" in signature(job).parameters
        else {}
    )
    with pytest.raises(MissingColumnError, match="postings has no column actual"):
        job(spark, source, **job_kwargs)
    assert not (tmp_path / "out").exists()


def test_ledger_loads_unparseable_values_as_null(spark, tmp_path):
    source = write_extracts(tmp_path)
    postings = make_arrow_table("postings", [{"voucher_no": 1}, {"voucher_no": 2}])
    with_string_amounts = postings.drop_columns("actual").append_column(
        "actual", [["12", "n/a"]]
    )
    pq.write_table(with_string_amounts, f"{source}/postings.parquet")
    ledger_df = refresh.ledger_refresh(spark, source)
    assert collect_as_dict(ledger_df.select("voucher_no", "actual")) == {1: 12, 2: None}


def test_ambiguous_join_keys_are_reported(spark, model_of, tmp_path, caplog):
    properties = [
        {**row, "is_current": 1} for row in codes("property", 5, "P1", "p1", "P2")
    ]
    model = model_of(code_lists=properties + codes("property", 8, "P2"))
    refresh.dimension_refresh(spark, model, str(tmp_path))
    report_df = VersionedTableStore(spark, tmp_path).read(refresh.AMBIGUOUS_LINKS)
    assert list(map(tuple, report_df.collect())) == [("property", "p1", 2, 5)]
    assert refresh.AMBIGUOUS_LINKS in caplog.text


def test_calendar_dimension_accepts_custom_date_range(spark, model_of):
    calendar_df = refresh.calendar_dimension(
        spark, model_of(), None, date(2032, 12, 31), date(2033, 1, 3)
    )
    weeks = collect_as_dict(calendar_df.select("day_no", "iso_year", "iso_week"))
    assert weeks == {31: (2032, 53), 1: (2032, 53), 2: (2032, 53), 3: (2033, 1)}


def test_invalid_rows_are_saved_to_error_table(spark, model_of, tmp_path):
    model = model_of(
        postings=[
            make_posting("2023-02-31", 5, voucher_no=9),
            make_posting("2023-02-28", 1),
        ]
    )
    load_error_audit(spark, model, str(tmp_path))
    (error,) = VersionedTableStore(spark, tmp_path).read("load_errors").collect()
    assert error.problem == "unreadable"
    assert error.source_row == '{"voucher_no":9,"time_sk":"20230231","actual":5.00}'


def test_copied_store_reads_from_new_location(spark, tmp_path):
    VersionedTableStore(spark, tmp_path / "here").replace({"table": spark.range(3)})
    copied_store = VersionedTableStore(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "there")
    )
    assert all("/there/" in file for file in copied_store.read("table").inputFiles())


@pytest.fixture
def voucher_lines(model_of):
    def make_voucher_line(voucher_no, created, actual):
        return make_posting(
            "2025-01-01", actual, voucher_no=voucher_no, sequence_no=1, created=created
        )

    rows = [
        make_voucher_line(1, None, 10),
        make_voucher_line(5_000_000, "2025-06-01", 20),
        make_voucher_line(None, "2025-06-01", 1),
    ]
    rows += [
        make_voucher_line(5_000_000, "2025-07-02", 21),
        make_voucher_line(5_000_001, "2025-07-02", 30),
    ] * 2
    postings_df = model_of(postings=rows).source("postings")
    return list(increments.deliveries(postings_df, [date(2025, 7, 1)]))


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_merge_is_idempotent_and_order_independent(
    spark, tmp_path, voucher_lines, order
):
    for index in order:
        increments.merge_voucher_lines(
            VersionedTableStore(spark, tmp_path), *voucher_lines[index]
        )
    store = VersionedTableStore(spark, tmp_path)
    merged_df = store.read(increments.VOUCHER_LINES).select("voucher_no", "actual")
    assert collect_as_dict(merged_df) == {1: 10, 5_000_000: 21, 5_000_001: 30}
    assert store.read(QUARANTINE_TABLE).count() == 1
    assert set(store.deliveries) == {
        idempotency_key for idempotency_key, _ in voucher_lines
    }


@pytest.mark.parametrize(
    "locator",
    [
        "id",
        month_locator("DATE '2025-05-01'", "id"),
        serial_locator("translate(string(id), '0123456789', 'abcdefghij')"),
    ],
)
def test_merge_cost_scales_with_batch_size(spark, tmp_path, locator):
    store = VersionedTableStore(spark, tmp_path)
    counter = spark.sparkContext.accumulator(0)

    def merge_batch(name, df):
        existing_files = count_rows_per_file(tmp_path)
        counted_df = with_row_counter(df, counter)
        merge_delivery(
            store, "keys", IdempotencyKey(name), counted_df, type(df).distinct, locator
        )
        return [
            count
            for file, count in count_rows_per_file(tmp_path).items()
            if file not in existing_files
        ]

    assert merge_batch("small start", spark.range(10)) == [10]
    file_row_counts = merge_batch("growth", spark.range(120_000, numPartitions=16))
    assert len(file_row_counts) == len(store.parts("keys")) == 12
    (rewritten_row_count,) = merge_batch("one row", spark.range(60_000, 60_001))
    assert max(*file_row_counts, rewritten_row_count) <= 20_000
    assert counter.value == 10 + 120_000 + 1
    assert (
        store.read("keys").count() == store.read("keys").distinct().count() == 120_000
    )


def test_summary_update_is_incremental_and_idempotent(spark, model_of, tmp_path):
    initial_model = model_of(
        postings=[make_posting("2024-05-01", 10), make_posting("2025-05-01", 20)]
    )
    late_model = model_of(
        postings=[make_posting("2025-05-31", 3), make_posting("junk", 4)]
    )
    for name, model in [
        ("first", initial_model),
        ("late", late_model),
        ("late", late_model),
    ]:
        store = VersionedTableStore(spark, tmp_path)
        increments.update_monthly_summary(
            store, IdempotencyKey(name), model.source("postings"), model
        )
    summary_df = store.read(increments.MONTHLY_SUMMARY).select(
        "month_start", "row_count", "actual"
    )
    assert collect_as_dict(summary_df) == {
        date(2024, 5, 1): (1, 10),
        date(2025, 5, 1): (2, 23),
        None: (1, 4),
    }


MERGE_JOBS = [increments.ledger_incremental_merge, increments.ledger_month_restatement]


@pytest.fixture
def inbox(tmp_path):
    """Return a source with an empty postings directory and a function that writes files to it."""
    source = tmp_path / "in"
    rows = generate_edge_case_tables(seed=6)["postings"]
    (source / "postings.parquet").mkdir(parents=True)
    for name in SOURCE_SCHEMAS.keys() - {"postings"}:
        pq.write_table(make_arrow_table(name, []), source / f"{name}.parquet")

    def write_file(name, row_slice):
        pq.write_table(
            make_arrow_table("postings", rows[row_slice]),
            source / "postings.parquet" / name,
        )

    return source, write_file


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_rerun_ingests_new_and_modified_files_exactly_once(spark, tmp_path, inbox, job):
    source, write_file = inbox

    def run_and_verify():
        result_df = job(spark, str(source), str(tmp_path / "out"))
        assert_same_rows(result_df.toArrow(), run_sql(get_reference_sql(job), source))
        return VersionedTableStore(spark, tmp_path / "out").version

    write_file("first.parquet", slice(500))
    run_and_verify()
    # The second file repeats every import timestamp in the first and also contains null ones.
    write_file("second.parquet", slice(500, 900))
    assert run_and_verify() == run_and_verify()
    write_file("second.parquet", slice(500, 1200))
    run_and_verify()


def test_redelivered_invalid_rows_are_quarantined_once(spark, tmp_path, inbox):
    source, write_file = inbox
    session = spark.newSession()

    def merge_and_read_quarantine(warehouse):
        increments.ledger_incremental_merge(
            session, warehouse, str(tmp_path / "out"), cuts=()
        )
        return (
            VersionedTableStore(spark, tmp_path / "out")
            .read(QUARANTINE_TABLE)
            .drop("delivery")
            .toArrow()
        )

    write_file("first.parquet", slice(None))
    rejected_sql = (
        "SELECT * FROM postings WHERE voucher_no IS NULL OR sequence_no IS NULL"
    )
    expected = run_sql(rejected_sql, source)
    write_file("first.parquet", slice(900))
    assert 0 < merge_and_read_quarantine(str(source)).num_rows < expected.num_rows
    for name in ("first.parquet", "copy.parquet"):
        write_file(name, slice(None))
        assert_same_rows(merge_and_read_quarantine(str(source)), expected)
    session.read.parquet(f"{source}/postings.parquet/copy.parquet").createTempView(
        "postings"
    )
    assert_same_rows(merge_and_read_quarantine(CatalogWarehouse(session)), expected)


def test_new_file_after_interrupted_run_does_not_cause_double_counting(
    spark, tmp_path, inbox, monkeypatch
):
    source, write_file = inbox
    job = increments.ledger_month_restatement
    original_update = increments.update_monthly_summary

    def interrupt_on_update(*args, is_update=True, **kwargs):
        if is_update:
            raise InterruptedError
        original_update(*args, is_update=False, **kwargs)

    write_file("first.parquet", slice(500))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(increments, "update_monthly_summary", interrupt_on_update)
        job(spark, str(source), str(tmp_path / "out"))
    write_file("second.parquet", slice(500, 900))
    result_df = job(spark, str(source), str(tmp_path / "out"))
    assert_same_rows(result_df.toArrow(), run_sql(get_reference_sql(job), source))

    compacted_path = tmp_path / "compacted" / "postings.parquet"
    spark.read.parquet(f"{source}/postings.parquet").write.parquet(str(compacted_path))
    with pytest.raises(MissingProcessedFileError, match="first.parquet"):
        job(spark, str(compacted_path.parent), str(tmp_path / "out"))


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_non_file_source_is_fully_ingested_on_every_run(spark, tmp_path, inbox, job):
    source, write_file = inbox
    session = spark.newSession()
    for name, row_slice in (
        ("first.parquet", slice(200)),
        ("second.parquet", slice(200, 300)),
    ):
        write_file(name, row_slice)
        session.read.parquet(f"{source}/postings.parquet").createOrReplaceTempView(
            "postings"
        )
        result_df = job(session, CatalogWarehouse(session), str(tmp_path / "out"))
    assert_same_rows(result_df.toArrow(), run_sql(get_reference_sql(job), source))
