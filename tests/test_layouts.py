"""Multi-file sources: every file must have all required columns, but column types may differ."""

from datetime import date, datetime
from decimal import Decimal
from inspect import signature
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from tallyhouse.catalogue import discover_jobs
from tallyhouse.plans.loads.extracts import mixed_schema_load, source_extract
from tallyhouse.plans.quality.source_checks import source_type_audit
from tallyhouse.sources.layouts import UnreadableFileError
from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.shaping import MissingColumnError
from tallyhouse.sources.store import VersionedTableStore
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    FileWarehouse,
    ColumnTypeConflictError,
)
from tests.comparison import collect_as_dict, with_row_counter, get_physical_plan
from tests.extracts import make_arrow_table, make_posting, write_extracts

JOBS_READING_POSTINGS = """model_refresh ledger_refresh ledger_star_export source_extract
    mixed_schema_load ledger_incremental_merge ledger_month_restatement stream_ledger_ingest
    stream_operating_result month_end_report_pack trial_balance unbalanced_vouchers""".split()


def line(number):
    keys = {"voucher_no": number, "sequence_no": 1, "account_sk": 7, "company_sk": 3}
    return make_arrow_table("postings", [make_posting("2025-01-31", number, **keys)])


def changed(table, **columns):
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def write_postings(source_dir, tables):
    """Write a source with one postings file per Arrow table and return its path."""
    postings_dir = Path(write_extracts(source_dir)) / "postings.parquet"
    postings_dir.unlink()
    postings_dir.mkdir()
    for number, table in enumerate(tables):
        pq.write_table(table, postings_dir / f"{number:02}.parquet")
    return str(source_dir)


@pytest.mark.parametrize("files, bad", [(2, 0), (2, 1), (40, 0), (40, 21), (40, 39)])
def test_missing_column_in_any_file_fails_every_job(spark, tmp_path, files, bad):
    tables = [line(n).drop_columns(["actual"] * (n == bad)) for n in range(files)]
    source = write_postings(tmp_path / "in", tables)
    for job in map(discover_jobs().get, JOBS_READING_POSTINGS):
        job_kwargs = (
            {"target": str(tmp_path / "out")}
            if "target" in signature(job).parameters
            else {}
        )
        with pytest.raises(
            MissingColumnError, match=f"/{bad:02}.parquet has no column actual$"
        ):
            job(spark, source, **job_kwargs)
    assert not (tmp_path / "out").exists()


def test_executors_read_footers_and_driver_inspects_one_file_per_schema(
    spark, tmp_path, inspected
):
    tables = [line(n) for n in range(40)]
    tables[30:] = (table.select(table.column_names[::-1]) for table in tables[30:])
    df = FileWarehouse(spark, write_postings(tmp_path, tables)).load("postings")
    assert sorted(inspected) == ["00.parquet", "30.parquet"]
    # A different column order needs no extra scan, and files added after validation are not read.
    pq.write_table(
        line(99).drop_columns("actual"), tmp_path / "postings.parquet" / "late.parquet"
    )
    assert get_physical_plan(df).count("FileScan") == 1
    assert sorted(row.actual for row in df.collect()) == list(range(40))


@pytest.fixture(params=[1, 6], ids=["few files", "many files"])
def mixed(request, tmp_path):
    """Write postings with amounts 0, 1, 2, ... in five schemas; return the path and row count."""

    def make_schema_variant(n):
        return [
            line(n),
            changed(
                line(n), actual=[f"{n}.00"], account_sk=["n/a"], company_sk=["3.5"]
            ),
            changed(line(n), company_sk=[3.0], time_sk=[20250131], account_sk=[7.5]),
            changed(line(n), posting_ts=[date(2025, 1, 31)], note=["x"]).select(
                range(31, -1, -1)
            ),
            changed(
                line(n), actual=[float(n)], time_sk=[20250131.0], flat_code=pa.nulls(1)
            ),
        ][n % 5]

    count = 5 * request.param
    return (
        write_postings(tmp_path / "a [b] +%20", map(make_schema_variant, range(count))),
        count,
    )


def test_mixed_schema_files_load_as_one_table(spark, tmp_path, mixed, caplog):
    source, count = mixed
    loaded_df = mixed_schema_load(spark, source, str(tmp_path / "out"))
    assert loaded_df.dtypes == [
        *SOURCE_SCHEMAS["postings"].items(),
        ("unreadable_cells", "int"),
    ]
    columns = "time_sk posting_ts account_sk company_sk unreadable_cells".split()
    expected_by_schema = [
        ("20250131", None, 7, 3, 0),
        ("20250131", None, None, None, 2),
        ("20250131", None, None, 3, 1),
        ("20250131", datetime(2025, 1, 31), 7, 3, 0),
        ("20250131", None, 7, 3, 0),
    ]
    assert collect_as_dict(loaded_df.select("actual", *columns)) == {
        n: expected_by_schema[n % 5] for n in range(count)
    }
    assert f"{3 * count // 5} cells of postings could not be read" in caplog.text

    pq.write_table(
        line(99).drop_columns("web_url"), f"{source}/postings.parquet/new.parquet"
    )
    with pytest.raises(
        MissingColumnError, match="postings/new.parquet has no column web_url"
    ):
        mixed_schema_load(spark, source, str(tmp_path / "out"))
    assert (
        VersionedTableStore(spark, tmp_path / "out").read("postings").count() == count
    )


def test_cast_failures_are_counted_without_scanning_output_table(
    spark, mixed, monkeypatch, caplog
):
    source, count = mixed
    original_read = VersionedTableStore.read
    counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        VersionedTableStore,
        "read",
        lambda store, table: with_row_counter(original_read(store, table), counter),
    )
    mixed_schema_load(spark, source)
    assert counter.value == 0
    assert f"{3 * count // 5} cells of postings could not be read" in caplog.text


@pytest.mark.parametrize("copies", [0, 2])
def test_empty_input_and_duplicate_null_rows_have_no_cast_failures(
    spark, tmp_path, caplog, copies
):
    source = write_postings(tmp_path, [make_arrow_table("postings", [{}] * copies)])
    loaded_df = mixed_schema_load(spark, source)
    assert [row.unreadable_cells for row in loaded_df.collect()] == [0] * copies
    assert "could not be read" not in caplog.text


@pytest.mark.parametrize("mixed", [6], indirect=True)
def test_file_lists_for_all_schemas_are_collected_in_one_call(
    spark, mixed, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    collected_dfs = []
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls, "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    assert FileWarehouse(spark, mixed[0]).load("postings").count() == mixed[1]
    assert len(collected_dfs) == 1


@pytest.mark.parametrize("mixed", [4], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "ledger_refresh",
        "ledger_amount_sums",
        "ledger_incremental_merge",
        "stream_ledger_ingest",
    ],
)
def test_jobs_preserve_total_amount_with_mixed_types(spark, mixed, name):
    source, count = mixed
    assert discover_jobs()[name](spark, source).selectExpr("sum(actual)").first()[
        0
    ] == sum(range(count))


@pytest.mark.parametrize("mixed", [2], indirect=True)
def test_type_audit_reports_cast_failures_per_stored_type(spark, mixed, caplog):
    audit_df = source_type_audit(spark, mixed[0], ["postings"]).drop(
        "source_name", "declared_type"
    )
    assert collect_as_dict(
        audit_df.where("column_name IN ('account_sk', 'posting_ts')"), keys=2
    ) == {
        ("account_sk", "bigint"): (6, 0, 0, None),
        ("account_sk", "string"): (2, 0, 2, "n/a"),
        ("account_sk", "double"): (2, 0, 2, "7.5"),
        ("posting_ts", "timestamp_ntz"): (8, 8, 0, None),
        ("posting_ts", "date"): (2, 0, 0, None),
    }
    assert "postings/01.parquet has other types than declared" in caplog.text


def test_raw_extract_rejects_type_conflicts_and_reports_file_names(spark, tmp_path):
    source = write_postings(tmp_path, [line(0), changed(line(1), actual=["1.00"])])
    expected_error = r"actual is decimal\(18,2\) in postings/00.parquet but string in postings/01.parquet"
    with pytest.raises(ColumnTypeConflictError, match=expected_error):
        source_extract(spark, source)


@pytest.mark.parametrize("files", [1, 20])
@pytest.mark.parametrize("content", [b"", b"PAR1 cut short on purpose"])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, files, content):
    source = write_postings(tmp_path, map(line, range(files)))
    (tmp_path / "postings.parquet" / "torn.parquet").write_bytes(content)
    with pytest.raises(UnreadableFileError, match="torn.parquet"):
        FileWarehouse(spark, source).load("postings")


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_csv_and_orc_columns_are_resolved_by_name(
    spark, tmp_path, inspected, file_format
):
    table_dir = tmp_path / f"rents.{file_format}"
    table_dir.mkdir()
    for n in range(20):
        record = dict([("flat", str(n)), ("rent", "95.50")][:: 1 if n < 15 else -1])
        if file_format == "csv":
            (table_dir / f"{n:02}").write_text(
                f"{','.join(record)}\n{','.join(record.values())}\n"
            )
        else:
            orc.write_table(pa.Table.from_pylist([record]), table_dir / f"{n:02}")
    warehouse = FileWarehouse(spark, str(tmp_path), file_format, {"header": "true"})
    df = warehouse.load("rents", {"flat": "bigint", "rent": "decimal(18,2)"})
    assert collect_as_dict(df) == dict.fromkeys(range(20), Decimal("95.50"))
    assert sorted(inspected) == ["00", "15"]
    assert collect_as_dict(warehouse.scan("rents")) == {
        str(n): "95.50" for n in range(20)
    }


def test_partition_columns_are_discovered_only_below_table_root(spark, tmp_path):
    source = write_postings(tmp_path / "account_sk=1", [])
    postings_dir = Path(source) / "postings.parquet"
    for n in range(20):
        (postings_dir / f"account_sk={n}").mkdir()
        table = changed(line(n), actual=[str(n)]) if n % 2 else line(n)
        pq.write_table(
            table.drop_columns("account_sk"),
            postings_dir / f"account_sk={n}/postings.parquet",
        )
    warehouse = FileWarehouse(spark, source)
    df = warehouse.load("postings")
    assert collect_as_dict(df.select("account_sk", "actual")) == {
        n: n for n in range(20)
    }
    expected_names = {f"/account_sk={n}/postings.parquet" for n in range(20)}
    for files_df in (
        warehouse.files("postings"),
        warehouse.files_behind("postings", df),
    ):
        assert {file.name for file in files_df.collect()} == expected_names

    unpartitioned_source = write_postings(
        tmp_path / "account_sk=2", [line(0).drop_columns("account_sk")]
    )
    with pytest.raises(MissingColumnError, match="account_sk$"):
        FileWarehouse(spark, unpartitioned_source).load("postings")


def test_validates_every_file_on_hadoop_only_filesystem(spark, tmp_path, inspected):
    write_postings(
        tmp_path, [line(n).drop_columns(["actual"] * (n == 19)) for n in range(20)]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    with pytest.raises(MissingColumnError, match="postings/19.parquet"):
        FileWarehouse(spark, "viewfs://far/in").load("postings")
    assert len(inspected) == 20


@pytest.mark.parametrize(
    "file_format, files", [("parquet", 2), ("parquet", 20), ("orc", 2)]
)
def test_validates_file_schemas_of_catalog_table(spark, tmp_path, file_format, files):
    write_table = {"parquet": pq.write_table, "orc": orc.write_table}[file_format]
    partition_dir = tmp_path / "year=2025"
    table = f"rents_{file_format}_{files}"
    partition_dir.mkdir()
    for n in range(files):
        columns = {"FLAT": [n], "rent": [95]} | ({"fee": [5]} if n != 1 else {})
        write_table(pa.table(columns), partition_dir / f"{n:02}")
    spark.sql(
        f"""CREATE TABLE {table} (flat bigint, rent bigint, fee bigint, year bigint)
            USING {file_format} PARTITIONED BY (year) LOCATION '{tmp_path}'"""
    )
    spark.sql(f"ALTER TABLE {table} ADD COLUMN rebate bigint DEFAULT 0")
    spark.catalog.recoverPartitions(table)

    catalog = CatalogWarehouse(spark)
    schema = dict.fromkeys(["flat", "rent", "rebate", "year"], "bigint")
    assert collect_as_dict(catalog.load(table, schema)) == dict.fromkeys(
        range(files), (95, 0, 2025)
    )
    for read in (
        lambda: catalog.load(table, {"fee": "bigint"}),
        lambda: catalog.scan(table),
    ):
        with pytest.raises(
            MissingColumnError, match=f"2025/01 of {table} has no column fee$"
        ):
            read()
