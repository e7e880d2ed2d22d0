"""Tests for reading file, catalog and JDBC sources and validating their schemas."""

from datetime import date
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.loads.extracts import source_extract
from tallyhouse.sources.folders import work_area, work_folder
from tallyhouse.sources.shaping import (
    MissingColumnError,
    conform_to_schema,
    drop_columns,
    rename_columns,
)
from tallyhouse.sources.store import VersionedTableStore
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    FileWarehouse,
    JdbcWarehouse,
    UnknownSourceError,
)
from tests.comparison import assert_same_rows
from tests.extracts import generate_edge_case_tables, write_extracts


def test_uncastable_values_become_null_without_dropping_rows(spark):
    raw_df = spark.sql(
        """VALUES ('x', ' 12 ', '3.456', 7.0D, 8.0, '2024-02-29', DATE '2024-01-01'),
                  ('y', '12.5', 'many', 7.5D, 8.5, '2023-02-29', NULL)
           AS t(extra, text, amount, float, decimal, day, misfit)"""
    )
    schema = dict.fromkeys(["text", "float", "decimal", "misfit"], "bigint")
    schema |= {"day": "date", "amount": "decimal(18,2)"}
    conformed_df = conform_to_schema(raw_df, schema)
    assert conformed_df.dtypes == list(schema.items())
    assert list(map(tuple, conformed_df.collect())) == [
        (12, 7, 8, None, date(2024, 2, 29), Decimal("3.46")),
        (None,) * 6,
    ]


def test_transformations_raise_on_missing_column(spark):
    df = spark.range(1)
    with pytest.raises(MissingColumnError, match="accounts has no column account_no"):
        conform_to_schema(df, {"id": "bigint", "account_no": "bigint"}, "accounts")
    with pytest.raises(MissingColumnError, match="created"):
        drop_columns(df, "created")
    with pytest.raises(MissingColumnError, match="label"):
        rename_columns(df, {"label": "name"})


def test_csv_files_are_conformed_to_declared_schema(spark, tmp_path):
    lines = [
        "leave_date;employee_no;hire_date",
        ";7;2020-01-31",
        "soon;eight;2021-02-01",
    ]
    (tmp_path / "employments.csv").write_text("\n".join(lines))
    warehouse = FileWarehouse(
        spark, str(tmp_path), "csv", {"header": "true", "sep": ";"}
    )
    assert list(map(tuple, warehouse.load("employments").collect())) == [
        (7, date(2020, 1, 31), None),
        (None, date(2021, 2, 1), None),
    ]


def test_file_and_catalog_sources_produce_same_extract(spark, tmp_path):
    write_extracts(
        tmp_path / "dw" / "finance",
        postings=generate_edge_case_tables(seed=3)["postings"],
    )
    source_df = FileWarehouse(
        spark, str(tmp_path), database="dw", schema="finance"
    ).scan("postings")
    spark.sql("CREATE DATABASE IF NOT EXISTS finance")
    source_df.write.saveAsTable("finance.voucher_lines")

    target = str(tmp_path / "landed")
    file_result_df = source_extract(spark, str(tmp_path), target, "dw", "finance")
    table_identifier = ("spark_catalog", "finance", "voucher_lines")
    catalog_result_df = source_extract(
        spark, CatalogWarehouse(spark), target, *table_identifier
    )
    assert_same_rows(file_result_df.toArrow(), catalog_result_df.toArrow())
    landed_df = VersionedTableStore(spark, target).read("voucher_lines")
    assert landed_df.schema == source_df.schema
    assert_same_rows(landed_df.toArrow(), source_df.toArrow())


def test_unknown_source_error_includes_source_name(spark, tmp_path):
    file_warehouse = FileWarehouse(spark, str(tmp_path), schema="nowhere")
    catalog = CatalogWarehouse(spark, schema="nowhere")
    database = JdbcWarehouse(MagicMock(), "jdbc:example", schema="nowhere")
    database.spark.read.load.side_effect = PySparkException("invalid object name")
    for read in (
        file_warehouse.scan,
        file_warehouse.load,
        file_warehouse.arriving_files,
        catalog.load,
        database.load,
    ):
        with pytest.raises(UnknownSourceError, match="nowhere.postings"):
            read("postings")


@pytest.mark.parametrize(
    "bounds, ranges",
    [
        ((5, 900), {"lowerBound": "5", "upperBound": "900", "numPartitions": "4"}),
        ((None, None), {}),
    ],
)
def test_jdbc_read_is_range_partitioned(bounds, ranges):
    """Check the options passed to a mocked Spark reader; no real database is used."""
    mock_spark = MagicMock()
    mock_spark.read.load.return_value.first.return_value = bounds
    partition_columns = {"postings": "voucher_no"}
    warehouse = JdbcWarehouse(
        mock_spark, "jdbc:example", split_on=partition_columns, connections=4
    )
    warehouse.within("dw", 'odd"name').scan("postings")
    read_options = mock_spark.read.load.call_args.kwargs
    assert read_options["dbtable"] == '"dw"."odd""name"."postings"'
    assert read_options.items() >= ranges.items()
    assert read_options.get("partitionColumn") == ("voucher_no" if ranges else None)


def test_jdbc_read_partitions_only_growing_tables_by_default():
    mock_spark = MagicMock()
    mock_spark.read.load.return_value.first.return_value = (5, 900)
    expected = {"postings": "voucher_no", "fte_facts": "employee_no", "accounts": None}
    for name, column in expected.items():
        JdbcWarehouse(mock_spark, "jdbc:example").scan(name)
        assert mock_spark.read.load.call_args.kwargs.get("partitionColumn") == column


@pytest.mark.parametrize("problem", ["Login failed for user", "ClassNotFoundException"])
def test_other_jdbc_errors_are_not_reported_as_unknown_source(problem):
    database = JdbcWarehouse(MagicMock(), "jdbc:example")
    database.spark.read.load.side_effect = PySparkException(problem)
    with pytest.raises(PySparkException, match=problem):
        database.scan("postings")


def test_other_sources_are_extracted_or_rejected_before_writing(spark, tmp_path):
    budget_lines = [
        {"time_sk": 20250101, "budget_t0": amount, "voucher_no": 4}
        for amount in (5, -2)
    ]
    floor_areas = [{"time_sk": "20250131", "area_m2": 70}]
    source = write_extracts(
        tmp_path / "in", budget_lines=budget_lines, floor_areas=floor_areas
    )

    def extract(name):
        return source_extract(spark, source, str(tmp_path / "out"), name=name).collect()

    assert extract("budget_lines") == [(20250101, 2, 5, -2, 4, 4, 0)]
    assert extract("floor_areas") == [("20250131", 1, 70, None, None, None, 0)]
    with pytest.raises(
        MissingColumnError, match="accounts has no column posting_period"
    ):
        extract("accounts")
    assert VersionedTableStore(spark, tmp_path / "out").tables == [
        "budget_lines",
        "floor_areas",
    ]


def test_partition_columns_pass_schema_validation(spark, tmp_path):
    source_warehouse = FileWarehouse(
        spark, write_extracts(tmp_path / "in", employments=[{"employee_no": 7}])
    )
    writer = source_warehouse.scan("employments").write.partitionBy("employee_no")
    writer.parquet(f"{tmp_path}/a b/employments.parquet")
    warehouse = FileWarehouse(spark, f"{tmp_path}/a b")
    files = warehouse.files("employments")
    for df in (
        warehouse.load("employments"),
        warehouse.load_files("employments", files),
    ):
        assert [row.employee_no for row in df.collect()] == [7]


def test_work_folders_use_checkpoint_dir_and_require_it_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert work_folder(mock_spark, "pass").startswith("hdfs:///shared/tallyhouse/pass-")
    assert work_folder(mock_spark, "pass") != work_folder(mock_spark, "pass")

    with work_area(mock_spark, "run") as run_dir:
        assert work_folder(mock_spark, "pass").startswith(f"{run_dir}/pass-")
    assert run_dir.startswith("hdfs:///shared/") and run_dir not in work_folder(
        mock_spark, "pass"
    )

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            work_folder(mock_spark, "pass")
