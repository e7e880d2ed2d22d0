"""Tests that streaming matches batch results regardless of batching, arrival order and restarts."""

import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallyhouse.model import PublishedModel
from tallyhouse.model.ledger import LEDGER_COLUMNS
from tallyhouse.operators.upserts import QUARANTINE_TABLE
from tallyhouse.plans.loads.increments import ledger_month_restatement
from tallyhouse.plans.loads.refresh import model_refresh
from tallyhouse.plans.segments.business import segment_report
from tallyhouse.plans.specification import get_reference_sql
from tallyhouse.sources.layouts import UnreadableFileError
from tallyhouse.sources.shaping import MissingColumnError
from tallyhouse.sources.store import VersionedTableStore
from tallyhouse.sources.warehouse import FileWarehouse
from tallyhouse.streaming import feeds
from tests.comparison import assert_same_rows, run_sql
from tests.extracts import make_arrow_table, generate_edge_case_tables, make_posting

FEEDS = [
    (feeds.stream_ledger_ingest, "postings"),
    (feeds.stream_operating_result, "postings"),
    (feeds.stream_order_status, "order_list"),
]


def prepare_stream_source(source, streamed_table):
    """Write the static tables and an empty stream directory; return shuffled rows to stream."""
    tables = generate_edge_case_tables(seed=5)
    (source / f"{streamed_table}.parquet").mkdir(parents=True)
    for name in tables.keys() - {streamed_table}:
        pq.write_table(make_arrow_table(name, tables[name]), source / f"{name}.parquet")
    return random.Random(5).sample(tables[streamed_table], len(tables[streamed_table]))


@pytest.mark.parametrize("job, streamed", FEEDS)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, job, streamed):
    source, target = tmp_path / "in", tmp_path / "out"
    rows = prepare_stream_source(source, streamed)

    def write_batch(index):
        path = source / f"{streamed}.parquet" / f"{index}.parquet"
        pq.write_table(make_arrow_table(streamed, rows[index::3]), path)

    def run_stream():
        return job(spark, str(source), str(target), files_per_batch=1).toArrow()

    assert run_stream().num_rows == 0
    write_batch(0)
    write_batch(1)
    assert_same_rows(run_stream(), run_sql(get_reference_sql(job), source))

    # Simulate a crash after the second batch is written but before its checkpoint commit.
    (commits_dir,) = target.glob("progress/*/commits")
    for commit_file in ("1", ".1.crc"):
        (commits_dir / commit_file).unlink()
    write_batch(2)
    assert_same_rows(run_stream(), run_sql(get_reference_sql(job), source))

    if streamed == "order_list":
        keys = [(row["case_no"], row["line_no"], row["frozen_on"]) for row in rows]
        assert VersionedTableStore(spark, target).read(QUARANTINE_TABLE).count() == sum(
            None in key for key in keys
        )


def test_streamed_postings_are_reported_exactly_once_across_restarts_and_refreshes(
    spark, tmp_path
):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    prepare_stream_source(source, "postings")

    def write_posting(amount):
        row = make_posting("2025-03-01", amount, web_url="https://example.org/invoice")
        path = source / "postings.parquet" / f"month end å {amount}.parquet"
        pq.write_table(make_arrow_table("postings", [row]), path)

    def run_stream():
        return feeds.stream_ledger_ingest(spark, str(source), target, LEDGER_COLUMNS)

    def get_reported_amount():
        report_df = segment_report(
            spark, PublishedModel(FileWarehouse(spark, str(source)), target)
        )
        return report_df.where("ordinal = 0").first().amount

    write_posting(1)
    model_refresh(spark, str(source), target)
    write_posting(20)
    assert [row.web_url for row in run_stream().collect()] == [
        "https://example.org/invoice"
    ] * 2
    run_stream()
    assert get_reported_amount() == 21

    write_posting(300)
    model_refresh(spark, str(source), target)
    assert get_reported_amount() == 321
    write_posting(4000)
    run_stream()
    assert get_reported_amount() == 4321


@pytest.mark.parametrize(
    "job", [feeds.stream_operating_result, ledger_month_restatement]
)
def test_job_validates_only_new_files_and_resumes_after_they_are_fixed(
    spark, tmp_path, inspected, job
):
    source = tmp_path / "in"
    postings_dir = tmp_path / "in" / "postings.parquet"
    prepare_stream_source(source, "postings")
    table = make_arrow_table("postings", [make_posting("2025-03-01", 1)])

    def run_and_get_total():
        inspected.clear()
        return job(spark, str(source), str(tmp_path / "out")).first().actual

    for index in range(3):
        pq.write_table(table, postings_dir / f"delivery {index}")
    assert run_and_get_total() == 3
    pq.write_table(table.drop_columns("actual"), postings_dir / "delivery [3]")
    with pytest.raises(
        MissingColumnError, match=r"delivery \[3\] has no column actual"
    ):
        run_and_get_total()
    pq.write_table(table, postings_dir / "delivery [3]")
    pq.write_table(table, postings_dir / "delivery from an archive")
    os.utime(postings_dir / "delivery from an archive", (10**9, 10**9))
    assert run_and_get_total() == 5
    validated_files = sorted(name for name in inspected if name.startswith("delivery"))
    assert validated_files == ["delivery [3]", "delivery from an archive"]


def test_stream_resumes_after_corrupt_file_is_removed(spark, tmp_path):
    source = tmp_path / "in"
    postings_dir = tmp_path / "in" / "postings.parquet"
    prepare_stream_source(source, "postings")
    ingest = partial(
        feeds.stream_ledger_ingest, spark, str(source), str(tmp_path / "out")
    )
    ingest()
    pq.write_table(
        make_arrow_table("postings", [make_posting("2025-03-01", 7)]),
        postings_dir / "whole",
    )
    (postings_dir / "torn").write_text("cut short on purpose")
    with pytest.raises(UnreadableFileError, match="torn"):
        ingest()
    (postings_dir / "torn").unlink()
    assert [row.actual for row in ingest().collect()] == [7]
