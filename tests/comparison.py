"""Holding a job's result against its SQL statement."""

import math
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator

from tallyhouse.sources.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.warehouse import FileWarehouse


def run_sql(sql, folder):
    """The statement's result over the extracts in a folder, as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table):
    """Rows in an order that a last-digit difference between floats cannot upset."""
    floats = [field.name for field in table.schema if field.type == "double"]
    order = [name for name in table.column_names if name not in floats] + floats
    ordered = table.sort_by([(name, "ascending") for name in order])
    return list(zip(*(column.to_pylist() for column in ordered.columns)))


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected):
    """Two Arrow tables have the same columns and, in any order, the same rows."""
    assert found.column_names == expected.column_names
    assert found.num_rows == expected.num_rows
    for row, wanted in zip(_sort_rows(found), _sort_rows(expected)):
        assert row == wanted or all(
            map(_values_match, row, wanted)
        ), f"{row} should be {wanted}"


def collect_as_dict(frame, keys=1):
    """The rows by their first ``keys`` columns. A single key or value is not wrapped in a tuple."""

    def plain(values):
        return values[0] if len(values) == 1 else tuple(values)

    rows = frame.collect()
    found = {plain(row[:keys]): plain(row[keys:]) for row in rows}
    assert len(found) == len(rows), "a key occurs twice"
    return found


def get_physical_plan(frame):
    """The physical plan as text."""
    return frame._jdf.queryExecution().executedPlan().toString()


def with_row_counter(frame, counter):
    """The same rows, added to an accumulator each time that any job reads them."""

    def count(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return frame.mapInArrow(count, frame.schema)


@dataclass(frozen=True)
class CountingWarehouse(FileWarehouse):
    """Counts the postings that are read, also by jobs that the final plan does not show."""

    counter: Accumulator | None = None

    def load(self, name):
        rows = super().load(name)
        return with_row_counter(rows, self.counter) if name == "postings" else rows


def count_rows_per_file(folder):
    """The rows of each Parquet file below a folder."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(folder).rglob("*.parquet")
    }


def measure_shuffle_bytes(frame):
    """Run a table's own plan, and return how many bytes its shuffles have written."""
    frame.collect()

    def written(step):
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(step.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(step.plan())
        below = sum(
            written(step.children().apply(n)) for n in range(step.children().size())
        )
        is_shuffle = kind == "ShuffleExchangeExec"
        return below + (step.metrics().apply("dataSize").value() if is_shuffle else 0)

    return written(frame._jdf.queryExecution().executedPlan())


def measure_shuffle_rows(frame):
    """Run a table's own plan, and return how many rows each of its shuffles has written."""
    frame.collect()

    def written(step):
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from written(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from written(step.plan())
        elif kind == "ShuffleExchangeExec":
            yield step.metrics().apply("shuffleRecordsWritten").value()
        for n in range(step.children().size()):
            yield from written(step.children().apply(n))

    return list(written(frame._jdf.queryExecution().executedPlan()))


def measure_aggregation_groups(frame):
    """Run a table's own plan, and return how many groups each of its aggregations has held."""
    frame.collect()

    def groups(step):
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from groups(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from groups(step.plan())
        elif kind.endswith("AggregateExec"):
            yield step.metrics().apply("numOutputRows").value()
        for n in range(step.children().size()):
            yield from groups(step.children().apply(n))

    return list(groups(frame._jdf.queryExecution().executedPlan()))
