"""Compare queries that have a SQL equivalent against their reference SQL on the sample data."""

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.plans.specification import get_reference_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.archived_pages, "pages"),
        (queries.duplicate_documents, "documents"),
        (queries.document_quality, "documents"),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, table):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tables / "sf0.01" / f"{table}.parquet")
        ).create_view(table)
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, str(tables / "sf0.01")).toArrow(), expected)
