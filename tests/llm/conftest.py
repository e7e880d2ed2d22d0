import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import SCHEMAS


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes tables as Parquet and returns their directory.

    Each row is a tuple of values for the table's leading columns.
    """

    def write_tables(**tables):
        source_dir = tmp_path_factory.mktemp("corpus")
        for name, rows in tables.items():
            schema = SCHEMAS[name]
            (source_dir / f"{name}.parquet").mkdir()
            for part in range(2):
                records = [dict(zip(schema.names, row)) for row in rows[part::2]]
                path = source_dir / f"{name}.parquet" / f"{part}.parquet"
                pq.write_table(pa.Table.from_pylist(records, schema), path)
        return str(source_dir)

    return write_tables


@pytest.fixture
def frame_of(spark, source_of):
    """Return a DataFrame factory that adds columns named like the operators' temporary columns."""
    colliding_names = (
        "id size count row turn slot block blob key vector scope content digest score "
        "kept component_id rank target taken payload start tie piece_ids personal_data lang_pred"
    )

    def create_df(**table):
        df = spark.read.parquet(f"{source_of(**table)}/{next(iter(table))}.parquet")
        return df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in colliding_names.split())
        )

    return create_df
