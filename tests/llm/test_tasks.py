import os

import pyarrow as pa

from tallyhouse.llm.tasks import (
    map_batches,
    map_groups,
    prepare_session,
    with_derived_columns,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_task_environment_is_set_without_modifying_session(spark):
    def get_memory_pool_batch():
        return pa.record_batch({"pool": [os.environ.get("ARROW_DEFAULT_MEMORY_POOL")]})

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    original_settings = spark.conf.getAll, dict(spark.sparkContext.environment)
    df = spark.range(1, numPartitions=1).selectExpr("string(id)")
    results = [
        map_batches(
            df,
            lambda batches: (get_memory_pool_batch() for _ in batches),
            "pool string",
        ),
        map_groups(
            df, ["id"], lambda _: pa.table(get_memory_pool_batch()), "pool string"
        ),
        with_derived_columns(
            df,
            df.id,
            lambda _: get_memory_pool_batch().to_struct_array(),
            "pool string",
        ),
    ]
    assert [result.first().pool for result in results] == ["system"] * 3
    assert (spark.conf.getAll, spark.sparkContext.environment) == original_settings


def test_prepare_session_preserves_configured_batch_size(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "1000"})
    prepare_session(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    prepare_session(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "4000000"
