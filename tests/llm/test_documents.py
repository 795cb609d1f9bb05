import pyarrow as pa
from pyspark.sql.functions import col, repeat

from tests.support import settings
from wavetally.llm.documents import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_limits_arrow_batch_size_without_truncating_long_texts(spark):
    def summarize_batches(batches):
        for batch in batches:
            min_length = min(map(len, batch["text"].to_pylist()))
            yield pa.record_batch({"texts": [len(batch)], "shortest": [min_length]})

    length = ARROW_BATCH_BYTES + 1
    docs = (
        spark.range(0, 6, 1, 1)
        .select(repeat(col("id").cast("string"), length))
        .toDF("text")
    )
    with settings(spark, {ARROW_BATCH_CONFIG_KEY: "1g"}):
        spark.conf.unset(ARROW_BATCH_CONFIG_KEY)
        limit_arrow_batch_size(spark)
        batch_stats = docs.mapInArrow(
            summarize_batches, "texts bigint, shortest bigint"
        ).collect()
    assert batch_stats == [(1, length)] * 6


def test_preserves_explicitly_configured_batch_size(spark):
    with settings(spark, {ARROW_BATCH_CONFIG_KEY: "1g"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_CONFIG_KEY) == "1g"
