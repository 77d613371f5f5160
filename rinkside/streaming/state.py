"""Stateful streaming aggregations that use Spark's state store and run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_max_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's maximum row by `order_by` whenever it changes. Use with update output mode.

    State holds one row per key and never expires, so late data is never dropped. Spark emits every
    key in a micro-batch, even if unchanged. To filter these out, rows carry their batch timestamp,
    ties go to the earlier batch, and a key is emitted only if its maximum is from the current batch.
    """
    batch_priority = -F.unix_micros(F.current_timestamp())
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    return (
        df.withColumn("_batch", batch_priority)
        .groupBy(*key_cols)
        .agg(F.max(F.struct(*order_by, "_batch", *value_cols)).alias("_best"))
        .select(*key_cols, "_best.*")
        .filter(F.col("_batch") == batch_priority)
        .select(df.columns)
    )
