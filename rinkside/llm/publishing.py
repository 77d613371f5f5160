"""Write packed sequences as training shards."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.packing import assemble_sequences
from rinkside.llm.sharding import with_shard, write_shards

ID_BYTES = 4
SEQUENCE_SCHEMA = "sequence_id bigint, ids binary, offsets array<bigint>, shard int"


def publish_sequences(
    packed_df: DataFrame, path: str, shards: Iterable[int]
) -> DataFrame:
    """Write packed pieces to `path` as sequences, partitioned by shard, and return a summary.

    The summary is computed from the written files. It has one row per non-empty `shard`, with
    counts of `sequences`, `pieces` and `tokens`, and a `checksum` that is independent of how the
    shard is split into files, so copies can be verified. Extra columns in `packed_df` are ignored,
    and empty input returns no rows. Fails if `path` already exists.
    """
    sequences = assemble_sequences(packed_df.select("sequence_id", "offset", "ids"))
    write_shards(with_shard(sequences, F.col("sequence_id"), shards), path)
    return summarize_shards(
        packed_df.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)
    )


def summarize_shards(sequences: DataFrame) -> DataFrame:
    """Compute the `publish_sequences` summary for shards read from any location."""
    return sequences.groupBy("shard").agg(
        F.count("*").alias("sequences"),
        F.sum(F.size("offsets")).alias("pieces"),
        F.expr(f"sum(length(ids)) DIV {ID_BYTES}").alias("tokens"),
        F.bit_xor(F.xxhash64("sequence_id", "ids", "offsets")).alias("checksum"),
    )
