"""Running Python on Arrow batches of a bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkside.llm.arrays import run_offsets
from rinkside.session import ship_package

SLICE_BYTES = 1 << 20
FOLD_BATCH_ROWS = 256

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    frame: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """`mapInArrow` for a function that gets no empty batch and yields the columns of `schema`."""
    ship_package(frame.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in function(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=fields)

    return frame.mapInArrow(run, struct)


def map_texts(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of rows that hold about `slice_bytes` in their `text` column."""

    def run(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                yield function(batch[rows])
        # An idle worker would otherwise hold on to what its largest slice needed.
        pa.default_memory_pool().release_unused()

    return map_partitions(frame, run, schema)


def fold_groups(
    rows: DataFrame, fold: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each run of rows with one key, their first column, through a function.

    What it yields become rows of the key and `schema`. A run is never held as a whole.
    """
    key, key_type = rows.dtypes[0]

    def run(batches: Batches) -> Iterator[Columns]:
        records = (
            record
            for batch in batches
            for first in range(0, len(batch), FOLD_BATCH_ROWS)
            for record in batch.slice(first, FOLD_BATCH_ROWS).to_pylist()
        )
        groups = groupby(records, itemgetter(key))
        folded = ((value, *result) for value, group in groups for result in fold(group))
        for results in batched(folded, FOLD_BATCH_ROWS):
            yield list(map(list, zip(*results, strict=True)))

    return map_partitions(rows, run, f"{key} {key_type}, {schema}")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive slices of about `slice_bytes` each. A longer text is never divided."""
    filled = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    return [
        slice(*ends) for ends in pairwise(run_offsets(filled // slice_bytes).tolist())
    ]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by an integer `key`, so that no group spans two of them."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
