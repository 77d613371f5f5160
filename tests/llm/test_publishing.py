import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rinkside.llm.packing import pack_pieces
from rinkside.llm.pieces import tokenize_pieces
from rinkside.llm.publishing import publish_sequences, summarize_shards
from rinkside.llm.recipe import PACKING_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

CAPACITY = 60


def run_packing(spark, rows):
    pieces_df = tokenize_pieces(
        create_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER), CAPACITY
    )
    return with_clashing_columns(pack_pieces(pieces_df, CAPACITY))


def test_publishes_each_piece_once_and_summary_detects_corruption(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "shards")
    rows = [(n, random_text(rng, rng.randint(1, 4))) for n in range(100)]
    packed_df = run_packing(
        spark, [*rows, rows[0], (None, None), (100, ""), (101, random_text(rng, 90))]
    )
    summary = collect_sorted(publish_sequences(packed_df, path, range(4)))

    all_pieces = []
    for shard, n_sequences, n_pieces, n_tokens, _ in summary:
        shard_rows = pq.read_table(f"{path}/shard={shard}").to_pylist()
        pieces = [
            row["ids"][4 * start : 4 * end]
            for row in shard_rows
            for start, end in zip(
                row["offsets"], [*row["offsets"][1:], CAPACITY], strict=True
            )
        ]
        assert (n_sequences, n_pieces, 4 * n_tokens) == (
            len(shard_rows),
            len(pieces),
            sum(map(len, pieces)),
        )
        all_pieces += pieces
    assert len(summary) == 4
    assert sorted(all_pieces) == sorted(
        ids for (ids,) in collect_sorted(packed_df, "ids")
    )

    reloaded_df = spark.read.parquet(path).repartition(5)
    assert collect_sorted(summarize_shards(reloaded_df)) == summary
    corrupted_ids = F.expr("if(sequence_id = 0, unhex(repeat('00', length(ids))), ids)")
    assert (
        len(
            set(
                collect_sorted(
                    summarize_shards(reloaded_df.withColumn("ids", corrupted_ids))
                )
            )
            - set(summary)
        )
        == 1
    )


def test_empty_input_writes_no_shards_and_existing_path_raises(spark, tmp_path):
    empty_df = run_packing(spark, [])
    path = str(tmp_path / "shards")
    assert publish_sequences(empty_df, path, range(4)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publish_sequences(empty_df, path, range(4))
