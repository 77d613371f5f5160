import random
import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Split

from rinkside.llm.packing import assemble_sequences, pack_pieces, plan_packing
from rinkside.llm.pieces import tokenize_pieces
from rinkside.llm.recipe import PACKING_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    nulls_first,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

CAPACITY = 60


def pack_sequentially(lengths):
    """Pair large pieces, best-fit the rest one at a time, and return sorted sequence lengths."""
    large = sorted(length for length in lengths if 3 * length > CAPACITY)
    seq_lengths = []
    while large:
        seq_lengths.append(large.pop())
        if candidates := [
            length for length in large if seq_lengths[-1] + length <= CAPACITY
        ]:
            large.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= CAPACITY), reverse=True
    ):
        if feasible := [
            seq_length for seq_length in seq_lengths if seq_length + length <= CAPACITY
        ]:
            seq_lengths[seq_lengths.index(max(feasible))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) rows, asserting contiguity."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 12)))
def test_plan_matches_sequential_packing(histogram):
    plan = plan_packing(histogram, CAPACITY)
    pieces = [
        (run, *divmod(i, run.per_sequence)) for run in plan for i in range(run.pieces)
    ]
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run, sequence, slot in pieces
    ]
    assert contiguous_sequence_lengths(placements) == pack_sequentially(
        list(Counter(histogram).elements())
    )
    positions = [
        (run.length, run.first_position + n) for run in plan for n in range(run.pieces)
    ]
    assert sorted(positions) == [
        (k, n) for k in sorted(histogram) for n in range(histogram[k])
    ]


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048)
    assert len(plan) < 20_000
    assert sum(run.pieces for run in plan) == sum(histogram.values())


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="every length"):
        plan_packing({length: 1}, CAPACITY)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    edge_cases = [
        None,
        "",
        " \n",
        "It's  ÉTÉ 中文 🙂\n\n 12 é <|endoftext|>x ",
        "a " * (CAPACITY - 1),
    ]
    texts = [
        *edge_cases,
        "a " * CAPACITY,
        random_text(rng, 2000),
        *(random_text(rng, n % 4) for n in range(80)),
    ]
    return [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, "no id")]


def expected_pieces(rows, path):
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for index, start in enumerate(range(0, len(ids), CAPACITY)):
            chunk = ids[start : start + CAPACITY]
            pieces.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sorted(pieces, key=nulls_first)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, rows, name):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    path = tokenizer_path(name)
    assert collect_sorted(tokenize_pieces(docs, path, CAPACITY)) == expected_pieces(
        rows, path
    )


def test_tokenizer_with_multiword_tokens_receives_unsplit_text(spark, tmp_path):
    tokenizer = Tokenizer(WordLevel({"?": 1, "ice hockey": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = Split(",", "removed")
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    pieces = tokenize_pieces(
        create_documents_df(spark, [(1, "ice hockey,ice cream")]), path
    )
    assert pieces.first().ids == struct.pack("<3I", 2, 1, 0)


def test_pieces_round_trip_through_packed_sequences(spark, rows, many_partitions):
    path = tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_pieces(create_documents_df(spark, rows), path, CAPACITY)
    packed_df = pack_pieces(with_clashing_columns(pieces), CAPACITY)
    expected = expected_pieces(rows, path)
    assert collect_sorted(packed_df, *pieces.columns) == expected
    assert collect_sorted(packed_df.select("serial", "row").distinct()) == [
        ("mine", "mine")
    ]
    seq_lengths = contiguous_sequence_lengths(
        collect_sorted(packed_df, "sequence_id", "offset", "length")
    )
    assert seq_lengths == pack_sequentially([length for _, _, _, length, _ in expected])

    unpacked = []
    for _, ids, offsets in assemble_sequences(packed_df).collect():
        ends = [*offsets[1:], CAPACITY]
        unpacked += [
            ids[4 * start : 4 * end] for start, end in zip(offsets, ends, strict=True)
        ]
    assert sorted(unpacked) == sorted(ids for *_, ids in expected)


def test_placements_are_independent_of_partitioning(spark, many_partitions):
    def get_placements(num_partitions):
        pieces = spark.range(0, 3000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "0 AS piece",
            f"if(id % 3 = 0, 7, id * id % {CAPACITY} + 1) AS length",
        )
        return collect_sorted(pack_pieces(pieces, CAPACITY))

    assert get_placements(1) == get_placements(7)


def test_empty_input_produces_no_pieces(spark):
    pieces = tokenize_pieces(
        create_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []
