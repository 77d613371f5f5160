import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rinkside.llm.recipe import COUNTING_VOCABULARY, tokenizer_path
from rinkside.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    create_documents_df,
    nulls_first,
    random_text,
    collect_sorted,
    with_clashing_columns,
)

# Use a small alphabet and few distinct scores so that segmentations often tie.
VOCABULARIES = st.dictionaries(
    st.text("ab é", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


def unigram_model(scores, byte_fallback):
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    return Unigram([*reserved, *scores.items()], 0, byte_fallback)


@settings(max_examples=400, deadline=None)
@given(
    VOCABULARIES, st.lists(st.text("aab  é中", max_size=20), min_size=1), st.booleans()
)
def test_counts_match_unigram_tokenizer(scores, texts, byte_fallback):
    model = unigram_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_all(pa.array(texts))
    assert counts == [len(model.tokenize(text)) for text in texts]


@pytest.mark.parametrize(("score", "pieces"), [(-2.0, 3), (-2.5, 2)])
def test_tie_break_prefers_longer_last_piece_over_fewer_pieces(score, pieces):
    scores = {"a": -1.0, "b": -1.0, "cd": score, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, False).count("abcd") == pieces
    assert len(unigram_model(scores, False).tokenize("abcd")) == pieces


def test_counts_tokens_for_every_row_using_model_vocabulary(spark):
    path = tokenizer_path(COUNTING_VOCABULARY)
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_file=path)
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(259, len(processor))
    }
    model = unigram_model(scores, True)
    texts = [
        None,
        "",
        "   ",
        "a    b\n\tc ▁d 中文 🙂 \U000e0001 ",
        "x" * 30_000,
        random_text(rng, 5000),
    ]
    rows = [
        *enumerate(texts + [random_text(rng, 3) for _ in range(30)]),
        (3, texts[3]),
        (None, "no id"),
    ]

    counts_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)), path
    )
    expected = [
        (id_, len(model.tokenize(processor.normalize(text or ""))))
        for id_, text in rows
    ]
    assert collect_sorted(counts_df) == sorted(expected, key=nulls_first)
    assert count_tokens(create_documents_df(spark, []), path).collect() == []
