"""Count unigram tokens without materializing the token sequence.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass over
those matches stores only the best score and its token count for each position.
"""

import math
import re
from collections.abc import Mapping
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rinkside.llm.batches import Columns, map_texts
from rinkside.llm.frames import sanitize_text
from rinkside.llm.words import CACHED_SLICE_BYTES, WordCache, split_with_leading_spaces

# SentencePiece's space marker, and its unknown-character penalty below the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the length of the full text's best unigram segmentation.

    `model_path` must point to a SentencePiece model readable by every executor. Its normalization,
    pieces, scores and byte fallback are used regardless of how it was trained; control pieces never
    match. Counts equal those of the `tokenizers` library's Unigram model with the same vocabulary.

    Every row gets a count, including duplicates and rows with a null ID. Null or empty text has 0
    tokens. Other columns are ignored, and empty input produces empty output.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        model, counter = _load_model(model_path)
        texts = (
            model.normalize(text)
            for text in batch["text"].to_numpy(zero_copy_only=False)
        )
        normalized = pa.array(
            [text.replace(SPACE_MARK, " ") for text in texts], pa.string()
        )
        return batch["doc_id"], counter.count_all(normalized)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_texts(
        texts, count_batch, "doc_id bigint, n_tokens bigint", CACHED_SLICE_BYTES
    )


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of a text.

    Score ties at a position are broken in favor of the longer final piece.
    Out-of-vocabulary characters can match as unknown: with `byte_fallback` each counts as one token
    per UTF-8 byte; without it, consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._spans_words = " " not in scores or any(
            re.search("[^ ] ", p) for p in scores
        )
        self._cache = WordCache(lambda words: list(map(self.count, words)), pa.int64())

    def count_all(self, texts: pa.Array) -> list[int]:
        """Return each text's token count, computed per word unless a token can span two words.

        Float32 scores sum exactly in float64, so preceding words do not affect tie-breaking.
        """
        if self._spans_words:
            return list(map(self.count, texts.to_pylist()))
        words = split_with_leading_spaces(texts)
        return words.totals(
            self._cache.lookup(words.vocabulary).to_numpy()[words.codes]
        ).tolist()

    def count(self, text: str) -> int:
        """Return the token count of one normalized text."""
        # Matches are ordered by end position, longest first, so ties keep the longest match.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_matches(text)], key=lambda match: match[0]
            )
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * (len(text) + 1)
        in_unknown_run = [False] * (len(text) + 1)
        for end, (length, score, added_tokens) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                if not added_tokens:
                    added_tokens, in_unknown_run[end] = (
                        not in_unknown_run[prev_end],
                        True,
                    )
                token_counts[end] = token_counts[prev_end] + added_tokens
        return token_counts[len(text) - 1]

    def _unknown_matches(self, text: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return one match per unknown character. A token count of 0 marks part of a merged run."""
        return [
            (
                index,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for index, character in enumerate(text)
            if character not in self._characters
        ]


@cache
def _load_model(path: str) -> tuple[SentencePieceProcessor, UnigramCounter]:
    model = SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    return model, UnigramCounter(
        scores, byte_fallback=any(map(model.is_byte, piece_ids))
    )
