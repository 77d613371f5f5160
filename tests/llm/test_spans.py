import random

import pytest

from rinkside.llm.spans import SpanSize, remove_repeated_spans
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    random_sentence,
    collect_sorted,
    with_clashing_columns,
    random_words,
)


def brute_force_deduplicate_spans(texts, size):
    """Join each list of sentences, dropping previously seen spans that meet the size thresholds."""
    seen, results = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(s.strip() for s in sentences[start:end])
                n_words = len(" ".join(span).split())
                meets_minimums = (
                    len(span) >= size.sentences and n_words >= size.min_words
                )
                if span in seen and (meets_minimums or n_words >= size.enough_words):
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        results.append(
            "".join(s for n, s in enumerate(sentences) if n not in duplicate_indices)
        )
    return results


@pytest.mark.parametrize(
    "size",
    [
        SpanSize(),
        SpanSize(min_words=20),
        SpanSize(3, 0, 10**6, 10**7),
        SpanSize(2, 5, 10, 16),
    ],
)
def test_span_deduplication_matches_brute_force(spark, many_partitions, size):
    rng = random.Random(1)
    sentence_pool = [
        random_sentence(rng, length) for length in (1, 1, 2, 3, 5, 8, 9, 12, 14, 31)
    ]
    texts = [
        [
            (rng.choice(sentence_pool) if rng.random() < 0.8 else random_sentence(rng))
            + rng.choice(" \n")
            for _ in range(rng.randrange(25))
        ]
        for _ in range(120)
    ]
    docs_df = create_documents_df(spark, enumerate(map("".join, texts)))
    expected = [
        (doc_id, cleaned_text, len("".join(texts[doc_id])) - len(cleaned_text))
        for doc_id, cleaned_text in enumerate(
            brute_force_deduplicate_spans(texts, size)
        )
    ]
    assert collect_sorted(remove_repeated_spans(docs_df, size)) == expected
    assert 30 < sum(removed_chars > 0 for *_, removed_chars in expected) < 115


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 6) + " "
    parts = [
        (random_text(rng, 3) + " ", passage * (n % 3 == 1), random_text(rng, 3))
        for n in range(600)
    ]
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, enumerate(map("".join, parts)))
    )
    expected = [
        start + middle * (n == 1) + end for n, (start, middle, end) in enumerate(parts)
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("lengths", [(1,), (29,), (14, 15), (11, 1, 1), (1,) * 19])
def test_removes_only_complete_sentences_from_long_unaligned_duplicate(spark, lengths):
    rng = random.Random(4)
    texts, expected = [], []
    for total_words in (51, 52, 60, 70):
        for head_words in range(1, total_words - sum(lengths)):
            head = " ".join(random_words(rng, head_words)) + ". "
            sentences = "".join(
                random_sentence(rng, length) + " " for length in lengths
            )
            tail = " ".join(random_words(rng, total_words - sum(lengths) - head_words))
            texts.append(f"First {head}{sentences}{tail} here.")
            expected.append(texts[-1])
            for prefix, suffix in (("Later ", " there."), ("", "")):
                texts.append(prefix + head + sentences + tail + suffix)
                expected.append(prefix + head + tail + suffix)
    cleaned_df = remove_repeated_spans(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_deduplicates_short_three_sentence_notice(spark):
    rng = random.Random(6)
    # Synthetic cookie notice.
    notice = (
        "This site uses cookies. They help us to count you. Please say yes to them all."
    )
    texts = [random_text(rng, 4) + " " for _ in range(4)]
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, enumerate(text + notice for text in texts))
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(
        enumerate([texts[0] + notice, *texts[1:]])
    )


def test_keeps_short_repeated_sentence_between_long_unique_sentences(spark):
    rng = random.Random(5)
    texts = [
        f"{random_sentence(rng, 40)} Thank you. {random_sentence(rng, 40)}"
        for _ in range(20)
    ]
    cleaned_df = remove_repeated_spans(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_span_deduplication_handles_edge_cases(spark):
    rng = random.Random(3)
    shared = random_text(rng, 8)
    long_text = random_text(rng, 20_000)
    sentence = random_sentence(rng)
    cases = [
        (None, shared, ""),
        (1, None, None),
        (2, "", ""),
        (3, " \n ", " \n "),
        (4, shared, shared),
        (4, shared, shared),
        (4, f"{shared} {sentence}", f"{shared} {sentence}"),
        (
            5,
            "🙂 中文。" + shared.replace(" ", " \t") + f"\n“{sentence}”",
            f"🙂 中文。“{sentence}”",
        ),
        (6, f"{long_text} {long_text}", f"{long_text} "),
        (7, "Yes. No. Yes.", "Yes. No. Yes."),
        (8, "Yes. No. Yes.", ""),
        (9, "Yes. No.", "Yes. No."),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, (case[:2] for case in cases))
    )
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted(cleaned_df, "doc_id", "text", "cuts") == [
        (n, expected, "mine") for n, _, expected in cases
    ]
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
    assert collect_sorted(
        remove_repeated_spans(create_documents_df(spark, [(1, None)]))
    ) == [(1, None, 0)]
