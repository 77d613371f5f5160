"""Tests for benchmark decontamination using synthetic benchmark items and documents."""

import math
import random
import re

import pytest

from rinkside.llm import decontamination, queries, sql
from rinkside.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from rinkside.session import create_local_df
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    create_documents_df,
    nulls_first,
    collect_sorted,
    with_clashing_columns,
)


def items(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowered)


def brute_force_contamination(doc_id, text, benchmark, config):
    words = tokenize(text)
    spans = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in benchmark
    ):
        size = min(len(item_words), config.window_words)
        width = min(size, config.shingle_words)
        shingles = [slice(offset, offset + width) for offset in range(size - width + 1)]
        for window in (
            item_words[i : i + size] for i in range(len(item_words) - size + 1)
        ):
            for start in range(len(words) - size + 1 if item_words else 0):
                overlap = sum(
                    words[start : start + size][s] == window[s] for s in shingles
                )
                if overlap >= math.ceil(config.containment * len(shingles)):
                    spans.add((start, start + size))
                    item_ids.add(item_id)
    matched_positions = {position for span in spans for position in range(*span)}
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(spans),
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize(
    ("matching", "sieve_bits", "broadcast_limit"),
    [(MatchConfig(), 20, 10**6), (MatchConfig(6, 2, containment=0.5), 1, 0)],
    ids=["exact", "partial through a full sieve"],
)
def test_find_contamination_matches_brute_force(
    spark, many_partitions, monkeypatch, matching, sieve_bits, broadcast_limit
):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    monkeypatch.setattr(decontamination, "RUN_WORDS", 7)
    rng = random.Random(1)
    vocabulary = "a The the b7 É é x_y 😀 ΟΣ of, in.  z".split(" ")

    def make_text(count):
        return " ".join(rng.choices(vocabulary, k=count))

    def make_excerpt():
        return " ".join(
            rng.choice(benchmark[:9])[1].split(" ")[rng.randrange(3) :][:14]
        )

    benchmark = [
        (n, make_text(count))
        for n, count in enumerate([30, 18, 12, 11, 10, 9, 5, 3, 2])
    ]
    benchmark += [
        (9, "RARE"),
        (10, "a " * 12),
        (None, make_text(10)),
        (11, None),
        (12, "?!"),
    ]
    benchmark += [benchmark[0], (13, benchmark[1][1]), (13, "rare indeed")]
    rows = [
        (n, f"{make_text(n % 9)} {make_excerpt()}\n{make_text(n % 4)} {make_excerpt()}")
        for n in range(60)
    ]
    rows += [(n, make_text(25)) for n in range(60, 80)] + [
        rows[0],
        (0, "Rare, indeed"),
        (80, "a " * 40),
    ]
    rows += [
        (None, benchmark[11][1]),
        (None, "rare"),
        (81, None),
        (82, ""),
        (83, "a " * 9),
    ]

    docs = with_clashing_columns(create_documents_df(spark, rows))
    expected = [brute_force_contamination(*row, benchmark, matching) for row in rows]
    actual = collect_sorted(find_contamination(docs, items(spark, benchmark), matching))
    assert actual == sorted(expected, key=nulls_first)
    assert 0 < sum(n_hit == 0 for _, _, n_hit, _, _ in actual) < 30


def test_match_at_end_of_long_text_drops_only_that_document(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    rows = [
        (1, "filler " * 300_000 + passage),
        (2, passage[:-1]),
        (2, passage[:-1]),
        (None, None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    clean_df = drop_contaminated(docs, items(spark, [(1, passage)]))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "span") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]


def test_empty_inputs_produce_no_matches(spark):
    docs = create_documents_df(spark, [(1, "two words")])
    benchmark = items(spark, [(1, "two words")])
    assert collect_sorted(find_contamination(docs, items(spark, []))) == [
        (1, 2, 0, [], [])
    ]
    assert (
        collect_sorted(find_contamination(create_documents_df(spark, []), benchmark))
        == []
    )


def test_benchmark_overlaps_matches_sql_without_python_udfs(
    spark, test_data, monkeypatch, capsys
):
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination, "materialize", lambda df: df.explain() or materialize(df)
    )
    overlaps = queries.benchmark_overlaps(spark, str(test_data / "sf0.01"))
    overlaps.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
    assert_matches_sql(overlaps, sql.BENCHMARK_OVERLAPS, test_data / "sf0.01")
    assert not overlaps.filter("contaminated").isEmpty()
