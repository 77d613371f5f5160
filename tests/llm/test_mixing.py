import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkside.llm import mixing
from rinkside.llm.mixing import sample_mixture, rake, compute_tempered_targets
from rinkside.llm.recipe import PACKING_TOKENIZER, tokenizer_path
from rinkside.llm.topics import describe_documents
from rinkside.session import create_local_df
from tests.llm.corpus import collect_sorted, with_clashing_columns, random_words

TWO_BY_TWO = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
HALVES = np.array([0.5, 0.5])
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def describe(docs):
    return describe_documents(docs, tokenizer_path(PACKING_TOKENIZER), topics=4)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([800.0, 100.0, 200.0, 100.0])
    sampled_tokens = tokens * rake(TWO_BY_TWO, tokens, [HALVES, HALVES], 0.1)[0]
    assert sampled_tokens == pytest.approx([40, 20, 20, 40], rel=1e-5)


def test_raking_redistributes_shortfall_from_exhausted_cell():
    tokens = np.array([800.0, 100.0, 200.0, 100.0])
    sampled_tokens = tokens * rake(TWO_BY_TWO, tokens, [HALVES, HALVES], 0.3)[0]
    assert sampled_tokens == pytest.approx([100, 80, 80, 100], rel=1e-5)


def test_raking_samples_all_tokens_of_exhausted_category():
    shares = [np.array([0.5, 0.3, 0.2, 0.0])]
    tokens = np.array([10.0, 500.0, 400.0, 90.0])
    sampled_tokens = tokens * rake(np.arange(4)[None], tokens, shares, 0.51)[0]
    assert sampled_tokens == pytest.approx([10, 300, 200, 0])


def test_conflicting_targets_satisfy_last_target_and_report_deviation(spark, caplog):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "id AS source", "id AS lang", "1 AS tokens"
    )
    mixture = sample_mixture(
        docs, {"source": {0: 0.5, 1: 0.5}, "lang": {0: 0.2, 1: 0.8}}
    )
    actual = np.array(collect_sorted(mixture, "probability", "target_miss"))
    assert actual == pytest.approx(np.array([[0.2, 0.3], [0.8, 0.3]]))
    assert "cannot all be met" in caplog.text


def test_probabilities_match_per_document_raking(spark):
    rng = random.Random(2)
    targets = {"a": [0.2, 0.5, 0.3], "b": [0.6, 0.4], "c": [0.5, 0.5]}
    rows = [
        (
            n,
            rng.randint(1, 99),
            *(rng.randrange(len(marginal)) for marginal in targets.values()),
        )
        for n in range(200)
    ]
    weights = [1.0] * len(rows)
    budget = 0.1 * sum(row[1] for row in rows)
    for _ in range(50):
        for column, shares in enumerate(targets.values(), start=2):
            weighted_tokens = Counter()
            for row in rows:
                weighted_tokens[row[column]] += row[1] * weights[row[0]]
            for row in rows:
                weights[row[0]] *= (
                    shares[row[column]] * budget / weighted_tokens[row[column]]
                )

    docs = create_local_df(spark, rows, "doc_id int, tokens int, a int, b int, c int")
    mixture = sample_mixture(
        docs,
        {name: dict(enumerate(marginal)) for name, marginal in targets.items()},
        0.1,
    )
    _, probabilities, deviations = zip(
        *collect_sorted(mixture, "doc_id", "probability", "target_miss")
    )
    assert (
        probabilities == pytest.approx(weights) and max(deviations) <= mixing.TOLERANCE
    )


def test_shares_use_token_counts_for_languages_without_spaces(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    rows = [(n, " ".join(random_words(rng, 60)), "en", "a") for n in range(30)]
    rows += [
        (n, "".join(rng.choices("冰球比赛", k=90)), "zh", "a") for n in range(30, 50)
    ]
    described_df = describe(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    mixture = sample_mixture(
        described_df, {"lang": {"en": 0.3, "zh": 0.7}}, keep_share=0.2
    )
    weighted_tokens = Counter()
    for (_, text, lang, _), (_, probability) in zip(
        rows, collect_sorted(mixture, "doc_id", "probability")
    ):
        weighted_tokens[lang] += probability * len(
            tokenizer.encode(text, add_special_tokens=False)
        )
    assert weighted_tokens["zh"] / weighted_tokens.total() == pytest.approx(0.7)


def test_sample_matches_target_shares_for_all_three_columns(spark):
    def create_corpus(num_partitions):
        return spark.range(0, 60_000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "if(id % 3 = 0, 'hot', concat('s', id % 5)) AS source",
            "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 6 < 4 THEN 'en' ELSE 'de' END AS lang",
            "pmod(hash(id), 3) AS topic",
            "10 + id % 11 * 9 AS tokens",
        )

    targets = {
        "source": {"hot": 0.1, "s0": 0.3},
        "lang": {"en": 0.4, "de": 0.4, None: 0.2},
        "topic": {0: 0.6, 1: 0.4},
    }
    mixture = sample_mixture(create_corpus(5), targets, keep_share=0.15)
    pdf = mixture.toPandas()
    budget = 0.15 * pdf.tokens.sum()
    for column, shares in targets.items():
        for value, share in shares.items():
            group = pdf[pdf[column].isna() if value is None else pdf[column] == value]
            assert (group.tokens * group.probability).sum() == pytest.approx(
                share * budget, rel=1e-5
            )
            assert (group.tokens * group.sampled).sum() == pytest.approx(
                share * budget, rel=0.1
            )
    assert not pdf[pdf.topic == 2].sampled.any()
    assert (
        sample_mixture(create_corpus(2), targets, keep_share=0.15)
        .exceptAll(mixture)
        .isEmpty()
    )


def test_tempered_targets_include_every_category_with_tokens(spark):
    rows = [("a", 30), ("a", 6), (None, 9), ("b", 1), ("c", 0)]
    docs = create_local_df(spark, rows, "source string, tokens int")
    sqrt_targets, uniform_targets = (
        compute_tempered_targets(docs, ["source"], power)["source"]
        for power in (0.5, 0)
    )
    assert dict(sqrt_targets.collect()) == {"a": 0.6, None: 0.3, "b": 0.1}
    assert dict(uniform_targets.collect()) == {"a": 1 / 3, None: 1 / 3, "b": 1 / 3}


def test_meets_per_source_targets_at_high_cardinality(spark):
    rows = [(0, "hot", 50_000), *((n, f"s{n}", 80 + n % 41) for n in range(1, 1001))]
    docs = create_local_df(spark, rows, "doc_id int, source string, tokens int")
    actual = collect_sorted(
        sample_mixture(docs, compute_tempered_targets(docs, ["source"])),
        "doc_id",
        "tokens",
        "probability",
    )
    _, tokens, probabilities = np.array(actual).T
    shares = np.sqrt(tokens) / np.sqrt(tokens).sum()
    assert tokens * probabilities == pytest.approx(0.5 * tokens.sum() * shares)


def test_raking_respects_tiny_target_share():
    shares = [np.array([1e-8, 1 - 1e-8])]
    assert rake(np.arange(2)[None], 1e9 * shares[0], shares, 0.5)[0] == pytest.approx(
        [0.5, 0.5]
    )


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    docs = spark.range(3003).selectExpr(
        "id AS doc_id",
        "CASE WHEN id >= 3000 THEN -1 WHEN id % 3 > 0 THEN id % 151 END AS source",
        "if(id = 0, 'fr', if(id % 2 = 0, 'en', 'de')) AS lang",
        "if(id >= 3000, 1, 10 + id % 11) AS tokens",
    )
    targets = {"lang": {"en": 0.55, "de": 0.45}} | compute_tempered_targets(
        docs, ["source"]
    )
    in_memory = dict(
        collect_sorted(sample_mixture(docs, targets, 0.2), "doc_id", "probability")
    )
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    distributed = dict(
        collect_sorted(sample_mixture(docs, targets, 0.2), "doc_id", "probability")
    )
    assert distributed == pytest.approx(in_memory, rel=1e-9)
    assert (distributed[0], distributed[3000]) == (0, 1)


def test_handles_edge_case_rows(spark):
    rows = [(None, "a", 10), (1, "a", None), (2, "b", -5), *[(3, None, 5)] * 6]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id int, source string, tokens int")
    )
    mixture = sample_mixture(docs, {"source": {"a": 0.25, None: 0.75}})
    assert mixture.columns == docs.columns
    expected = [(None, 0.5), (1, 0.5), (2, 0), *[(3, 0.5)] * 6]
    assert collect_sorted(mixture, "doc_id", "probability") == expected
    assert mixture.where("doc_id = 3").distinct().count() == 1
    for zero_token_df in (docs.limit(0), docs.withColumn("tokens", F.lit(0))):
        assert (
            sample_mixture(
                zero_token_df, compute_tempered_targets(zero_token_df, ["source"])
            ).count()
            == zero_token_df.count()
        )


def test_similar_texts_share_a_topic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    common_words = random_words(rng, 30)
    topic_words = [random_words(rng, 40) for _ in range(4)]
    texts = [
        " ".join(rng.choices(common_words + topic_words[n % 4], k=300))
        for n in range(200)
    ]
    edge_cases = [
        (None, None, None, None),
        (200, "", "en", "a"),
        (201, " word" * 200_000, "en", "a"),
    ]
    rows = [(n, text, "en", "a") for n, text in enumerate(texts)] + edge_cases * 2
    docs = with_clashing_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))

    actual = collect_sorted(describe(docs.repartition(3)), "doc_id", "tokens", "topic")
    assert actual == collect_sorted(
        describe(docs.coalesce(1)), "doc_id", "tokens", "topic"
    )
    assert actual[:2] + actual[-4:-2] == [(None, 0, 0)] * 2 + [(200, 0, 0)] * 2
    assert actual[-1][1] == 200_000
    pair_counts = Counter((doc_id % 4, topic) for doc_id, _, topic in actual[2:-4])
    assert sum(count for _, count in pair_counts.most_common(4)) >= 170
    assert len({topic for _, topic in pair_counts}) >= 3
