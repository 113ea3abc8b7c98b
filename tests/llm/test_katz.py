import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from gleanhouse.llm import katz, packets, vocabulary
from tests.llm.corpus import make_df, random_words, tokenize

END = " "


class ReferenceKatz:
    """In-memory reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.discounts = []
        for length in range(order):
            ngram_counts = (
                counts
                for context, counts in self.followers.items()
                if len(context) == length
            )
            count_of_counts = Counter(
                count for counts in ngram_counts for count in counts.values()
            )
            self.discounts.append(
                katz.good_turing_discounts(
                    [count_of_counts[count] for count in range(1, 7)]
                )
            )
        self.probability, self.backoff = cache(self.probability), cache(self.backoff)

    def events(self, text):
        tokens = [END] * (self.order - 1) + tokenize(text) + [END]
        ngrams = zip(*(tokens[start:] for start in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def backoff(self, context):
        counts = self.followers[context]
        leftover_mass = 1 - sum(self.probability(context, token) for token in counts)
        return (
            leftover_mass / (1 - sum(self.probability(context[1:], t) for t in counts))
            if context
            else leftover_mass
        )

    def probability(self, context, token):
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if token in counts:
            return (
                counts[token] - discounts[: counts[token] + 1][-1] / 2**16
            ) / counts.total()
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(log10(self.probability(*event)) for event in self.events(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, rng.randint(1, 120))) for _ in range(60)]
    return [
        *texts,
        texts[0],
        texts[1],
        None,
        "",
        " \n",
        "BA de\tBa De ÑE",
        "la " * 5_000,
    ]


def test_scores_match_reference_implementation(spark, texts, monkeypatch):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 4_000)
    docs = make_df(spark, enumerate(texts)).withColumn("tokens", F.lit("unrelated"))
    actual = katz.train_and_score(docs, F.col("doc_id") % 5 != 1).collect()
    reference = ReferenceKatz(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 != 1], order=2
    )
    counts = reference.followers[()]
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        tokens = [*tokenize(texts[row.doc_id]), END]
        unigram_probs = [
            (counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for t in tokens
        ]
        assert row.training == (row.doc_id % 5 != 1)
        assert row[2:5] == (
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(sum(map(log10, unigram_probs)), rel=1e-9)
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-9)


def test_saved_higher_order_model_scores_larger_corpus(
    spark, texts, tmp_path, monkeypatch
):
    katz.train(make_df(spark, enumerate(texts[30:])), str(tmp_path), order=4)
    monkeypatch.setattr(vocabulary, "SHARD_TOKENS", 500)
    docs = make_df(spark, [*enumerate(texts), (None, texts[40]), (2, texts[2])])
    actual = katz.score(docs, katz.load_model(spark, str(tmp_path))).collect()
    reference = ReferenceKatz(texts[30:], order=4)
    assert len(actual) == len(texts) + 2
    for row in actual:
        text = texts[40 if row.doc_id is None else row.doc_id]
        assert row.score == pytest.approx(reference.score(text), rel=1e-9)
    for context, _ in [
        *reference.events(texts[40])[:5],
        (("la",) * 3, None),
        (("new",) * 3, None),
    ]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.followers[()], "unseen"]
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_scores_match_reference_with_three_hop_shard_routing(spark, texts, monkeypatch):
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(vocabulary, "SHARD_TOKENS", 500)
    monkeypatch.setattr(packets, "MAX_PACKETS", 3)
    actual = katz.train_and_score(
        make_df(spark, enumerate(texts)), F.col("doc_id") >= 20, order=3
    )
    reference = ReferenceKatz(texts[20:], order=3)
    assert reference.followers[()].total() > 3**2 * 500
    expected = dict(enumerate(map(reference.score, texts)))
    assert dict(actual[["doc_id", "score"]].collect()) == pytest.approx(
        expected, rel=1e-9
    )


@given(st.integers(1, 10**9))
def test_fan_out_per_hop_does_not_exceed_max_packets(num_shards):
    spans = [num_shards, *(hop.span for hop in packets._plan_hops(num_shards))]
    assert spans[-1] == 1
    assert all(
        span <= next_span * packets.MAX_PACKETS for span, next_span in pairwise(spans)
    )


def test_without_training_rows_every_token_is_unknown(spark):
    (row,) = katz.train_and_score(
        make_df(spark, [(1, "a b")]), F.lit(None).cast("boolean")
    ).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0)


def test_pickled_model_does_not_require_sources_package_on_executors():
    assert b"gleanhouse.sources" not in cloudpickle.dumps(katz.KatzModel)


def test_good_turing_discounted_mass_equals_singleton_mass():
    count_of_counts = [1000, 300, 150, 90, 60, 42]
    discounts = katz.good_turing_discounts(count_of_counts)
    assert discounts[1] / 2**16 == pytest.approx((1 - 0.6) / (1 - 0.252), abs=1e-4)
    assert np.dot(discounts[1:6], count_of_counts[:5]) / 2**16 == pytest.approx(
        count_of_counts[0], rel=1e-4
    )
    assert katz.good_turing_discounts([0, 5, 0, 0, 0, 0])[1:6] == [2**15] * 5


@given(
    st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))),
    st.booleans(),
)
def test_pack_unpack_round_trip(rows, ascending):
    columns = np.array(sorted(rows) if ascending else rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(packets.unpack(packets.pack(columns)), columns)


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**34])] * 3)))
def test_distinct_deduplicates_and_sorts_wide_composite_keys(rows):
    keys, inverse = packets.distinct(np.array(rows, np.int64).reshape(-1, 3).T)
    assert list(map(tuple, keys.T)) == sorted(set(rows))
    assert list(map(tuple, keys[:, inverse].T)) == rows
