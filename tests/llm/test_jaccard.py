import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanhouse.llm import jaccard
from gleanhouse.llm.components import connected_components
from gleanhouse.llm.jaccard import SimilarityConfig
from gleanhouse.llm.words import shingle_sets
from gleanhouse.operators import joins
from tests.llm.corpus import apply_random_edits, make_df, random_words, make_shingles


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicates around the thresholds, transitive chains, and shared passages."""
    rng = random.Random(4)
    shared_passage = random_words(rng, 70)
    chain_words = random_words(rng, 400)
    corpus = [chain_words[start : start + 100] for start in range(0, 150, 5)]
    corpus += [
        shared_passage + random_words(rng, rng.randint(1, 30)) for _ in range(50)
    ]
    for length, copies in [(150, 70), (60, 15), (25, 8), (8_000, 2)]:
        original = random_words(rng, length)
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(copies)
        ]
        corpus += [
            original[: length - trim] for trim in range(0, length // 4, length // 20)
        ]
    edge_cases = [None, "", " \t", "one", "ONE\n", "one two", "É", "é"]
    texts = [" ".join(words) for words in corpus] + edge_cases
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts, config):
    sets = [make_shingles(text, config.width) for text in texts]
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    scores = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps
    }
    threshold = Fraction(str(config.threshold))
    return sets, {pair: score for pair, score in scores.items() if score >= threshold}


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_near_duplicate_groups_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_MEMBERS", 8)
    config = SimilarityConfig(3, 0.9)
    sets, edges = brute_force_similar_pairs(texts, config)
    expected = list(
        zip(
            range(len(texts)),
            map(len, sets),
            reference_connected_components(len(texts), edges),
        )
    )
    actual = jaccard.near_duplicate_groups(make_df(spark, enumerate(texts)), config)
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("strays", [1, 1_000])
def test_finds_all_similar_pairs_of_distinct_sets(spark, texts, monkeypatch, strays):
    monkeypatch.setattr(jaccard, "_TILE_MEMBERS", 8)
    monkeypatch.setattr(jaccard, "_MAX_STRAYS", strays)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    sets, edges = brute_force_similar_pairs(texts, SimilarityConfig())
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    expected = [
        (a, b, float(score))
        for (a, b), score in edges.items()
        if a in set_ids and b in set_ids
    ]
    pairs, membership = jaccard.similar_pairs(make_df(spark, enumerate(texts)))
    assert sorted(map(tuple, pairs.collect())) == expected
    assert sorted(map(tuple, membership.collect())) == list(enumerate(set_ids))


def test_prunes_cluster_pairs_with_leaders_beyond_triple_distance_threshold(
    spark, monkeypatch
):
    leaders = [(start, list(range(start, start + 70))) for start in (0, 5, 30, 31, 69)]
    candidates = make_df(
        spark, [(0, leader_id) for leader_id, _ in leaders[1:]], "a long, b long"
    )
    monkeypatch.setattr(jaccard, "_candidate_families", lambda *_: candidates)
    sets = make_df(spark, leaders, "set_id long, shingles array<long>")
    leader_pairs = jaccard._compare_leaders(None, sets, SimilarityConfig(threshold=0.8))
    assert dict(leader_pairs[["b", "linked"]].collect()) == {5: True, 30: False}


def test_deduplication_handles_identical_rows_and_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "other"),
        (None, "A B"),
        (None, "own"),
        (2, None),
        (3, ""),
    ]
    docs = make_df(spark, rows).withColumns(
        {"row_key": F.lit(7), "size": F.lit("large")}
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == [
        (1, "a b"),
        (1, "other"),
        (2, None),
        (3, ""),
        (None, "own"),
    ]


def test_connected_components_of_shuffled_path_graph(spark):
    nodes = random.Random(5).sample(range(40), 40)
    edges = make_df(
        spark, [*zip(nodes, nodes[1:]), (50, 51), (60, 60)], "a long, b long"
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
    }


@given(st.lists(st.text("aAb \t\n\0é", max_size=40), max_size=6), st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = shingle_sets(
        pa.array([text.encode() for text in texts], pa.binary()), width
    )
    unhashed = [make_shingles(text, width) for text in texts]
    overlaps = [len(set(a) & set(b)) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in unhashed for b in unhashed]


def test_excerpts_do_not_cause_pairwise_comparison_of_near_duplicates(
    spark, monkeypatch
):
    rng = random.Random(21)
    rows, expected = [], {}
    for base_id in range(0, 4_000, 1_000):
        words = random_words(rng, 400)
        for offset, excerpt in enumerate([words[:280], words[120:]]):
            rows.append((base_id + offset, " ".join(excerpt)))
            expected[base_id + offset] = base_id + offset
        for offset in range(2, 122):
            rows.append((base_id + offset, " ".join(apply_random_edits(rng, words, 2))))
            expected[base_id + offset] = base_id + 2

    pair_counts = []
    find_candidates = jaccard._candidate_families

    def spy_on_candidates(*args):
        pairs = find_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard, "_candidate_families", spy_on_candidates)
    groups = jaccard.near_duplicate_groups(make_df(spark, rows))
    assert dict(groups[["doc_id", "component_id"]].collect()) == expected
    assert sum(pair_counts) < len(rows)
