import random

import pytest
from pyspark.sql import functions as F

from gleanhouse.llm import fingerprints as fp
from tests.llm.corpus import make_df, random_words, make_shingles


def compare_fingerprints(spark, pairs):
    df = make_df(spark, pairs, "a string, b string")
    left, right = F.col("left"), F.col("right")
    sketches = df.withColumns(
        {"left": fp.compute_sketch("a"), "right": fp.compute_sketch("b")}
    )
    return sketches.select(
        fp.resemblance(left, right).alias("resemblance"),
        fp.containment(left, right).alias("containment"),
        fp.estimate_distinct_shingles(left).alias("distinct"),
        (fp.sketch_to_hex(left) == fp.sketch_to_hex(right)).alias("equal"),
    ).collect()


def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(spark):
    words = random_words(random.Random(1), 60_000)
    slice_bounds = [
        (60, 20, 90),
        (100, 0, 100),
        (3_000, 1_000, 4_000),
        (40_000, 10_000, 60_000),
    ]
    pairs = [
        (" ".join(words[:end]), " ".join(words[low:high]))
        for end, low, high in slice_bounds
    ]
    for texts, actual in zip(pairs, compare_fingerprints(spark, pairs)):
        a, b = (make_shingles(text, 5) for text in texts)
        tolerance = 0 if len(a | b) < fp.SKETCH_SIZE else 0.14
        assert actual.resemblance == pytest.approx(
            len(a & b) / len(a | b), abs=tolerance
        )
        assert actual.containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert actual.distinct == pytest.approx(len(a), rel=2 * tolerance)


def test_blank_and_short_texts(spark):
    pairs = [
        (None, " \n"),
        ("", "word"),
        ("Two\twords", "two words "),
        ("ab c", "a bc"),
    ]
    assert [tuple(row) for row in compare_fingerprints(spark, pairs)] == [
        (1.0, 1.0, 0.0, True),
        (0.0, 1.0, 0.0, False),
        (1.0, 1.0, 1.0, True),
        (0.0, 0.0, 1.0, False),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_words(random.Random(2), 2_000)
    chunks = [
        (1, " ".join(words[start : start + 504])) for start in range(0, 2_000, 500)
    ]
    docs = make_df(spark, [*chunks, chunks[0], (2, " ".join(words)), (None, None)])
    sketches = docs.select(
        "doc_id", fp.compute_sketch("text").alias("sketch"), F.lit(0).alias("hash")
    )
    merged = dict(fp.merge_sketches_by_key(sketches, ["doc_id"]).collect())
    assert merged[1] == merged[2] and len(merged[1]) == fp.SKETCH_SIZE
    assert merged[None] == []

    halves = make_df(
        spark, [(" ".join(words[:904]), " ".join(words[900:]))], "a string, b string"
    )
    assert (
        halves.select(
            fp.merge_sketches(fp.compute_sketch("a"), fp.compute_sketch("b"))
        ).first()[0]
        == merged[2]
    )
    assert fp.merge_sketches_by_key(sketches.limit(0), ["doc_id"]).count() == 0
