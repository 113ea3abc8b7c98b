import random

import pytest
from pyspark.sql import functions as F

from gleanhouse.llm.quality import fit_classifier
from tests.llm.corpus import make_df, random_words

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(rng, is_good, length=None):
    """Generate random text, corrupted with noise or repetition unless ``is_good`` is true."""
    words = random_words(rng, length or rng.randint(40, 400))
    if is_good:
        return " ".join(words)
    return rng.choice(
        ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * 200]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(10)
    docs = [(n, generate_text(rng, n % 4)) for n in range(600)]
    labels = [(n, int(bool(n % 4))) for n in range(600)]
    docs += [docs[1], (3, None)]
    labels += [(None, 1), (1, None), (2, 1), (9_999, 0)]
    return fit_classifier(
        make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA), max_documents=500
    )


def test_scores_are_accurate_and_calibrated_on_unseen_texts(spark, classifier):
    rng = random.Random(11)
    docs = make_df(spark, [(n % 2, generate_text(rng, n % 2)) for n in range(300)])
    scored = docs.select("doc_id", classifier.score()).collect()
    assert sum((score >= 0.5) == label for label, score in scored) >= 0.98 * len(scored)
    assert sum((score - label) ** 2 for label, score in scored) / len(scored) < 0.02


def test_filter_scores_full_text_and_keeps_null_or_empty_texts(spark, classifier):
    rng = random.Random(12)
    noisy_tail_text = generate_text(rng, True, 500) + "### ".join(
        random_words(rng, 30_000)
    )
    rows = [
        (1, generate_text(rng, True, 30_000)),
        (2, noisy_tail_text),
        (3, None),
        (None, ""),
    ]
    filtered_df = classifier.keep_good(
        make_df(spark, [*rows, rows[2]]).withColumn("score", F.lit("old"))
    )
    assert filtered_df[["doc_id", "score"]].collect() == [
        (n, "old") for n in (1, 3, None, 3)
    ]


def test_single_class_training_always_predicts_that_class(spark):
    docs = make_df(spark, [(n, f"text {n}") for n in range(20)])
    classifier = fit_classifier(
        docs, make_df(spark, [(n, 1) for n in range(20)], LABELS_SCHEMA)
    )
    assert all(
        0.5 < score < 1 for (score,) in docs.select(classifier.score()).collect()
    )


def test_training_sample_is_deduplicated_by_doc_id(spark):
    docs = make_df(spark, [(7, f"text {n}") for n in range(500)])
    classifier = fit_classifier(
        docs, make_df(spark, [(7, 1)], LABELS_SCHEMA), max_documents=10
    )
    assert docs.select(classifier.score()).first()[0] <= 2 / 3 + 1e-9
