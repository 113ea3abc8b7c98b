"""Tests for secret scanning. All credentials are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gleanhouse.llm.queries import secret_spans
from gleanhouse.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    p_values,
)
from gleanhouse.llm.secret_scan import redact, scan_secrets
from tests.llm.corpus import make_df, random_words


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_pattern_matches_use_code_point_offsets_and_are_redacted(spark):
    cases = {
        f'😀 Token = "{"ab" * 12}" é': [("assign", 11, 35), ("hex", 11, 35)],
        "secret=short API_KEY':'abcdef": [("assign", 23, 29)],
        "token=token=abcdef, ſecret=abcdef": [("assign", 6, 18)],
        f"AKIA{'A' * 16} AKIA{'A' * 15}": [("access", 0, 20)],
        "word " * 40_000 + "0" * 24: [("hex", 200_000, 200_024)],
        "": [],
        None: [],
    }
    docs = make_df(spark, enumerate(cases))
    scanned_df = scan_secrets(docs.withColumn("spans", F.lit("old"))).join(
        docs, "doc_id"
    )
    rows = scanned_df.withColumn(
        "redacted", redact(F.col("text"), F.col("spans"), "*")
    ).collect()
    assert {row.text: list(map(tuple, row.spans)) for row in rows} == cases
    redacted = [row.redacted for row in sorted(rows) if row.doc_id in (0, 3, 5, 6)]
    assert redacted == ['😀 Token = "*" é', f"* AKIA{'A' * 15}", "", None]


def test_secret_spans_lists_and_hashes_spans_including_key_name(spark, tmp_path):
    cases = {
        f'😀 Token = "{"ab" * 12}" é': (1, 0, 1, "assign:2:35,hex:11:35"),
        "secret=short API_KEY':'abcdef": (1, 0, 0, "assign:13:29"),
        "token=token=abcdef, ſecret=abcdef": (1, 0, 0, "assign:0:18"),
        "token: token : abcdef": (0, 0, 0, ""),
        f"passwd:AKIA{'A' * 16}": (1, 1, 0, "assign:0:27,access:7:27"),
        None: (0, 0, 0, ""),
    }
    make_df(spark, enumerate(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(secret_spans(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_detects_random_tokens_and_ignores_non_random_tokens(spark):
    rng = random.Random(13)
    encodings = ["upper hex", "base32", "base36", "base62", "base64", "base64url"]
    keys = [random_token(rng, name, n) for name in encodings for n in (20, 32, 64) * 20]
    words = [
        "".join(random_words(rng, 12)).encode("ascii", "ignore").decode()
        for _ in range(300)
    ]
    non_random = [
        *words,
        "getUserAccountSettingsByIdentifier",
        "0123456789" * 2,
        "-" * 40,
        "Ab1" * 12,
    ]
    rows = [(1, f"see {key} here") for key in keys] + [(0, text) for text in non_random]
    prefixed = "internal_service_account_key_for_the_tests_" + random_token(
        rng, "base62", 30
    )
    actual = scan_secrets(
        make_df(spark, [*rows, (None, prefixed), (None, prefixed)])
    ).collect()
    true_positives = sum(
        row.spans[0].start == 4 for row in actual if row.doc_id and row.spans
    )
    assert true_positives > 0.96 * len(keys)
    assert not any(row.spans for row in actual if row.doc_id == 0)
    assert [row.spans for row in actual if row.doc_id is None] == [
        [("random", 43, 73)]
    ] * 2


@pytest.mark.parametrize(
    ("token", "encoding", "failed"),
    [
        ("abcdefabcdefabcdefabcde1", "hex", "classes"),
        ("7a7c7e777b7077a7717f7777", "hex", "symbols"),
        ("0f1e2d3c4b5a69780f1e2d3c", "hex", "runs"),
        ("00112233445566778899aabbccddeeff", "hex", "serial"),
        ("THEQUICKBROWNFOXJUMPSOVER", "base62", "classes"),
    ],
)
def test_patterned_token_fails_expected_randomness_test(token, encoding, failed):
    assert infer_encoding(token) == encoding
    assert p_values(token, encoding)[failed] < 0.001


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.841, 1), (5.991, 2), (82.529, 63)]
)
def test_chi_squared_tail_matches_reference_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)
