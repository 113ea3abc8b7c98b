"""Detect and redact credentials in text.

Three regexes match the well-known formats. Every other long token goes through a set of randomness
tests: words, paths and identifiers are rejected, and tokens indistinguishable from random are
reported. Cutoffs come from the Benjamini-Hochberg procedure over the corpus's distinct tokens,
stratified by encoding and length class because the tests have far more power on long tokens. The
false discovery rate bounds the expected fraction of rejected tokens that are actually random.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from math import ceil, log10

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gleanhouse.llm.frames import null_to_empty, stage
from gleanhouse.llm.randomness import combined_p_value, infer_encoding

MIN_TOKEN_LENGTH = 20
SECRET_KINDS = ("assign", "access", "hex", "random")
# (regex, minimum secret length) per kind. Each regex's only capture group is the secret.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_TOKEN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
_PLAIN_TOKEN = re.compile(rf"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}")
# P-values are rounded up to this many steps per power of ten, which keeps their histogram small.
_STEPS_PER_DECADE = 20
_TEST_RESULT_TYPE = "struct<token: long, stratum: string, level: int>"
_FINDINGS_TYPE = f"array<struct<kind: string, start: int, end: int, test: {_TEST_RESULT_TYPE}, outer: {_TEST_RESULT_TYPE}>>"


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (structs of ``kind``, ``start`` and ``end``) per input row.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then in
    ``SECRET_KINDS`` order; spans of different kinds may overlap. Null and empty texts have no
    spans. Null ids and duplicate rows are preserved, and other columns are ignored.

    An ``assign`` span covers the assigned value, which is what ``redact`` should mask. With
    ``whole_matches`` it starts at the key name instead, covering all of ``token = "value``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    @F.arrow_udf(_FINDINGS_TYPE)
    def findings_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_find_candidates(texts, whole_matches), arrow_type)

    text = F.make_valid_utf8(null_to_empty("text"))
    findings_df = stage(docs.select("doc_id", findings_udf(text).alias("findings")))
    cutoffs = _compute_fdr_cutoffs(findings_df, false_discovery_rate)
    cutoff_map = F.create_map(
        *(F.lit(value) for item in cutoffs.items() for value in item)
    )

    def is_nonrandom(result: Column) -> Column:
        cutoff = F.try_element_at(
            cutoff_map.cast("map<string, int>"), result["stratum"]
        )
        return F.coalesce(result["level"] <= cutoff, F.lit(False))

    def should_report(finding: Column) -> Column:
        """Exclude non-random tokens and substrings of tokens that are already reported."""
        outer = finding["outer"]
        return ~is_nonrandom(finding["test"]) & (outer.isNull() | is_nonrandom(outer))

    spans = F.transform(
        F.filter("findings", should_report), lambda x: x.dropFields("test", "outer")
    )
    return findings_df.select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace spans with ``mask``, merging overlapping or adjacent ones. Null text stays null."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc.end + 1, span.start - acc.end)
        needs_new_mask = (span.start > acc.end) | (acc.end == 0)
        redacted = F.when(
            needs_new_mask, F.concat(acc.done, gap, F.lit(mask))
        ).otherwise(acc.done)
        return F.struct(
            redacted.alias("done"), F.greatest(acc.end, span.end).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.done, F.substr(text, acc.end + 1))

    initial_state = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))
    return F.aggregate(spans, initial_state, mask_span, append_remainder)


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so Python scans only matching texts."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


def _find_candidates(texts: pa.Array, whole_matches: bool) -> list[list[dict]]:
    """Return each text's regex matches, plus other long tokens with their randomness results."""
    findings: list[list[dict]] = [[] for _ in range(len(texts))]
    matched_offsets: dict[int, set[int]] = defaultdict(set)
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, match in _matches(texts, pattern):
            if len(match[1]) >= min_length:
                start, end = match.span(0 if whole_matches else 1)
                findings[row].append({"kind": kind, "start": start, "end": end})
                matched_offsets[row].update(range(*match.span(1)))

    for row, match in _matches(texts, f"({_TOKEN})={{0,2}}"):
        token_result = _run_randomness_test(match[1])
        candidates = [(match.span(), token_result, None)] if token_result else []
        # Test substrings too: a prefix or path before a key often makes the full token non-random.
        subtokens = _PLAIN_TOKEN.finditer(match.string, *match.span(1))
        candidates += [
            (x.span(), _run_randomness_test(x[0]), token_result)
            for x in subtokens
            if x.span() != match.span(1)
        ]
        findings[row] += (
            {
                "kind": "random",
                "start": start,
                "end": end,
                "test": result,
                "outer": outer,
            }
            for (start, end), result, outer in candidates
            if not matched_offsets[row].issuperset(range(start, end))
        )
    return [
        sorted(row_findings, key=lambda finding: finding["start"])
        for row_findings in findings
    ]


def _run_randomness_test(token: str) -> dict | None:
    if not (encoding := infer_encoding(token)):
        return None
    length_class = (len(token) ** 2).bit_length()
    level = ceil(
        _STEPS_PER_DECADE * log10(max(combined_p_value(token, encoding), 1e-30))
    )
    token_hash = xxhash.xxh3_64_intdigest(token.encode()) >> 1
    return {
        "token": token_hash,
        "stratum": f"{encoding} {length_class}",
        "level": level,
    }


def _compute_fdr_cutoffs(
    findings_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the highest p-value level that Benjamini-Hochberg rejects in each stratum."""
    results = findings_df.select(F.inline("findings.test")).dropna().distinct()
    histograms = defaultdict(dict)
    for stratum, level, count in sorted(
        results.groupBy("stratum", "level").count().collect()
    ):
        histograms[stratum][level] = count
    cutoffs = {}
    for stratum, histogram in histograms.items():
        n_tokens = sum(histogram.values())
        for level, rank in zip(histogram, accumulate(histogram.values())):
            if (
                10 ** (level / _STEPS_PER_DECADE)
                <= false_discovery_rate * rank / n_tokens
            ):
                cutoffs[stratum] = level
    return cutoffs
