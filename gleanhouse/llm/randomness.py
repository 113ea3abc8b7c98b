"""Statistical tests of whether a token was drawn uniformly from an encoding's alphabet."""

import string
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise
from math import erfc, exp, lgamma, log, sqrt

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# Character classes per encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": (_DIGITS,),
    "hex": (_DIGITS, "abcdef"),
    "upper hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS, "+/", _UPPER, _LOWER),
    "base64url": (_DIGITS, "-_", _UPPER, _LOWER),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Alphabetic tokens are far more often words than keys, so they are tested against base62.
    """
    if token.isalpha():
        return "base62"
    chars = set(token)
    return next(
        (name for name, classes in ENCODINGS.items() if chars <= set("".join(classes))),
        None,
    )


def p_values(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is random."""
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    values = [alphabet.index(character) for character in token]
    # Pool classes and symbols for short tokens so that each bin's expected count is at least two.
    min_class_size = 2 * len(alphabet) / len(token)
    class_ids = [
        i if len(chars) >= min_class_size else 0
        for i, chars in enumerate(classes)
        for _ in chars
    ]
    n_bins = max(min(len(alphabet), len(token) // 2), 2)
    bin_ids = [value * n_bins // len(alphabet) for value in range(len(alphabet))]
    return {
        "classes": _uniformity_p_value(values, class_ids),
        "symbols": _uniformity_p_value(values, bin_ids),
        "runs": _runs_p_value(2 * value < len(alphabet) for value in values),
        "turns": _runs_up_and_down_p_value(values, len(alphabet)),
        "serial": _serial_correlation_p_value(values),
    }


def combined_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests using Simes' method."""
    sorted_p_values = sorted(p_values(token, encoding).values())
    return min(
        p * len(sorted_p_values) / rank for rank, p in enumerate(sorted_p_values, 1)
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function in closed form for integer degrees of freedom."""
    if statistic <= 0 or dof < 1:
        return 1.0
    half = statistic / 2
    powers = (step + dof % 2 / 2 for step in range(dof // 2))
    series = sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers)
    return min(series + dof % 2 * erfc(sqrt(half)), 1.0)


def _uniformity_p_value(values: Sequence[int], bin_ids: Sequence[int]) -> float:
    observed = Counter(bin_ids[value] for value in values)
    widths = Counter(bin_ids)
    rate = len(values) / len(bin_ids)
    statistic = sum(
        (observed[bin_id] - n * rate) ** 2 / (n * rate) for bin_id, n in widths.items()
    )
    return chi_squared_tail(statistic, len(widths) - 1)


def _runs_p_value(in_lower_half: Iterable[bool]) -> float:
    """Test whether adjacent characters switch alphabet halves at the expected rate of 1/2."""
    changes = [prev != curr for prev, curr in pairwise(in_lower_half)]
    deviation = max(abs(2 * sum(changes) - len(changes)) - 1, 0)
    return chi_squared_tail(deviation**2 / len(changes), 1)


def _runs_up_and_down_p_value(values: Sequence[int], alphabet_size: int) -> float:
    """Test whether turning points occur at the expected rate of about 2/3."""
    increases = [prev < curr for (prev, _), (curr, _) in pairwise(groupby(values))]
    turns = [prev != curr for prev, curr in pairwise(increases)]
    expected = len(turns) * (2 * alphabet_size - 1) / (3 * alphabet_size - 3)
    deviation = max(abs(sum(turns) - expected) - 0.5, 0)
    return chi_squared_tail(deviation**2 * 90 / (16 * len(turns) + 3), 1)


def _serial_correlation_p_value(values: Sequence[int]) -> float:
    mean = sum(values) / len(values)
    centred = [value - mean for value in values]
    sum_sq = sum(value * value for value in centred)
    correlation = (
        sum(prev * curr for prev, curr in pairwise(centred)) / sum_sq if sum_sq else 1
    )
    return chi_squared_tail(len(values) * (correlation + 1 / len(values)) ** 2, 1)
