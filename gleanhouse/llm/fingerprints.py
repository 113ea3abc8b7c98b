"""Bottom-k MinHash sketches: the k smallest hashes of a text's word shingles.

A sketch is an ascending ``array<long>``. It contains every shingle hash up to its maximum value, so
two sketches form a uniform sample of both texts up to the lower of their maximums. Texts with fewer
than k shingles are fully represented and their estimates are exact. Everything here is implemented
with column expressions, and all functions must be called with the same k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.frames import WORD_PATTERN, null_to_empty
from gleanhouse.operators.ordering import top_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text, ignoring differences in case and whitespace.

    A text with fewer than ``width`` words yields one shingle. Null or blank text yields an empty
    sketch.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [F.get(words, start + offset) for offset in range(width)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    # Wrap the words in a single-element array so the text is tokenized once, not once per shingle.
    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0)
    return _bottom_k(F.transform(F.array(words), hash_shingles)[0], k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles.

    Merging text chunks that overlap by the shingle width minus one word gives the full text's sketch.
    """
    return _bottom_k(F.concat(left, right), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one per key, e.g. pages into a book or documents into a source.

    Null keys form their own group and null sketches are treated as empty. Hashes are partitioned by
    value and each task emits at most k per key, so arbitrarily skewed keys are safe.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer(column).alias("hash")
    )
    smallest_hashes = top_per_group(
        hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], k
    )
    merged = smallest_hashes.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", F.col("hashes").alias(column))


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts score 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return F.coalesce(
        F.try_divide(intersection_size, union_size), F.when(left == right, 1.0)
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if the ``reference`` text is so much longer that the
    sample contains no shingle from ``query``.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with relative error 1 / sqrt(k)."""
    estimate = F.try_divide(F.lit((k - 1) * float(_MAX_HASH)), F.get(sketch, k - 1))
    return F.coalesce(estimate, F.size(sketch))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, k)


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in ``sketch`` that fall within the range fully covered by ``other``."""
    upper_bound = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return F.size(F.filter(sketch, lambda value: value <= upper_bound))
