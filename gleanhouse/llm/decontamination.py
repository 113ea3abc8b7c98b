"""Detect exact and near-duplicate benchmark items in training documents.

Texts are compared as word sequences, ignoring case and punctuation. The benchmark index is
broadcast, so the corpus is never shuffled and no document or passage can become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from gleanhouse.llm.edit_search import EditIndex
from gleanhouse.llm.frames import null_to_empty, stage
from gleanhouse.llm.words import SPLIT_AT_PUNCTUATION, hash_words, slice_by_bytes

_SLICE_BYTES = 2**21
_LEAKS_TYPE = ArrayType(
    StructType().add("item_id", LongType()).add("edits", IntegerType())
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for finding leaks: passages within ``edit_rate`` word edits per word of an item.

    ``recall`` is the probability of finding a leak at the maximum edit distance. Items longer than
    ``passage_words`` are split into overlapping passages, and a match on any of them is a leak. If
    the passages exceed ``index_bytes`` in total, the search runs in multiple passes to bound the
    broadcast size.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    passage_words: int = 100
    index_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_rate <= 0.3 or not 0 < self.recall < 1:
            raise ValueError(
                "The edit rate must be in [0, 0.3] and the recall in (0, 1)."
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add or replace ``leaks``: the ``item_id`` and minimum ``edits`` of each item in ``text``.

    All rows are preserved, including duplicates. Texts and items that are null or contain no words
    never match.
    """
    row_with_leaks = F.col("row").withField("leaks", F.col("leaks")).alias("row")
    return (
        _with_leaks(docs_df, benchmark_df, config)
        .select(row_with_leaks)
        .select("row.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows that contain a leak and return the rest unchanged."""
    return (
        _with_leaks(docs_df, benchmark_df, config)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), _to_valid_utf8("text").alias("text")
    ).distinct()
    is_long = F.regexp_count("text", F.lit(r"[\pL\pN\pM]+")) > config.passage_words
    passages_per_word = ceil(
        config.passage_words / _passage_stride(config.passage_words, config)
    )
    overlap_factor = F.when(is_long, passages_per_word).otherwise(1)
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length("text").cast("long") * overlap_factor)
        ).first()[0]
        or 0
    )
    num_passes = ceil(total_bytes / config.index_bytes)
    result_df = docs_df.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_TYPE).alias("leaks")
    )
    for pass_idx in range(num_passes):
        shard_df = items_df.where(
            F.pmod(F.xxhash64("text"), F.lit(num_passes)) == pass_idx
        )
        leaks = F.concat(
            "leaks", _build_leaks_column(_to_valid_utf8("row.text"), shard_df, config)
        )
        result_df = (stage(result_df) if pass_idx else result_df).withColumn(
            "leaks", F.sort_array(leaks)
        )
    return result_df


def _build_leaks_column(
    text_col: Column, items_df: DataFrame, config: LeakSearchConfig
) -> Column:
    table = items_df.toArrow()
    words, word_counts = _tokenize_and_hash(table["text"].combine_chunks())
    passages, item_ids = [], []
    for item_id, item in zip(
        table["item_id"].to_pylist(), np.split(words, np.cumsum(word_counts))
    ):
        for passage in _split_into_passages(item, config):
            passages.append(passage)
            item_ids.append(item_id)
    index = EditIndex(passages, config.edit_rate, config.recall)
    # Broadcasts pickle classes by reference, so use cloudpickle first to include their definitions.
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((index, item_ids))
    )
    arrow_type = to_arrow_type(_LEAKS_TYPE)

    @F.arrow_udf(_LEAKS_TYPE)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, item_ids = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            matches = [{} for _ in range(len(texts))]
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                for row_idx, passage_idx, edits in index.search(
                    *_tokenize_and_hash(texts[row_slice])
                ):
                    min_edits, item_id = (
                        matches[row_slice.start + row_idx],
                        item_ids[passage_idx],
                    )
                    min_edits[item_id] = min(edits, min_edits.get(item_id, edits))
            yield pa.array(
                [list(min_edits.items()) for min_edits in matches], arrow_type
            )

    # Spark would inline a deterministic UDF into each downstream filter and repeat the search.
    return find_leaks_udf.asNondeterministic()(text_col)


def _split_into_passages(
    item: np.ndarray, config: LeakSearchConfig
) -> Iterator[np.ndarray]:
    """Split an item into even chunks and yield sliding windows from each chunk up to the next."""
    if not len(item):
        return
    chunk_start = 0
    for size in map(len, np.array_split(item, ceil(len(item) / config.passage_words))):
        offsets = range(chunk_start, chunk_start + size, _passage_stride(size, config))
        for start in sorted({min(offset, len(item) - size) for offset in offsets}):
            yield item[start : start + size]
        chunk_start += size


def _passage_stride(size: int, config: LeakSearchConfig) -> int:
    """Return a stride small enough that every minimum-length leak fits within some passage."""
    return max(int(size * config.edit_rate), 1)


def _to_valid_utf8(col_name: str) -> Column:
    return F.make_valid_utf8(null_to_empty(col_name))


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return hash_words(normalized.cast(pa.large_binary()), SPLIT_AT_PUNCTUATION)
