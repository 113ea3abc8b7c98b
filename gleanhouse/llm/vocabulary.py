"""Encode a corpus as blocks of token ids, assigned in descending order of training frequency.

Text is split on ASCII whitespace with A-Z lowercased, and an end-of-document token is appended.
Words are identified by a 64-bit hash. Small ids compress well, and a token's count can be derived
from its id and the short list of distinct counts. The vocabulary itself stays a distributed table.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.frames import null_to_empty, get_shuffle_partitions, stage
from gleanhouse.llm.packets import (
    TABLE_SCHEMA,
    look_up,
    pack,
    assign_shards,
    sum_by_key,
    pack_shard_row,
    unpack,
)
from gleanhouse.llm.words import hash_words, start_offsets, slice_by_bytes
from gleanhouse.operators.ordering import number_rows

UNKNOWN = 0
# Limits on what a task holds in memory at once: a block of text or a shard of records.
BLOCK_BYTES = 6 * 2**20
SHARD_TOKENS = 2**20

_END_HASH = 0
_DOCUMENTS = "doc_ids array<long>, training array<boolean>, lengths array<long>"


class TokenCounts(NamedTuple):
    """Distinct training counts in descending order, and the number of tokens with each count.

    n distinct counts sum to more than n^2 / 2, so 10^13 tokens need under five million entries.
    """

    counts: np.ndarray
    tokens: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts @ self.tokens)

    @property
    def distinct(self) -> int:
        return int(self.tokens.sum())

    def of(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the training count of each token id, or 0 for the unknown token."""
        count_index = np.searchsorted(start_offsets(self.tokens), token_ids)
        return np.concatenate([[0], self.counts])[count_index]


class TokenBlocks(NamedTuple):
    """Staged blocks of documents, with their total and training token counts."""

    rows: DataFrame
    tokens: int
    training_tokens: int

    def load(self, shards: int) -> float:
        """Estimate the memory-bounded tasks needed per shard to serve these blocks' lookups."""
        return self.tokens / (shards * SHARD_TOKENS)

    def shards_needed(self) -> int:
        min_shards = get_shuffle_partitions(self.rows.sparkSession)
        return max(min_shards, ceil(self.training_tokens / SHARD_TOKENS))


def build_hashed_blocks(docs: DataFrame, training: Column) -> TokenBlocks:
    """Tokenize once into dictionary-encoded blocks: ``tokens`` index the distinct ``hashes``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BLOCK_BYTES):
                chunk = batch[row_slice]
                word_hashes, word_counts = hash_words(chunk["text"])
                tokens = np.insert(
                    word_hashes.view(np.int64), np.cumsum(word_counts), _END_HASH
                )
                hashes, indices = np.unique(tokens, return_inverse=True)
                lengths = word_counts + 1
                is_training = chunk["training"].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(chunk)], chunk["doc_id"]
                        ),
                        "training": [is_training],
                        "lengths": [lengths],
                        "hashes": [pack([hashes])],
                        "tokens": [pack([indices])],
                        "n_tokens": [lengths.sum()],
                        "n_training": [lengths[is_training].sum()],
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(training, F.lit(False)).alias("training"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    schema = (
        f"{_DOCUMENTS}, hashes binary, tokens binary, n_tokens long, n_training long"
    )
    blocks = texts.mapInArrow(tokenize, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = stage(blocks)
    n_tokens, n_training = blocks.agg(F.sum("n_tokens"), F.sum("n_training")).first()
    return TokenBlocks(blocks, n_tokens or 0, n_training or 0)


def build_vocabulary(blocks: TokenBlocks, shards: int) -> tuple[DataFrame, TokenCounts]:
    """Return a packed lookup table from training token hash to token id, and the token counts."""

    def count_tokens(block: dict) -> dict:
        hashes, (tokens,) = unpack(block["hashes"]), unpack(block["tokens"])
        counts = np.bincount(tokens[training_mask(block)], minlength=hashes.shape[1])
        return {"tokens": (hashes[:, counts > 0], counts[None, counts > 0])}

    def to_count_rows(
        part: str, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> dict:
        return {
            "shard": assign_shards(hashes, shards),
            "hash": hashes[0],
            "count": counts[0],
        }

    def pack_shard(group_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hash")
        hashes = rows["hash"].to_numpy()
        token_ids = rows["number"].to_numpy()
        return pa.table(
            pack_shard_row("tokens", group_key[0].as_py(), [hashes], [token_ids])
        )

    schema = "shard long, hash long, count long"
    counts_df = stage(
        sum_by_key(blocks.rows, count_tokens, shards, to_count_rows, schema)
    )
    histogram = counts_df.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    ranked_df = number_rows(
        counts_df, [F.desc("count"), "hash"], "number", after=UNKNOWN
    )
    vocabulary = ranked_df.groupBy("shard").applyInArrow(pack_shard, TABLE_SCHEMA)
    return vocabulary, TokenCounts(
        histogram["count"].to_numpy(), histogram["tokens"].to_numpy()
    )


def encode_tokens(blocks: TokenBlocks, vocabulary: DataFrame, shards: int) -> DataFrame:
    """Return the blocks with their ``tokens`` encoded as vocabulary ids."""

    def encode_block(block: dict, get_lookup_results: Callable) -> dict:
        token_ids = get_lookup_results("tokens", 1)[:, unpack(block["tokens"])[0]]
        metadata = {
            name: [block[name]] for name in ("block", "doc_ids", "training", "lengths")
        }
        return {**metadata, "tokens": [pack(token_ids)]}

    def get_lookup_keys(block: dict) -> dict:
        return {"tokens": unpack(block["hashes"])}

    schema = f"block long, {_DOCUMENTS}, tokens binary"
    return look_up(
        blocks.rows,
        get_lookup_keys,
        vocabulary,
        shards,
        blocks.load(shards),
        encode_block,
        schema,
    )


def training_mask(block: dict) -> np.ndarray:
    """Return a boolean mask of the block's tokens that belong to training documents."""
    return np.repeat(block["training"], block["lengths"])
