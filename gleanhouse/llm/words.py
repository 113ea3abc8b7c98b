"""Vectorized 64-bit hashing of words and shingles for Arrow batches of text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
SPLIT_AT_SPACE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256)).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[slice]:
    """Split a batch into even row slices of about ``target_bytes`` to bound memory usage."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = max(lengths.sum(), 1)
    slice_ids = start_offsets(lengths) * -(-total_bytes // target_bytes) // total_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def hash_words(
    texts: pa.Array, byte_map: bytes = SPLIT_AT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize binary texts and return all word hashes in order, plus each text's word count."""
    joined = b" ".join([*texts.to_pylist(), b" " * 8]).translate(byte_map)
    is_word_byte = np.frombuffer(joined, np.uint8) != 32
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # Read each word in 8-byte chunks, shifting bytes past the word's end out of the last chunk.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    first_chunk_idx = start_offsets(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) << 3
    chunks = uint64_view[np.repeat(starts, chunk_counts) + offsets]
    chunks[first_chunk_idx + chunk_counts - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    sums = np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * _GOLDEN), first_chunk_idx
    )
    return mix64(sums + lengths.view(np.uint64)), word_counts


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    word_hashes, word_counts = hash_words(texts)
    starts = start_offsets(word_counts + ngram_size)
    padded = np.zeros(len(word_hashes) + ngram_size * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    hashes = hash_ngrams(padded, ngram_size).view(np.int64)
    ends = starts + np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
