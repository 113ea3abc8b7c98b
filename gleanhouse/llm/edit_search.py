"""An index for approximate substring search by edit distance over sequences of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current symbol, then advances based on a random bit determined by that symbol and the
step. After an edit, two walks diverge until they resynchronize, so a small edit distance becomes a
small Hamming distance. A signature samples a few steps of one walk. Windows that share a signature
with an item are verified exactly, so there are no false positives, only random false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gleanhouse.llm.words import hash_ngrams, mix64, concat_ranges, start_offsets

_SAMPLED_STEPS = 4
_SIGNATURES_PER_WALK = 8
_WALKS_PER_TRIAL = 8
_TRIALS = 1_000
_NGRAM_SIZE = 3
_FILTER_BITS = 24
# The number of symbols embedded per batch.
_WORK_SIZE = 2**22


class _SignatureTable(NamedTuple):
    """The sorted signatures of all items of one length, with the item index of each signature."""

    edits: int
    walks: range
    signatures: np.ndarray
    items: np.ndarray


class EditIndex:
    """Finds items of n symbols with up to ``edit_rate * n`` insertions, deletions or substitutions.

    For each item length, the number of walks is calibrated to reach ``recall`` on simulated
    passages with the maximum number of edits. Recall is higher with fewer edits, and exact matches
    are always found.
    """

    def __init__(self, items: Sequence[np.ndarray], edit_rate: float, recall: float):
        self.items = [item.tolist() for item in items]
        sizes = np.array([len(item) for item in items], np.int64)
        self.tables: dict[int, _SignatureTable] = {}
        for size in np.unique(sizes).tolist():
            item_indices, max_edits = np.flatnonzero(sizes == size), int(
                size * edit_rate + 1e-9
            )
            walks = range(estimate_required_walks(size, max_edits, recall))
            signatures = compute_row_signatures(
                np.array([items[idx] for idx in item_indices]), walks
            )
            signature_items = np.broadcast_to(item_indices, signatures.shape).ravel()
            order = np.argsort(signatures, axis=None)
            self.tables[size] = _SignatureTable(
                max_edits, walks, signatures.ravel()[order], signature_items[order]
            )

        ngrams = {
            (ngram, len(item))
            for item in items
            for ngram in hash_ngrams(item, _NGRAM_SIZE).tolist()
        }
        self.grams, self.gram_sizes = (
            np.array(sorted(ngrams), np.uint64).reshape(-1, 2).T.copy()
        )
        self.gram_filter = np.zeros(2**_FILTER_BITS, bool)
        self.gram_filter[self.grams >> (64 - _FILTER_BITS)] = True

    def search(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, item_idx, edits)`` for each match.

        ``words`` holds the concatenated texts, and ``word_counts`` holds the length of each.
        """
        # A text may begin in the middle of an item. Left padding lets a window align with the
        # item's start, and costs the same number of edits as the missing words.
        pad_length = max((table.edits for table in self.tables.values()), default=0)
        padding = np.tile(
            mix64(np.arange(1, pad_length + 1, dtype=np.uint64)), len(word_counts)
        )
        words = np.insert(
            words, np.repeat(start_offsets(word_counts), pad_length), padding
        )
        word_counts = word_counts + pad_length
        ends = np.cumsum(word_counts)
        for size, starts in self._possible_windows(words):
            table, text_indices = self.tables[size], np.searchsorted(
                ends, starts, "right"
            )
            candidates = defaultdict(list)
            for window_idx, item_idx in self._collisions(
                words, starts, ends[text_indices], size
            ):
                candidates[int(text_indices[window_idx]), item_idx].append(
                    int(starts[window_idx])
                )
            for (text_idx, item_idx), window_starts in candidates.items():
                start, end = ends[text_idx] - word_counts[text_idx], ends[text_idx]
                edits = min(
                    min_substring_edit_distance(
                        self.items[item_idx],
                        words[max(low, start) : min(high, end)].tolist(),
                    )
                    for low, high in _candidate_ranges(
                        window_starts, size + table.edits
                    )
                )
                if edits <= table.edits:
                    yield text_idx, item_idx, edits

    def _possible_windows(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate window starts per item length, using a lossless n-gram count filter.

        Each edit affects at most three of an item's trigrams, so a match retains a known minimum.
        Windows with fewer hits, counted across all items of that length, can't match and are pruned.
        """
        ngrams = hash_ngrams(words, _NGRAM_SIZE)
        candidates = np.flatnonzero(self.gram_filter[ngrams >> (64 - _FILTER_BITS)])
        query_indices, entry_indices = _find_matching_indices(
            ngrams[candidates], self.grams
        )
        all_hits = candidates[query_indices]
        hit_sizes = self.gram_sizes[entry_indices]
        for size, table in self.tables.items():
            min_hits = size - _NGRAM_SIZE + 1 - _NGRAM_SIZE * table.edits
            span = size + table.edits - _NGRAM_SIZE
            hits = all_hits[hit_sizes == size]
            if min_hits < 1:
                yield size, np.arange(len(words))
            elif len(hits) >= min_hits:
                min_starts = np.maximum(hits[min_hits - 1 :] - span, 0)
                lengths = np.maximum(hits[: len(min_starts)] - min_starts + 1, 0)
                if lengths.any():
                    yield size, np.unique(concat_ranges(min_starts, lengths))

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray, text_ends: np.ndarray, size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(window_idx, item_idx)`` pairs that share a signature, ordered by window."""
        table = self.tables[size]
        ends = np.minimum(starts + size, text_ends)
        batch_size = max(
            _WORK_SIZE // (len(table.walks) * max(2 * size, _SIGNATURES_PER_WALK)), 1
        )
        for offset in range(0, len(starts), batch_size):
            batch = slice(offset, offset + batch_size)
            signatures = compute_window_signatures(
                words, starts[batch], ends[batch], size, table.walks
            )
            query_indices, entry_indices = _find_matching_indices(
                signatures.ravel(), table.signatures
            )
            pairs = (offset + query_indices % signatures.shape[-1]) * len(
                self.items
            ) + table.items[entry_indices]
            yield from (
                divmod(pair, len(self.items)) for pair in np.unique(pairs).tolist()
            )


def cgk_embed(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    num_steps: int,
    walks: range,
) -> np.ndarray:
    """Return CGK embeddings indexed by step, walk and window, zero-padded past each window's end."""
    positions = np.tile(starts, (len(walks), 1))
    embeddings = np.empty((num_steps, *positions.shape), np.uint64)
    for step, multipliers in enumerate(
        _seeded_random(walks, num_steps, stream=0).T | 1
    ):
        np.multiply(
            symbols.take(positions, mode="clip"), positions < ends, out=embeddings[step]
        )
        positions += (embeddings[step] * multipliers[:, None]).view(np.int64) < 0
    return embeddings


def compute_window_signatures(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, walks: range
) -> np.ndarray:
    """Return hashes of sampled embedding steps, indexed by walk, signature and window."""
    num_steps = 2 * size  # A walk takes two steps per symbol on average.
    embeddings = cgk_embed(symbols, starts, ends, num_steps, walks)
    sampled_steps = (
        _seeded_random(walks, _SAMPLED_STEPS * _SIGNATURES_PER_WALK, stream=1)
        % num_steps
    )
    seeds = _seeded_random(walks, _SIGNATURES_PER_WALK, stream=2)[:, :, None] | 1
    signatures = seeds
    for step_indices in np.split(sampled_steps, _SAMPLED_STEPS, axis=1):
        signatures = (
            signatures + embeddings[step_indices, np.arange(len(walks))[:, None]]
        ) * seeds
    return signatures


def compute_row_signatures(rows: np.ndarray, walks: range) -> np.ndarray:
    """Return the signatures of equal-length sequences, given one sequence per row."""
    num_rows, size = rows.shape
    starts = np.arange(num_rows) * size
    return compute_window_signatures(rows.ravel(), starts, starts + size, size, walks)


def estimate_required_walks(size: int, num_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on random items with random edits."""
    rng = np.random.default_rng(size)
    passages = rng.integers(1, 2**64, (_TRIALS, size + num_edits), np.uint64)
    items = passages[:, :size]
    columns = np.arange(size + num_edits)
    for _ in range(num_edits):
        # A deletion or insertion shifts the remaining symbols by one; a substitution doesn't.
        edit_pos = rng.integers(size, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        source_indices = np.clip(
            columns + shift * (columns >= edit_pos), 0, columns[-1]
        )
        passages = np.take_along_axis(passages, source_indices, axis=1)
        passages = np.where(
            (columns == edit_pos) & (shift < 1), mix64(passages), passages
        )
    missed, num_walks = np.arange(_TRIALS), 0
    while len(missed) > (1 - recall) * _TRIALS:
        walks = range(num_walks, num_walks + _WALKS_PER_TRIAL)
        matches = compute_row_signatures(
            items[missed], walks
        ) == compute_row_signatures(passages[missed, :size], walks)
        missed = missed[~matches.any(axis=(0, 1))]
        num_walks = walks.stop
    return num_walks


def min_substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


def _seeded_random(walks: range, count: int, stream: int) -> np.ndarray:
    """Return ``count`` deterministic pseudorandom numbers per walk."""
    seeds = mix64(np.array(walks, np.uint64) * 4 + stream + 1)
    return mix64(seeds[:, None] + np.arange(count, dtype=np.uint64))


def _find_matching_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays of every pair of equal values."""
    lower_bounds = np.searchsorted(sorted_values, values)
    matched = np.flatnonzero(lower_bounds < len(sorted_values))
    matched = matched[sorted_values[lower_bounds[matched]] == values[matched]]
    match_counts = (
        np.searchsorted(sorted_values, values[matched], "right") - lower_bounds[matched]
    )
    return np.repeat(matched, match_counts), concat_ranges(
        lower_bounds[matched], match_counts
    )


def _candidate_ranges(window_starts: list[int], max_length: int) -> list[list[int]]:
    """Return merged ranges covering every passage of up to ``max_length`` that overlaps a window."""
    ranges = []
    for start in window_starts:
        if ranges and start - max_length <= ranges[-1][1]:
            ranges[-1][1] = start + 2 * max_length
        else:
            ranges.append([start - max_length, start + 2 * max_length])
    return ranges
