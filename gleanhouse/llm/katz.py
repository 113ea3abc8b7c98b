"""Corpus-scale training and scoring for an n-gram language model with Katz backoff.

    P(w | h) = (c(h w) - discount) / c(h)            if h w was seen
             = backoff(h) * P(w | h without its first token)   otherwise

Discounts are Good-Turing estimates. Each backoff weight redistributes exactly the discounted mass to
the tokens unseen after its context, so every distribution sums to 1. Mass discounted from unigrams
goes to the unknown token. No n-grams are pruned: counts and weights are stored in packed tables,
partitioned by order and sharded by hash, and only counts of counts are collected to the driver.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.llm.frames import stage, stage_result
from gleanhouse.llm.packets import (
    TABLE_SCHEMA,
    sum_by_index,
    distinct,
    look_up,
    sum_by_key,
    pack_shard_row,
    unpack,
)
from gleanhouse.llm.vocabulary import (
    TokenBlocks,
    TokenCounts,
    build_hashed_blocks,
    training_mask,
    encode_tokens,
    build_vocabulary,
)
from gleanhouse.llm.words import start_offsets
from gleanhouse.sources.filesystem import Folder
from gleanhouse.sources.scratch import create_scratch_folder, scratch_scope

# Counts above this are considered reliable and get no Good-Turing discount.
RELIABLE_COUNT = 5
# Masses are integer multiples of 1 / _FIXED_POINT_SCALE counts, so sums are exact in any order.
_FIXED_POINT_SCALE = 2**16
# Applied even to reliable counts, so no context assigns zero probability to an unseen token.
_MIN_DISCOUNT = _FIXED_POINT_SCALE // 128
_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A model with its ``vocabulary``, ``ngrams`` and ``contexts`` tables stored under ``location``.

    ``discounts[n - 1][c]`` is the discount for an n-gram with count c; the last entry applies to all
    higher counts.
    """

    location: str
    shards: int
    token_counts: TokenCounts
    discounts: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted n-gram counts in fixed-point units."""
        return counts * _FIXED_POINT_SCALE - np.take(
            self.discounts[order - 1], counts, mode="clip"
        )

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMA).parquet(f"{self.location}/{name}")


def load_model(spark: SparkSession, location: str) -> KatzModel:
    """Load the model that ``train`` saved to ``location``."""
    metadata = json.loads(Folder(spark, location).read_text("model.json"))
    token_counts = TokenCounts(*np.array(metadata["token_counts"], np.int64))
    return KatzModel(location, metadata["shards"], token_counts, metadata["discounts"])


def train(docs: DataFrame, location: str, order: int = 2) -> KatzModel:
    """Train on the ``text`` column and save the model to a new folder. Rows are not deduplicated."""
    with scratch_scope():
        return _fit(docs, F.lit(True), location, order)[0]


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score each input row, preserving its ``doc_id`` even if it is null or duplicated.

    ``score`` is the log10 probability of the full text plus its end-of-text token; null or blank text
    consists of that token only. ``base_score`` is the same under a unigram model with add-0.5
    smoothing. ``n_known`` is how many of the ``n_tokens`` occur among the model's ``train_tokens``.
    A model trained on no data has only the unknown token and scores 0. Other columns are ignored.
    """
    spark = docs.sparkSession

    def compute_scores() -> DataFrame:
        blocks = build_hashed_blocks(docs, F.lit(False))
        encoded = encode_tokens(blocks, model.table(spark, "vocabulary"), model.shards)
        return _score(blocks._replace(rows=stage(encoded)), model).drop("training")

    return stage_result(spark, compute_scores)


def train_and_score(docs: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """Train on the rows where ``training`` is true, then ``score`` all rows, reading the texts once."""
    spark = docs.sparkSession

    def compute_scores() -> DataFrame:
        model, blocks = _fit(
            docs, training, create_scratch_folder(spark, "model"), order
        )
        return _score(blocks, model)

    return stage_result(spark, compute_scores)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Compute the discount for each count, given how many n-grams occur once, twice and so on.

    Katz's estimates discount the low counts by the unseen mass estimated from singletons. If the
    counts of counts are too irregular, the cutoff is lowered; as a last resort, an absolute discount
    of 0.5 is applied to each low count.
    """
    discounts = [0.5] * RELIABLE_COUNT
    for cutoff in range(RELIABLE_COUNT, 1, -1):
        if (
            not all(counts_of_counts[:cutoff])
            or (
                cutoff_ratio := (cutoff + 1)
                * counts_of_counts[cutoff]
                / counts_of_counts[0]
            )
            >= 1
        ):
            continue
        estimates = {
            count: (
                count
                - (count + 1) * counts_of_counts[count] / counts_of_counts[count - 1]
            )
            / (1 - cutoff_ratio)
            for count in range(1, cutoff + 1)
        }
        if all(0 < discount < count for count, discount in estimates.items()):
            discounts = list(estimates.values())
            break
    return [
        0,
        *(
            max(int(discount * _FIXED_POINT_SCALE), _MIN_DISCOUNT)
            for discount in [*discounts, 0]
        ),
    ]


def _fit(
    docs: DataFrame, training: Column, location: str, order: int
) -> tuple[KatzModel, TokenBlocks]:
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2.")
    spark = docs.sparkSession
    encoded_location = f"{create_scratch_folder(spark, 'tokens')}/rows"
    with scratch_scope():
        blocks = build_hashed_blocks(docs, training)
        num_shards = blocks.shards_needed()
        vocabulary, token_counts = build_vocabulary(blocks, num_shards)
        vocabulary = stage(vocabulary, f"{location}/vocabulary", by=["part"])
        encoded = stage(encode_tokens(blocks, vocabulary, num_shards), encoded_location)

    ngrams = stage(
        _count_ngrams(encoded, order, num_shards), f"{location}/ngrams", by=["part"]
    )
    low_counts = range(1, RELIABLE_COUNT + 2)
    sums = F.array(*(F.sum(F.element_at("seen", count)) for count in low_counts))
    counts_of_counts = dict(ngrams.groupBy("part").agg(sums).collect())
    counts_of_counts["1-grams"] = [
        int(token_counts.tokens[token_counts.counts == c].sum()) for c in low_counts
    ]
    discounts = [
        good_turing_discounts(counts_of_counts.get(f"{n}-grams", [0]))
        for n in range(1, order + 1)
    ]

    model = KatzModel(location, num_shards, token_counts, discounts)
    stage(_compute_backoff_weights(ngrams, model), f"{location}/contexts", by=["part"])
    metadata = dict(
        shards=num_shards,
        discounts=discounts,
        token_counts=np.array(token_counts).tolist(),
    )
    Folder(spark, location).publish_text("model.json", json.dumps(metadata))
    return model, blocks._replace(rows=encoded)


def _extract_ngrams(block: dict, order: int) -> np.ndarray:
    """Return a matrix with one n-gram per column, left-padding each text with end-of-text tokens."""
    shifted_tokens = list(unpack(block["tokens"]))
    eos_token = shifted_tokens[0][-1]
    doc_offsets = start_offsets(np.array(block["lengths"]))
    while len(shifted_tokens) < order:
        previous_tokens = np.roll(shifted_tokens[0], 1)
        previous_tokens[doc_offsets] = eos_token
        shifted_tokens.insert(0, previous_tokens)
    return np.array(shifted_tokens)


def _count_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count the training n-grams, and record each shard's counts of counts in ``seen``."""

    def emit_occurrences(block: dict) -> dict:
        ngrams = _extract_ngrams(block, order)[:, training_mask(block)]
        return {
            f"{n}-grams": (ngrams[-n:], np.ones_like(ngrams[:1]))
            for n in range(2, order + 1)
        }

    def build_shard_row(
        part: str, shard: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> dict:
        counts_of_counts = [
            int((counts == count).sum()) for count in range(1, RELIABLE_COUNT + 2)
        ]
        return {
            **pack_shard_row(part, shard, ngrams, counts),
            "seen": [counts_of_counts],
        }

    return sum_by_key(
        blocks,
        emit_occurrences,
        num_shards,
        build_shard_row,
        f"{TABLE_SCHEMA}, seen array<long>",
    )


def _compute_backoff_weights(ngrams: DataFrame, model: KatzModel) -> DataFrame:
    """Compute each context's count and log10 backoff weight from partial sums over its continuations."""

    def get_lower_order_counts(
        ngram_keys: np.ndarray, counts: np.ndarray
    ) -> np.ndarray | int:
        """Return the count of each n-gram with its first token removed."""
        if len(ngram_keys) <= 2:
            return (
                model.token_counts.of(ngram_keys[1])
                if len(ngram_keys) == 2
                else model.token_counts.total
            )
        _, index = distinct(ngram_keys[1:])
        return sum_by_index(index, [counts])[0, index]

    def emit_context_masses(shard: dict) -> dict:
        ngram_keys, (counts,) = unpack(shard["keys"]), unpack(shard["values"])
        n = len(ngram_keys)
        sums = [
            counts,
            model.kept(n, counts),
            model.kept(n - 1, get_lower_order_counts(ngram_keys, counts)),
        ]
        return {f"{n}-contexts": (ngram_keys[:-1], sums)}

    def build_shard_row(
        part: str, shard: int, contexts: np.ndarray, sums: np.ndarray
    ) -> dict:
        context_counts, retained_mass, lower_order_retained = sums
        total_mass = context_counts * _FIXED_POINT_SCALE
        lower_order_mass = (
            get_lower_order_counts(contexts, context_counts) * _FIXED_POINT_SCALE
        )
        backoff = np.log10(
            ((total_mass - retained_mass) / total_mass)
            / ((lower_order_mass - lower_order_retained) / lower_order_mass)
        )
        return pack_shard_row(
            part, shard, contexts, [context_counts, backoff.view(np.int64)]
        )

    blocks = ngrams.withColumn("block", F.xxhash64("part", "shard"))
    return sum_by_key(
        blocks, emit_context_masses, model.shards, build_shard_row, TABLE_SCHEMA
    )


def _score(blocks: TokenBlocks, model: KatzModel) -> DataFrame:
    total_tokens = model.token_counts.total
    vocab_size = model.token_counts.distinct
    retained_mass = int(
        model.kept(1, model.token_counts.counts) @ model.token_counts.tokens
    )
    total_mass = max(total_tokens, 1) * _FIXED_POINT_SCALE

    def build_lookup_keys(block: dict) -> dict:
        ngrams = _extract_ngrams(block, model.order)
        orders = range(2, model.order + 1)
        contexts = {f"{n}-contexts": ngrams[-n:-1] for n in orders}
        return {f"{n}-grams": ngrams[-n:] for n in orders} | contexts

    def score_documents(block: dict, get_values: Callable) -> dict:
        token_counts = model.token_counts.of(unpack(block["tokens"])[0])

        def compute_log_probs(n: int) -> np.ndarray:
            if n == 1:
                unigram_mass = np.where(
                    token_counts > 0,
                    model.kept(1, token_counts),
                    total_mass - retained_mass,
                )
                return np.log10(unigram_mass / total_mass)
            log_probs = compute_log_probs(n - 1)
            (counts,), (context_counts, backoff) = get_values(
                f"{n}-grams", 1
            ), get_values(f"{n}-contexts", 2)
            log_probs += backoff.copy().view(np.float64)
            is_seen = counts > 0
            log_probs[is_seen] = np.log10(
                model.kept(n, counts[is_seen])
                / (context_counts[is_seen] * _FIXED_POINT_SCALE)
            )
            return log_probs

        doc_offsets = start_offsets(np.array(block["lengths"]))
        scores = np.add.reduceat(compute_log_probs(model.order), doc_offsets)
        baseline_log_probs = np.log10(
            (token_counts + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        )
        return {
            "doc_id": block["doc_ids"],
            "training": block["training"],
            "n_tokens": block["lengths"],
            "n_known": np.add.reduceat(token_counts > 0, doc_offsets, dtype=np.int64),
            "train_tokens": np.full(len(doc_offsets), total_tokens),
            "base_score": np.add.reduceat(baseline_log_probs, doc_offsets),
            "score": scores,
        }

    spark = blocks.rows.sparkSession
    tables = model.table(spark, "ngrams").unionByName(model.table(spark, "contexts"))
    load = blocks.load(model.shards)
    return look_up(
        blocks.rows,
        build_lookup_keys,
        tables,
        model.shards,
        load,
        score_documents,
        _SCORES_SCHEMA,
    )
