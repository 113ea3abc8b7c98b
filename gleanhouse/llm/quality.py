"""A text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good text and one on bad. A text compresses better with the
dictionary of its own class. The per-byte difference in compressed size, passed through a logistic
function fitted on held-out labelled documents, gives the probability that the text is good.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.frames import null_to_empty, stage
from gleanhouse.sources.scratch import scratch_scope

# Compress in chunks, or a long text would match against itself more than against the dictionary.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 3
# Short texts give noisy margins, so smooth toward the typical margin with this weight in bytes.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def margin(self, text: Column | str = "text") -> Column:
        """Return the bytes saved by the good dictionary over the bad one, per input byte."""
        dictionaries = self.good_dictionary, self.bad_dictionary
        prior = self.typical_margin * _PRIOR_BYTES

        @F.arrow_udf("double")
        def margin_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_good, compress_bad = (
                _build_compressor(dictionary).compress for dictionary in dictionaries
            )

            def compute_margin(content: bytes) -> float:
                bytes_saved = sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _pieces(content)
                )
                return (bytes_saved + prior) / (len(content) + _PRIOR_BYTES)

            for batch in batches:
                yield pa.array(
                    [compute_margin(content.as_py()) for content in batch], pa.float64()
                )

        # Spark would inline a deterministic UDF into each downstream filter and compress again.
        return margin_udf.asNondeterministic()(null_to_empty(text).cast("binary"))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of good quality. Null and empty texts use the typical margin."""
        return 1 / (1 + F.exp(-(self.margin(text) * self.slope + self.intercept)))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``threshold``, unchanged."""
        return docs.where(self.score() >= threshold)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_chunks: int = 4_000,
) -> CompressionClassifier:
    """Fit a classifier on the documents whose ``labels.quality`` is 1 (good) or 0 (bad).

    Samples the ``max_documents`` labelled ids with the lowest hash. Half of the sample trains the
    dictionaries, on up to ``max_chunks`` chunks each; the other half calibrates the score. Null ids
    and labels are ignored. Ids are deduplicated, keeping the last text in code point order, and an
    id with both labels counts as bad. If a class is missing, every text scores the smoothed class
    prior, which is 0.5 when there are no labels.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    with scratch_scope():
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "quality"
        )
        sample = stage(labelled.agg(F.max("text").alias("text")))
        # Split by text hash so that duplicates can't leak from training into calibration.
        is_training = F.xxhash64("text") < 0
        class_dfs = (
            sample.where(is_training & (sample.quality == label)) for label in (1, 0)
        )
        good_dict, bad_dict = (
            _train_dictionary(_sample_pieces(df, max_chunks)) for df in class_dfs
        )
        margin = CompressionClassifier(good_dict, bad_dict).margin()
        calibration_df = sample.where(~is_training).select(
            margin, F.octet_length("text"), "quality"
        )
        margins, sizes, y_true = (
            np.array(sorted(calibration_df.collect()), float).reshape(-1, 3).T
        )
    median_margin = float(np.median(margins)) if len(margins) else 0.0
    margins += median_margin * _PRIOR_BYTES / (sizes + _PRIOR_BYTES)
    return CompressionClassifier(
        good_dict, bad_dict, median_margin, *_calibrate(margins, y_true)
    )


def _pieces(content: bytes) -> Iterable[bytes]:
    """Split the content into near-equal chunks of at most ``PIECE_BYTES`` bytes."""
    size = len(content)
    n_chunks = -(-len(content) // PIECE_BYTES)
    return (
        content[size * i // n_chunks : size * (i + 1) // n_chunks]
        for i in range(n_chunks)
    )


def _sample_pieces(texts: DataFrame, limit: int) -> list[bytes]:
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_BYTES}}}"), 0)
    chunks_df = texts.select("doc_id", F.posexplode(chunks).alias("at", "piece"))
    sampled_df = chunks_df.orderBy(F.xxhash64("doc_id", "at"), "piece").limit(limit)
    return [row.piece.encode() for row in sampled_df.collect()]


def _train_dictionary(chunks: Sequence[bytes]) -> bytes:
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        )
        return trained.as_bytes()
    except zstandard.ZstdError:
        # Training fails on very small samples, so use the sample as a raw content dictionary.
        return b"".join(chunks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data, write_dict_id=False)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Label smoothing keeps the weights finite when classes are separable."""
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    if not n_good or not n_bad or not margins.std():
        return 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([margins, np.ones_like(margins)])

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, features @ weights).sum() - targets @ features @ weights

    weights, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs), rcond=None)[0]
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])
