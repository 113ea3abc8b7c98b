"""Build a training mix of fixed-length blocks with a configured share of words per source.

Each source's documents are concatenated in pseudorandom order and split into blocks. The number of
slots per source is sampled for every output shard. A source's slots, numbered across all shards,
map to its blocks through a different permutation each epoch, so no block repeats until all have
been used. Planning uses only word counts; the text is joined last and shuffled once. Each task
packs a range partition of consecutive blocks (the ``stretch`` column) and gets all its documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from gleanhouse.llm.frames import (
    WORD_PATTERN,
    search_sorted,
    array_literal,
    fetch_rows,
    null_to_empty,
    integer_divide,
    row_key,
    get_shuffle_partitions,
    stage,
)

# Weights come from config and one row per source is broadcast, so larger inputs are rejected.
MAX_SOURCES = 100_000
_BUCKET_ROWS = 50_000
_BUCKET_SHARDS = 10_000
_MIN_BUCKET_BITS = 8
_STRETCH_WORDS = 2**24
_SWAPS = 48

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``share`` is the mix-to-corpus size ratio; ``max_passes`` caps source epochs."""

    weights: Mapping[Source, float]
    share: float = 1.0
    max_passes: int = 3
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``layout`` holds per-source document offsets, ``slots`` block assignments."""

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int
    sources: DataFrame
    corpus_blocks: int
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and its source's size and ``target``."""
        return _aggregate_document_usage(self._pieces(self.slots))

    def packed_usage(self) -> DataFrame:
        """Like ``usage``, but pack the blocks and compute ``taken`` from their actual words."""
        layout = stage(self.layout)
        parts = (
            replace(self, layout=layout)._packed().select("slots", F.inline("parts"))
        )
        total_words = F.size(F.split("text", " ")).cast("long") * F.size("slots")
        counts = parts.select("row_key", "place", total_words.alias("n_words"))
        return _aggregate_document_usage(
            layout.join(counts, ["row_key", "place"], "left")
        )

    def blocks(self) -> DataFrame:
        """Return the mix, with ``source``, ``doc_ids`` and ``words`` per ``shard`` and ``slot``.

        Partial blocks occur only at the end of an epoch or where a source reaches its target.
        """
        doc_ids = F.col("parts.row_key.doc_id").alias("doc_ids")
        words = F.split(F.array_join("parts.text", " "), " ").alias("words")
        packed = replace(self, layout=stage(self.layout))._packed()
        return packed.select(F.inline("slots"), "source", doc_ids, words)

    def documents(self) -> DataFrame:
        """Return whole input rows, once for each sampled block containing the row's first word."""
        segments = self._pieces(self.slots)
        first_segments = segments.where(
            (F.col("first_word") == 0) & (F.col("n_words") > 0)
        )
        return fetch_rows(
            self.docs, _document_key(), first_segments.select("row_key")
        ).select("row.*")

    def _packed(self) -> DataFrame:
        """Collect each block's ordered ``parts``, as ``text`` strings to use less space than arrays.

        A block is packed once for all ``slots`` that sampled it, so repeats need no task memory.
        """
        bounds = self._stretch_bounds()
        segments = self._pieces_by_stretch(bounds)
        # Match the join key types exactly: even a nullability mismatch would sort the text again.
        key = (
            F.col("row_key").cast(segments.schema["row_key"].dataType).alias("row_key")
        )
        words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0).alias("words")
        segment_text = F.array_join(
            F.slice("words", F.col("first_word") + 1, "n_words"), " "
        )
        part = F.struct("start", "row_key", "place", segment_text.alias("text")).alias(
            "part"
        )
        return (
            fetch_rows(self._texts_by_stretch(bounds), key, segments, by=["stretch"])
            .select("stretch", "row_key", "place", "row.source", words, "pieces")
            .select(
                "stretch", "row_key", "place", "source", "words", F.inline("pieces")
            )
            .select("stretch", "slots", "source", part)
            .groupBy("stretch", "slots", "source")
            .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        )

    def _stretch_bounds(self) -> list[Row]:
        """Return the document ``position`` and block ``number`` at each boundary between ranges.

        There is one range per shuffle partition, or more if they would be too large. A document
        and its duplicates start at most one range, so no document is needed in more than two.
        """
        blocks_per_partition = -(
            -self.corpus_blocks // get_shuffle_partitions(self.docs.sparkSession)
        )
        range_size = max(
            1, min(blocks_per_partition, _STRETCH_WORDS // self.block_words)
        )
        starts_block = (F.col("size") > 0) & (
            F.col("start") <= F.col("block") * self.block_words
        )
        block_no = _block_number()
        range_starts = self._spans().where(
            starts_block & (block_no > 0) & (block_no % range_size == 0)
        )
        bounds = range_starts.groupBy(_document_sort_key(F.col("order"))).agg(
            F.min(block_no).alias("number")
        )
        return sorted(bounds.collect())

    def _texts_by_stretch(self, bounds: list[Row]) -> DataFrame:
        """Partition documents by range, copying each boundary document to the previous range."""
        positions = [bound.position.asDict() for bound in bounds]
        first, last = (
            search_sorted(
                _document_sort_key(order),
                positions,
                "struct<source_no int, order long>",
            )
            for order in (F.try_subtract("order", F.lit(1)), F.col("order"))
        )
        texts = self.docs.select(_document_key(), "source", "text")
        return (
            _with_order(texts, self.sources, self.seed)
            .withColumn("stretch", F.explode(F.sequence(first, last)))
            .select("stretch", "row_key", texts["source"], "text")
            .repartitionById(len(bounds) + 1, "stretch")
        )

    def _pieces_by_stretch(self, bounds: list[Row]) -> DataFrame:
        """Group the segments to extract, with their output ``slots``, by range and document."""
        slots = F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("slots")
        sampled_blocks = self.slots.groupBy("source_no", "block", "block_size").agg(
            slots
        )
        partition_id = search_sorted(
            _block_number(), [bound.number for bound in bounds]
        )
        segment = F.struct("slots", "start", "first_word", "n_words")
        return (
            self._pieces(sampled_blocks)
            .where(F.col("n_words") > 0)
            .withColumn("stretch", partition_id)
            .repartitionById(len(bounds) + 1, "stretch")
            .groupBy("stretch", "row_key", "place")
            .agg(F.collect_list(segment).alias("pieces"))
        )

    def _pieces(self, sampled_blocks: DataFrame) -> DataFrame:
        """Compute each document's word range per block; ``n_words`` is null for unsampled blocks."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_start = F.col("block") * self.block_words
        segment_start = F.greatest(start, block_start)
        length = F.least(end, block_start + F.col("block_size")) - segment_start
        n_words = F.when(F.isnotnull("block_size") & (length > 0), length.cast("int"))
        return (
            self._spans()
            .join(sampled_blocks, ["source_no", "block"], "left")
            .withColumn("first_word", (segment_start - start).cast("int"))
            .withColumn("n_words", n_words)
        )

    def _spans(self) -> DataFrame:
        """Explode the layout to one row for each source ``block`` that a document overlaps."""
        start = F.col("start")
        last_word = F.greatest(start, start + F.col("size") - 1)
        block_ids = F.sequence(
            integer_divide(start, self.block_words),
            integer_divide(last_word, self.block_words),
        )
        return self.layout.withColumn("block", F.explode(block_ids))


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of rows with ``doc_id``, ``source`` and ``text``. Other columns are unchanged.

    Each source contributes its target, rounded to whole words. Null is treated as a regular source,
    and sources without a weight contribute nothing. Null and blank texts have no words and are never
    sampled. Duplicate rows count separately. The result depends only on the rows and the config,
    not on partitioning.
    """
    size = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = stage(docs.select(_document_key(), "source", size.alias("size")))
    totals = _collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    )
    sizes = {source: size for source, size, _ in totals}
    targets = compute_source_targets(sizes, config)
    offsets = [
        0,
        *accumulate(-(-size // config.block_words) for size in sizes.values()),
    ]
    source_rows = [
        (
            source_no,
            source,
            offsets[source_no],
            size,
            float(targets[source]),
            round(targets[source]),
        )
        for source_no, (source, size) in enumerate(sizes.items())
    ]
    schema = (
        "source_no int, source string, blocks_before long, source_size long, target double, "
        "quota long"
    )
    sources = F.broadcast(_create_literal_df(docs, source_rows, schema))
    block_counts = [
        _blocks_needed(quota, size, config.block_words)
        for *_, size, _, quota in source_rows
    ]
    layout = _assign_word_offsets(
        doc_sizes, sources, sum(rows for *_, rows in totals), config.seed
    )
    slots = _sample_slots(sources, block_counts, config)
    return MixPlan(
        docs, layout, slots, config.block_words, sources, offsets[-1], config.seed
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: tuple[float, ...]
) -> dict[Source, float]:
    """Assign weights round-robin to the sources in code point order, with nulls last."""
    sources = [
        source for (source,) in _collect_bounded(docs.select("source").distinct())
    ]
    return dict(zip(sources, cycle(pattern)))


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch limit."""
    weights = {source: Fraction(config.weights.get(source, 0)) for source in sizes}
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights can't be negative.")
    words_left = Fraction(config.share) * sum(sizes.values())
    weight_left = sum(weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        filter(weights.get, sizes), key=lambda name: sizes[name] / weights[name]
    ):
        weighted_share = words_left * weights[source] / weight_left
        targets[source] = min(
            weighted_share, Fraction(config.max_passes * sizes[source])
        )
        words_left -= targets[source]
        weight_left -= weights[source]
    return targets


def permute(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed pseudorandom permutation of ``0 .. size - 1`` (the swap-or-not shuffle).

    Each index is mapped independently, so a source's blocks never need to be sorted or collected.
    """

    def swap(current: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - current, size)
        swap_hash = F.xxhash64(key, step, F.greatest(current, partner))
        return F.when(swap_hash < 0, partner).otherwise(current)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SWAPS)), index.cast("long"), swap)


def _aggregate_document_usage(segments: DataFrame) -> DataFrame:
    doc_columns = (
        F.first(name).alias(name)
        for name in ("source", "size", "source_size", "target")
    )
    taken = F.coalesce(F.sum("n_words"), F.lit(0)).alias("taken")
    # After a join on exactly these keys, rows are aggregated in order without a hash table.
    totals = segments.groupBy("row_key", "place").agg(*doc_columns, taken)
    return totals.select(
        "row_key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, rows: int, seed: int
) -> DataFrame:
    """Add ``start``, a row's word offset in its source, and ``place`` to distinguish duplicates."""
    bits = max(_MIN_BUCKET_BITS, (rows // _BUCKET_ROWS).bit_length())
    bucketed = (
        _with_order(doc_sizes, sources, seed)
        .drop(doc_sizes["source"])
        .withColumn("bucket", F.shiftright("order", 64 - bits))
    )
    window = Window.partitionBy("source_no", "bucket").orderBy("order", "row_key")
    return _with_start_offsets(bucketed, "size", window).withColumn(
        "place", F.row_number().over(window)
    )


def _with_order(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Join source metadata and add ``order``, the pseudorandom sort key within each source."""
    joined = rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
    return joined.withColumn("order", F.xxhash64(F.lit(seed), "row_key"))


def _document_sort_key(order: Column) -> Column:
    """Return a global document sort key consistent with the ``_block_number`` ordering."""
    return F.struct("source_no", order.alias("order")).alias("position")


def _block_number() -> Column:
    return F.col("blocks_before") + F.col("block")


def _with_start_offsets(
    rows: DataFrame, column: str, bucket_window: WindowSpec
) -> DataFrame:
    """Add ``start``, the exclusive running sum of a column within each source.

    The sum is computed across buckets, then within each, to spread a skewed source across tasks.
    """
    buckets = rows.groupBy("source_no", "bucket").agg(F.sum(column).alias(column))
    bucket_offset = _exclusive_running_sum(
        column, Window.partitionBy("source_no").orderBy("bucket")
    )
    bucket_starts = buckets.select(
        "source_no", "bucket", bucket_offset.alias("bucket_start")
    )
    start = F.col("bucket_start") + _exclusive_running_sum(column, bucket_window)
    return rows.join(bucket_starts, ["source_no", "bucket"]).withColumn("start", start)


def _sample_slots(
    sources: DataFrame, block_counts: list[int], config: MixConfig
) -> DataFrame:
    """Return one row per output slot, with its source block and the number of words to use.

    Slots are sampled without replacement from a pool with ``block_counts`` entries per source. A
    shard's counts are therefore multinomial, conditioned on every source reaching its total.
    """
    num_slots = sum(block_counts)
    seed = F.lit(config.seed)
    block_words = config.block_words
    pool_index = permute(F.col("id"), F.lit(max(num_slots, 1)), seed)
    counts = (
        sources.sparkSession.range(num_slots)
        .select(
            integer_divide(F.col("id"), config.shard_blocks).alias("shard"),
            pool_index.alias("ticket"),
        )
        .groupBy(
            "shard",
            search_sorted(F.col("ticket"), list(accumulate(block_counts))).alias(
                "source_no"
            ),
        )
        .count()
        .withColumn("bucket", integer_divide(F.col("shard"), _BUCKET_SHARDS))
    )
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy("shard")
    draw, size = F.col("draw"), F.col("source_size")
    full_blocks = integer_divide(size, block_words)
    blocks_per_epoch = integer_divide(size + block_words - 1, block_words)
    epoch = integer_divide(draw, blocks_per_epoch)
    index = draw % blocks_per_epoch
    # Keep a source's partial block last so that the word count before any draw is known.
    shuffled = permute(index, full_blocks, F.xxhash64(seed, "source", epoch))
    words_left = F.col("quota") - epoch * size - index * block_words
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "source_no", draw), "source_no"
    )
    return (
        _with_start_offsets(counts, "count", bucket_window)
        .repartition("shard")
        .join(sources, "source_no")
        .withColumn(
            "draw", F.explode(F.sequence("start", F.col("start") + F.col("count") - 1))
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            F.when(index < full_blocks, shuffled).otherwise(index).alias("block"),
            F.least(F.lit(block_words), words_left).alias("block_size"),
        )
    )


def _blocks_needed(num_words: int, source_size: int, block_words: int) -> int:
    epochs, remainder = divmod(num_words, source_size or 1)
    return epochs * -(-source_size // block_words) + -(-remainder // block_words)


def _collect_bounded(sources: DataFrame) -> list:
    rows = sources.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return rows


def _create_literal_df(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    records = array_literal(
        [dict(zip(names, row)) for row in rows], f"struct<{schema}>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(records))


def _document_key() -> Column:
    return row_key(F.isnull("source"), "source", "text")


def _exclusive_running_sum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
