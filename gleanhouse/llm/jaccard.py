"""Exact Jaccard self-join on word shingles, using set-relation skipping (Wang et al., 2017).

1. Identical shingle sets are deduplicated. A set with more shingles unique to it than the threshold
   allows cannot match any other set, and is pruned.
2. Prefix filtering: shingles are sorted rarest first, so matching sets share a prefix shingle.
3. Highly similar sets form a cluster (``family``): a leader, plus members stored as deltas from it.
4. Index-level skipping: a cluster has one entry per prefix shingle. Each posting list is split into
   blocks by size and sorted by position, and a probe stops where the position filter first fails.
5. Answer-level skipping: only leaders are compared in full. Results for their members are derived
   from that comparison and the small deltas.

A group of near-duplicates of any size thus needs one entry per posting list and a star of edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanhouse.llm.components import connected_components
from gleanhouse.llm.frames import (
    fetch_rows,
    null_to_empty,
    integer_divide,
    row_key,
    stage,
    stage_result,
)
from gleanhouse.llm.words import shingle_sets, slice_by_bytes
from gleanhouse.operators.joins import skew_safe_join, filter_by_batch_keys

_TILE_MEMBERS = 128
# If more than _MAX_STRAYS sets fail to match a leader, recluster them, up to _NEW_ELECTIONS times.
_MAX_STRAYS = 32
_NEW_ELECTIONS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words yields one shingle. Null and blank texts have no shingles
    and never match.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("The width must be positive and the threshold in (0, 1].")

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Check whether two sets match, given their symmetric difference size and summed sizes."""
        numerator, denominator = self.ratio
        return diff_size.cast("long") * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. Duplicate rows are preserved, and rows with a null id are matched like any other. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    groups = stage_result(docs.sparkSession, lambda: _assign_groups(docs, similarity))
    result = groups.select("row_key.doc_id", "size", "first.doc_id")
    return result.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group. Duplicate rows are kept only once."""
    groups = stage_result(docs.sparkSession, lambda: _assign_groups(docs, similarity))
    canonical_keys = (
        groups.where(F.col("row_key") == F.col("first")).select("row_key").distinct()
    )
    return fetch_rows(docs, row_key("text"), canonical_keys).select("row.*")


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    The schemas are ``(left_id, right_id, jaccard)`` and ``(doc_id, class_id)``; a set is identified
    by its smallest ``doc_id``. Unlike grouping, this can produce O(n^2) rows for n near-duplicates.
    """
    rows = stage(_summarize_shingle_sets(docs, similarity))
    sets = stage(_candidate_sets(docs, rows, similarity))
    members = _build_clusters(sets, similarity)
    self_pairs = members.select(
        F.col("family").alias("a"), F.col("family").alias("b")
    ).distinct()
    cluster_pairs = _compare_leaders(members, sets, similarity).select("a", "b", "gap")
    matches = _derive_links(
        cluster_pairs.union(self_pairs.withColumn("gap", F.array())),
        members,
        similarity,
    )
    by_digest = rows.where("size > 0").groupBy("digest")
    classes = by_digest.agg(F.min("row_key.doc_id").alias("class_id"))
    class_lookup = sets.join(classes, "digest").select("set_id", "class_id")
    matches = skew_safe_join(
        skew_safe_join(matches, class_lookup.toDF("x", "x_id"), ["x"]),
        class_lookup.toDF("y", "y_id"),
        ["y"],
    )
    pairs = matches.select(
        F.least("x_id", "y_id"), F.greatest("x_id", "y_id"), "jaccard"
    )
    class_id = F.coalesce("class_id", "row_key.doc_id").alias("class_id")
    membership = skew_safe_join(rows, classes, ["digest"]).select(
        "row_key.doc_id", class_id
    )
    return pairs.toDF("left_id", "right_id", "jaccard"), membership


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and set size, with its group's canonical row key as ``first``."""
    rows = stage(_summarize_shingle_sets(docs, similarity))
    sets = stage(_candidate_sets(docs, rows, similarity))
    members = _build_clusters(sets, similarity)
    cluster_pairs = stage(_compare_leaders(members, sets, similarity))
    # One edge is enough to connect two clusters, so compare members only if the leaders don't match.
    member_edges = _derive_links(
        cluster_pairs.where("NOT linked"), members, similarity, per_tile=1
    )
    components = connected_components(
        cluster_pairs.where("linked")[["a", "b"]].union(member_edges[["a", "b"]])
    )

    member_components = skew_safe_join(
        members.select("digest", "family"),
        components.toDF("family", "root"),
        ["family"],
    )
    components = member_components.select(
        "digest", F.coalesce("root", "family").alias("root")
    )
    is_unclustered = F.isnull("root")
    is_blank = F.col("size") == 0
    group_key = F.struct(
        "root",
        F.when(is_unclustered, F.col("digest")),
        F.when(is_blank, F.col("row_key")),
    )
    grouped = skew_safe_join(rows, components, ["digest"]).select(
        "row_key", "size", group_key.alias("group")
    )
    canonical_key = F.min_by(
        "row_key", F.struct(F.isnull("row_key.doc_id"), "row_key")
    ).alias("first")
    return skew_safe_join(
        grouped, grouped.groupBy("group").agg(canonical_key), ["group"]
    ).drop("group")


def _compute_shingle_sets(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Compute each row's set size, digest, and shingles in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                sets = shingle_sets(batch["text"][row_slice], width)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"][row_slice],
                        "size": [len(hashes) for hashes in sets],
                        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                        "shingles": [hashes[hashes <= max_hash] for hashes in sets],
                    }
                )

    texts = docs.select(
        row_key("text"), null_to_empty("text").cast("binary").alias("text")
    )
    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, size long, digest binary, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


def _summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _compute_shingle_sets(docs, similarity.width, share=0).drop("shingles")


def _max_missing_shingles(similarity: SimilarityConfig) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    numerator, denominator = similarity.ratio
    return integer_divide(F.col("size") * (denominator - numerator), denominator)


def _candidate_sets(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets that may have a match, each with a ``set_id`` and all its shingles.

    A set can be pruned if more of its shingles are unique to it than a match is allowed to miss.
    Sampling part of the hash range usually finds enough of them; otherwise the set is kept.
    """
    doc_key = _doc_join_key("row_key.doc_id")
    sampled_sets = _compute_shingle_sets(
        docs, similarity.width, share=2.5 * (1 - similarity.threshold)
    )
    singleton_counts = (
        sampled_sets.select(doc_key, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("rows"), F.min("owner").alias("owner"))
        .where("rows = 1")
        .groupBy("owner")
        .agg(F.count("*").alias("lone"))
    )
    keyed_sets = rows.where("size > 0").select(
        doc_key, "digest", _max_missing_shingles(similarity).alias("spare")
    )
    doc_stats = keyed_sets.groupBy("owner").agg(
        F.count("*").alias("rows"), F.min("spare").alias("spare")
    )
    pruned_docs = doc_stats.join(singleton_counts, "owner").where(
        "rows = 1 AND lone > spare"
    )
    candidates = skew_safe_join(keyed_sets, pruned_docs, ["owner"], "left_anti")
    candidate_keys = stage(
        candidates.groupBy("digest").agg(F.min("owner").alias("owner"))
    )
    texts = filter_by_batch_keys(
        docs.select("doc_id", "text", _doc_join_key("doc_id")),
        candidate_keys,
        ["owner"],
    )
    sets = (
        _compute_shingle_sets(texts, similarity.width, share=1)
        .where("size > 0")
        .dropDuplicates(["digest"])
    )
    return sets.drop("row_key").withColumn("set_id", F.monotonically_increasing_id())


def _doc_join_key(doc_id: str) -> Column:
    """Return the id as a join key. Mapping null to 0 is safe: rows sharing a key are never pruned."""
    return F.coalesce(doc_id, F.lit(0)).alias("owner")


def _compute_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's prefix (the shared shingles among its rarest) and blocking key (``motto``).

    The blocking key is the minimum hash among shingles about as frequent as the last prefix shingle.
    This excludes both document-specific edits, which are rarer, and boilerplate, which is more
    frequent, so near-duplicates tend to get the same key.
    """
    occurrences = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        occurrences.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    )
    shared_shingles = F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias(
        "shared"
    )
    sorted_sets = (
        skew_safe_join(occurrences, frequencies, ["shingle"], "inner")
        .groupBy("set_id", "size")
        .agg(shared_shingles)
    )
    prefix_length = (
        _max_missing_shingles(similarity) + 1 - F.col("size") + F.size("shared")
    ).cast("int")
    reference_freq = F.col("usual")
    key_candidates = F.filter(
        "shared",
        lambda entry: entry.sets.between(reference_freq / 2, reference_freq * 2),
    )
    frequent_shingles = F.filter(
        "shared", lambda entry: entry.sets >= reference_freq / 2
    )
    return (
        sorted_sets.where(prefix_length > 0)
        .withColumn("usual", F.get("shared", prefix_length - 1).sets)
        .select(
            "set_id",
            F.slice("shared.shingle", 1, prefix_length).alias("prefix"),
            (F.col("size") - F.size("shared")).alias("unshared"),
            (F.col("size") - F.size(frequent_shingles)).alias("edits"),
            F.array_min(key_candidates.shingle).alias("motto"),
        )
    )


def _build_clusters(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a staged table of each set's cluster (``family``) and ``delta`` from the cluster leader.

    An excerpt or a different revision of a heavily duplicated text can be chosen as the leader of
    its copies, which would then be compared pairwise. Large groups of such unmatched sets are
    reclustered while their pair count exceeds the total number of sets. This is only an optimization:
    a set that stays unmatched forms its own cluster, and the index still finds all its matches.
    """
    members = stage(
        _assign_to_leaders(stage(_compute_prefixes(sets, similarity)), sets, similarity)
    )
    # The index never pairs two sets that both exceed this limit on unshared shingles.
    is_pairable = similarity.allows(F.col("unshared"), F.col("size"))
    finalized, num_sets = [], members.count()
    for _ in range(_NEW_ELECTIONS):
        unmatched = members.where(is_pairable & (F.col("family") != F.col("leader")))
        hot_keys = (
            unmatched.groupBy("motto").count().where(F.col("count") > _MAX_STRAYS)
        )
        if (hot_keys.agg(F.sum(F.col("count") ** 2 / 2)).first()[0] or 0) <= num_sets:
            break
        unmatched = stage(skew_safe_join(unmatched, hot_keys, ["motto"], "left_semi"))
        finalized.append(members.join(unmatched, "set_id", "left_anti"))
        required_ids = unmatched.select("set_id").union(
            unmatched.select("leader").distinct()
        )
        sets = stage(filter_by_batch_keys(sets, required_ids, ["set_id"]))
        members = stage(
            _assign_to_leaders(
                stage(_reassign_blocking_keys(unmatched, sets)), sets, similarity
            )
        )
    return (
        stage(reduce(DataFrame.unionByName, finalized, members))
        if finalized
        else members
    )


def _assign_to_leaders(
    prefixes: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each set to the leader of its blocking key, which is the set with the fewest edits.

    A set that doesn't match the leader forms its own cluster.
    """
    leaders = prefixes.groupBy("motto").agg(
        F.min_by("set_id", F.struct("edits", "set_id"))
    )
    leaders = leaders.toDF("motto", "leader").join(
        _as_join_side(sets, "leader"), "leader"
    )
    delta = F.col("difference")
    matches_leader = similarity.allows(
        F.size(delta), F.col("size") + F.size("leader_shingles")
    )
    return (
        skew_safe_join(sets.join(prefixes, "set_id"), leaders, ["motto"])
        .withColumn("difference", _symmetric_difference("shingles", "leader_shingles"))
        .withColumn(
            "family", F.when(matches_leader, F.col("leader")).otherwise(F.col("set_id"))
        )
        .withColumn("delta", F.when(matches_leader, delta).otherwise(F.array()))
        .select(*prefixes.columns, "digest", "size", "leader", "family", "delta")
    )


def _reassign_blocking_keys(unmatched: DataFrame, sets: DataFrame) -> DataFrame:
    """Rekey each unmatched set by its most frequent shingle that the leader lacks.

    The key changes only if more than ``_MAX_STRAYS`` sets with the same key contain that shingle.
    """
    unmatched_sets = unmatched.select("set_id", "motto", "leader").join(
        sets[["set_id", "shingles"]], "set_id"
    )
    candidate_keys = (
        skew_safe_join(unmatched_sets, _as_join_side(sets, "leader"), ["leader"])
        .withColumn("shingle", F.explode(F.array_except("shingles", "leader_shingles")))
        .select("set_id", F.xxhash64("motto", "shingle").alias("choice"))
    )
    frequent_keys = (
        candidate_keys.groupBy("choice").count().where(F.col("count") > _MAX_STRAYS)
    )
    most_frequent_key = F.max_by("choice", F.struct("count", "choice")).alias("choice")
    new_keys = (
        skew_safe_join(candidate_keys, frequent_keys, ["choice"], "inner")
        .groupBy("set_id")
        .agg(most_frequent_key)
    )
    blocking_key = F.coalesce("choice", "motto").alias("motto")
    return unmatched.join(new_keys, "set_id", "left")[
        ["set_id", "prefix", "unshared", "edits", blocking_key]
    ]


def _candidate_families(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find the cluster pairs ``a < b`` that share a prefix shingle and pass the position filter.

    A position is stored as its ``reach``: the largest set size for which the shingles from that
    position onward could still provide enough overlap. Each entry represents its cluster by the
    minimum size and the maximum reach.
    """
    numerator, denominator = similarity.ratio
    suffix_length = F.col("size") - F.col("unshared") - F.col("position")
    max_match_size = integer_divide(
        suffix_length * (numerator + denominator), numerator
    ) - F.col("size")
    entries = stage(
        members.select("*", F.posexplode("prefix").alias("position", "shingle"))
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    # Larger sets probe smaller ones, so an entry whose reach is below its own size is never hit.
    inverted_index = entries.where("reach >= size")
    blocks = inverted_index.groupBy("shingle", "size").agg(
        F.sort_array(F.collect_set("reach"), asc=False).alias("reaches"),
        F.min("family").alias("lowest"),
        F.max("family").alias("highest"),
    )
    probes = entries.toDF("shingle", "probe", "probe_size", "probe_reach")
    eligible_reaches = F.filter("reaches", lambda reach: reach >= F.col("probe_size"))
    lookups = (
        skew_safe_join(probes, blocks, ["shingle"], "inner")
        .where("size <= least(probe_size, probe_reach) AND reaches[0] >= probe_size")
        .where("lowest <> probe OR highest <> probe")
        .select("probe", "shingle", "size", F.explode(eligible_reaches).alias("reach"))
    )
    hits = skew_safe_join(
        lookups, inverted_index, ["shingle", "size", "reach"], "inner"
    ).where("probe <> family")
    pairs = hits.select(F.least("probe", "family"), F.greatest("probe", "family"))
    return pairs.toDF("a", "b").distinct()


def _compare_leaders(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the symmetric difference (``gap``) and match flag (``linked``) of candidate leader pairs.

    By the triangle inequality, two members can match only if their leaders are within three times
    the maximum Jaccard distance. Pruning the other pairs here avoids comparing all members of a large
    cluster with every unrelated set that shares a rare shingle with one of them.
    """
    numerator, denominator = similarity.ratio
    pairs = _candidate_families(members, similarity)
    pairs = skew_safe_join(
        skew_safe_join(pairs, _as_join_side(sets, "a"), ["a"]),
        _as_join_side(sets, "b"),
        ["b"],
    )
    total_size = F.size("a_shingles").cast("long") + F.size("b_shingles")
    intersection_size = F.size(F.array_intersect("a_shingles", "b_shingles")).cast(
        "long"
    )
    close_pairs = pairs.where(
        intersection_size * (3 * numerator - denominator)
        >= total_size * (3 * numerator - 2 * denominator)
    )
    cluster_pairs = close_pairs.withColumn(
        "gap", _symmetric_difference("a_shingles", "b_shingles")
    )
    return cluster_pairs.select(
        "a", "b", "gap", similarity.allows(F.size("gap"), total_size).alias("linked")
    )


def _derive_links(
    cluster_pairs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    per_tile: int | None = None,
) -> DataFrame:
    """Find matching members ``x`` and ``y`` of each cluster pair, tile by tile, using only deltas.

    With ^ denoting the symmetric difference, x ^ y = (x ^ x's leader) ^ gap ^ (y ^ y's leader).
    """
    numerator, denominator = similarity.ratio

    def find_tile_matches(tile: dict) -> Iterator[dict]:
        leader_diff = set(tile["gap"])
        b_members = [
            (y["set_id"], y["size"], set(y["delta"])) for y in tile["b_members"]
        ]
        max_size = max(y[1] for y in b_members)
        max_delta_size = max(len(y[2]) for y in b_members)
        for x in tile["a_members"]:
            b_leader_diff = leader_diff.symmetric_difference(x["delta"])
            if (len(b_leader_diff) - max_delta_size) * (denominator + numerator) > (
                x["size"] + max_size
            ) * (denominator - numerator):
                continue
            for y_id, y_size, y_delta in b_members:
                diff_size = (
                    len(b_leader_diff) + len(y_delta) - 2 * len(b_leader_diff & y_delta)
                )
                total_size = x["size"] + y_size
                is_canonical_pair = tile["a"] != tile["b"] or x["set_id"] < y_id
                if is_canonical_pair and diff_size * (
                    denominator + numerator
                ) <= total_size * (denominator - numerator):
                    jaccard = (total_size - diff_size) / (total_size + diff_size)
                    yield dict(
                        a=tile["a"], b=tile["b"], x=x["set_id"], y=y_id, jaccard=jaccard
                    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 16):
                tiles = batch.slice(start, 16).to_pylist()
                if matches := [
                    pair
                    for tile in tiles
                    for pair in islice(find_tile_matches(tile), per_tile)
                ]:
                    yield pa.RecordBatch.from_pylist(matches)

    members_with_counts = skew_safe_join(
        members, members.groupBy("family").count(), ["family"]
    )
    tile_id = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("count") / _TILE_MEMBERS))
    member_list = F.collect_list(F.struct("set_id", "size", "delta")).alias("members")
    tiles = (
        members_with_counts.groupBy("family", tile_id)
        .agg(member_list)
        .select("family", "members")
    )
    for side in "ab":
        cluster_pairs = skew_safe_join(
            cluster_pairs, tiles.toDF(side, f"{side}_members"), [side], "inner"
        )
    return cluster_pairs.mapInArrow(
        match_batches, "a long, b long, x long, y long, jaccard double"
    )


def _as_join_side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select("set_id", "shingles").toDF(name, f"{name}_shingles")


def _symmetric_difference(left: str, right: str) -> Column:
    return F.concat(F.array_except(left, right), F.array_except(right, left))
