"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a grouped prefix join.

With shingles ordered by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the
same size and prefix are grouped, the filters run on group pairs, and only the pairs that pass are expanded to their
members and verified (Bouros et al., "Spatio-Textual Similarity Joins", 2012).

Thousands of near-duplicates would produce millions of mostly redundant edges. To avoid this, a first pass compares each
group only with the most central group for each of its prefix shingles, and the full join skips pairs that are already
connected. Similar texts below the threshold, such as form letters, are pruned with compact bitmaps before their full
shingle sets are joined in (Sandes et al., "Bitmap Filter", 2020).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    reverse,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.corpus import join_to_documents, read_documents, select_texts
from tillhouse.llm.occurrences import map_with_counts, run_starts
from tillhouse.llm.steps import tiled_join, settle, settled
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup

# A set's bitmap has 2^10 bits.
BITMAP_BITS = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of ``width``-word shingles have a Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of the ASCII-lowercased text.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes[: max(len(word_hashes) - width + 1, 1)]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (shingles ^ shingles >> 29) * 0x9E3779B97F4A7C15 + word_hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles)
    return shingles[run_starts(shingles)]


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Flip one bit per shingle, so the Hamming distance of two bitmaps is a lower bound on the differing shingles."""
    flips = np.bincount(
        (shingles >> 64 - BITMAP_BITS).view(np.int64), minlength=1 << BITMAP_BITS
    )
    return np.packbits(flips & 1).view(np.int64)


def _build_prefix_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set ``size``, plus ``prefix``, ``shingles``, ``bitmap`` and ``digest`` if it can match.

    Shingles unique to a document sort first and cannot match, so they count toward the prefix length but are not
    stored. ``centrality`` is the mean shingle frequency over the full prefix; among near-duplicates, the original
    scores highest.
    """
    width = similarity.width
    threshold = Fraction(*similarity.ratio)

    def build_features(
        doc_id: int, _, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        size = len(shingles)
        n_unshared = np.count_nonzero(counts == 1)
        prefix_length = min(size - math.ceil(threshold * size) + 1, size)
        if n_unshared >= prefix_length:
            yield doc_id, size, None, None, None, None, None
        else:
            signed_hashes = shingles.view(np.int64)
            prefix_indices = np.argsort(counts, kind="stable")[:prefix_length]
            prefix = signed_hashes[prefix_indices[n_unshared:]]
            centrality = counts[prefix_indices].mean()
            yield doc_id, size, prefix, centrality, signed_hashes, _bitmap(
                shingles
            ), xxh3_128_digest(signed_hashes.tobytes())

    rows = select_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = """doc_id long, size long, prefix array<long>, centrality double, shingles array<long>,
        bitmap array<long>, digest binary"""
    return map_with_counts(
        rows, lambda text: shingle_hashes(text, width), build_features, schema
    )


def _postings(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each group's prefix into one row per ``token``, with its ``reach``.

    ``reach`` is the size of the largest set that can match a group member if this is their first shared token.
    """
    numerator, denominator = similarity.ratio
    remaining_sql = (
        f"({numerator} * size + {denominator - 1}) div {denominator} + place"
    )
    tokens = groups.select("*", posexplode(reverse("prefix")).alias("place", "token"))
    max_match_size = expr(
        f"({remaining_sql}) * {numerator + denominator} div {numerator} - size"
    )
    return tokens.withColumn("reach", max_match_size).drop("prefix", "place")


def _passes_position_filter() -> Column:
    return expr("other_size <= reach AND size <= other_reach")


def _leader_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with its own group's leader and the leader of the most central group for each prefix token."""
    members = members.withColumn("group", xxhash64("size", "prefix"))
    leader_aggs = F.min("doc_id").alias("leader"), F.max("centrality").alias(
        "centrality"
    )
    groups = settle(members.groupBy("group", "size", "prefix").agg(*leader_aggs))
    postings = _postings(groups, similarity)
    centre_sql = "max(struct(centrality, leader AS other, size AS other_size, reach AS other_reach)) AS centre"
    centres = (
        postings.groupBy("token").agg(expr(centre_sql)).select("token", "centre.*")
    )
    central_leaders = (
        lookup(postings.drop("centrality"), centres, "token")
        .filter(_passes_position_filter())
        .select("group", "other")
    )
    candidate_leaders = central_leaders.union(
        groups.select("group", "leader")
    ).distinct()
    with_leaders = lookup(
        members,
        candidate_leaders.groupBy("group").agg(collect_list("other").alias("others")),
        "group",
    )
    exploded = with_leaders.select("doc_id", explode("others").alias("leader"))
    pairs = exploded.selectExpr(
        "least(doc_id, leader) AS one", "greatest(doc_id, leader) AS other"
    )
    return pairs.filter("one != other").distinct()


def _remaining_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all pairs of sets in different components whose groups pass the prefix, length and position filters.

    Groups are joined to per-component aggregates first, so groups in the same component are never paired.
    """
    members = members.withColumn("group", xxhash64("size", "prefix", "component"))
    postings = _postings(
        members.select("group", "component", "size", "prefix").distinct(), similarity
    )
    cross_component_tokens = (
        postings.groupBy("token")
        .agg(expr("min(component) < max(component) AS bridges"))
        .filter("bridges")
    )
    postings = settle(lookup(postings, cross_component_tokens, "token", "left_semi"))
    # The smaller set in a matching pair must have reach >= size.
    smaller_side = postings.filter("reach >= size").selectExpr(
        "token",
        "component AS other_component",
        "group AS other_group",
        "size AS other_size",
        "reach AS other_reach",
    )
    bound_aggs = F.min("other_size").alias("other_size"), F.max("other_reach").alias(
        "other_reach"
    )
    is_canonical_order = expr(
        "if(other_size = size, other_component < component, other_size < size)"
    )
    is_candidate = (
        expr("other_component != component")
        & is_canonical_order
        & _passes_position_filter()
    )
    candidates = tiled_join(
        postings,
        smaller_side.groupBy("token", "other_component").agg(*bound_aggs),
        "token",
    ).filter(is_candidate)
    candidates = tiled_join(
        candidates.drop("other_size", "other_reach"),
        smaller_side,
        "token",
        "other_component",
    ).filter(is_candidate)
    group_pairs = settle(candidates.select("group", "other_group").distinct())
    left_expanded = tiled_join(
        group_pairs, members.selectExpr("group", "doc_id AS one"), "group"
    )
    doc_pairs = tiled_join(
        left_expanded,
        members.selectExpr("group AS other_group", "doc_id AS other"),
        "other_group",
    )
    return doc_pairs.select("one", "other")


def _filter_by_bitmap(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose bitmap Hamming distance is small enough to allow a match."""
    numerator, denominator = similarity.ratio
    for side in ("one", "other"):
        pairs = lookup(
            pairs,
            sets.selectExpr(f"doc_id AS {side}", f"struct(size, bitmap) AS {side}_set"),
            side,
        )
    hamming_sql = " + ".join(
        f"bit_count(one_set.bitmap[{i}] ^ other_set.bitmap[{i}])"
        for i in range(1 << BITMAP_BITS - 6)
    )
    bound_sql = f"{denominator - numerator} * (one_set.size + other_set.size)"
    return pairs.filter(
        f"{numerator + denominator}L * ({hamming_sql}) <= {bound_sql}"
    ).select("one", "other")


def _remaining_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return _verified(
        _filter_by_bitmap(
            _remaining_candidate_pairs(members, similarity), sets, similarity
        ),
        sets,
        similarity,
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``jaccard`` similarity."""
    numerator, denominator = similarity.ratio
    for side in ("one", "other"):
        pairs = lookup(
            pairs, sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set"), side
        )
    size_exprs = (
        "size(array_intersect(one_set, other_set)) AS shared",
        "bigint(size(one_set)) + size(other_set) AS both",
    )
    edges = pairs.selectExpr("one", "other", *size_exprs).filter(
        f"{numerator + denominator} * bigint(shared) >= {numerator} * both"
    )
    return edges.selectExpr("one", "other", "shared / (both - shared) AS jaccard")


def _merge_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the lowest component id reachable through ``edges``."""
    component_mapping = connected_components(settle(edges)).toDF("component", "lowest")
    joined = lookup(rows, component_mapping, "component", "left")
    return joined.withColumn("component", coalesce("lowest", "component")).drop(
        "lowest"
    )


def _distinct_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, keeping the lowest ``doc_id``, and assign each set its own component."""
    deduplicated = sets.groupBy("digest", "size", "prefix", "centrality").agg(
        F.min("doc_id").alias("doc_id")
    )
    return settle(deduplicated).withColumn("component", col("doc_id"))


@settled
def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    There are no false negatives, and the threshold is inclusive. Shingles are compared by 64-bit hash. Null texts and
    texts without words match nothing. Rows with a null id are dropped, and the rest are deduplicated by id. Empty
    input returns no rows, and other columns are ignored.
    """
    features = _build_prefix_sets(docs, similarity)
    sets = features.filter("digest IS NOT NULL")
    members = _distinct_sets(sets)
    leader_edges = _verified(
        _leader_candidate_pairs(members, similarity), sets, similarity
    )
    members = settle(_merge_components(members, leader_edges.select("one", "other")))
    edges = _remaining_edges(members, sets, similarity)
    for side in ("one", "other"):
        edges = lookup(
            edges,
            members.selectExpr(f"doc_id AS {side}", f"component AS {side}_component"),
            side,
        )
    clusters = _merge_components(
        members.select("digest", "component"),
        edges.select("one_component", "other_component"),
    )
    clustered = lookup(
        sets.select("doc_id", "size", "digest"), clusters, "digest"
    ).drop("digest")
    singletons = features.filter("digest IS NULL").select("doc_id", "size", "doc_id")
    return clustered.union(singletons).toDF("doc_id", "n_shingles", "component_id")


@settled
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matches (``one``, ``other``, ``jaccard``) between distinct sets, each keyed by its lowest ``doc_id``.

    Unlike :func:`near_duplicate_classes`, this is quadratic in cluster size. Nulls, empty and very long texts,
    duplicate rows, empty input and other columns are handled as in that function.
    """
    sets = _build_prefix_sets(docs, similarity).filter("digest IS NOT NULL")
    edges = _remaining_edges(_distinct_sets(sets), sets, similarity)
    return edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other", "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that have the lowest id in their cluster, unchanged."""
    canonical_ids = (
        near_duplicate_classes(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return join_to_documents(docs, canonical_ids, "left_semi").select("document.*")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each corpus document's cluster, using four-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_classes(
        read_documents(spark, sf_dir), SimilarityConfig(4, 0.85)
    )
