"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

Two lines within edit distance k can be made equal by deleting at most k characters from each (Bocek et al., "Fast
Similarity Search in Large Dictionaries", 2007). Lines are therefore joined on the hashes of their deletion variants,
and the candidate pairs are verified. Such lines also share one of k + 1 segments, so a segment prefilter avoids
generating variants for most lines.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    join_to_documents,
    read_documents,
    select_texts,
    with_replaced_text,
)
from tillhouse.llm.occurrences import map_with_counts, splitmix64
from tillhouse.llm.steps import let, map_rows, settle, settled
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows

WHITESPACE = " \t\n\v\f\r"
# Bit width of a code point. Its position in the line is packed into the higher bits before hashing.
CODE_POINT_BITS = 21


def within_edits(one: str, other: str, bound: int) -> bool:
    """Return whether the Levenshtein distance between two lines is at most ``bound``."""
    if one == other or not bound or abs(len(one) - len(other)) > bound:
        return one == other
    prefix_len = len(commonprefix([one, other]))
    return any(
        within_edits(one[prefix_len + a :], other[prefix_len + b :], bound - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _non_blank_lines(text: str) -> Iterator[tuple[int, str]]:
    return (
        (line_number, line)
        for line_number, line in enumerate(text.split("\n"))
        if line.strip(WHITESPACE)
    )


def _segment_probes(bound: int) -> list[tuple[int, int, int]]:
    """Return (length_diff, segment, shift) probes for the segments of a line ``length_diff`` characters shorter.

    Li et al. show that these shifts are sufficient in "Pass-Join" (2011).
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(bound + 1)
        for segment in range(bound + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= bound - segment
    ]


def _candidate_lines(docs: DataFrame, bound: int) -> DataFrame:
    """Return lines that share a segment with another line. ``sharers`` is the line's highest segment frequency."""
    probes = _segment_probes(bound)
    n_segments = bound + 1

    def hash_segment(line: str, length_diff: int, segment: int, shift: int) -> int:
        length = max(len(line) - length_diff, 0)
        start = length * segment // n_segments + shift
        end = length * (segment + 1) // n_segments + shift
        return xxh3_64_intdigest(
            line[start:end].encode(), length * n_segments + segment
        )

    def build_segment_keys(text: str) -> np.ndarray:
        return np.array(
            [
                hash_segment(line, *probe)
                for _, line in _non_blank_lines(text)
                for probe in probes
            ],
            np.uint64,
        )

    def select_candidates(
        doc_id: int, text: str, _, counts: np.ndarray
    ) -> Iterator[tuple]:
        max_counts = counts.reshape(-1, len(probes)).max(axis=1).tolist()
        return (
            (doc_id, *line, max_count)
            for line, max_count in zip(_non_blank_lines(text), max_counts)
            if max_count > 1
        )

    return map_with_counts(
        select_texts(docs),
        build_segment_keys,
        select_candidates,
        "doc_id long, number int, line string, sharers int",
    )


def _deletion_hashes(
    code_points: np.ndarray, bound: int, start: int, gap_hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the hashes of variants with 1 to ``bound`` further deletions at or after index ``start``.

    A hash is a sum of one term per (character, position), so two cumulative sums cover all single deletions.
    """
    positions = np.arange(len(code_points), dtype=np.uint64) << CODE_POINT_BITS
    unshifted = splitmix64(code_points + positions)
    shifted = splitmix64(code_points + positions - (1 << CODE_POINT_BITS))
    hashes = (
        unshifted.cumsum() - unshifted + shifted.sum(keepdims=True) - shifted.cumsum()
    )
    gap_hashes = gap_hashes + splitmix64(positions)
    yield np.stack([hashes, gap_hashes])[:, start:]
    for position in range(start, len(code_points)) if bound > 1 else ():
        yield from _deletion_hashes(
            np.delete(code_points, position),
            bound - 1,
            position,
            gap_hashes[position : position + 1],
        )


def deletion_variants(line: str, bound: int) -> np.ndarray:
    """Hash all variants with up to ``bound`` deletions. Returns two rows: variant and deleted-position hashes."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    no_gaps = np.zeros(1, np.uint64)
    line_hash = splitmix64(
        code_points + (np.arange(len(code_points), dtype=np.uint64) << CODE_POINT_BITS)
    ).sum(keepdims=True)
    return np.hstack(
        [
            np.stack([line_hash, no_gaps]),
            *(_deletion_hashes(code_points, bound, 0, no_gaps) if bound else ()),
        ]
    )


def _near_duplicate_lines(lines: DataFrame, bound: int) -> DataFrame:
    """Return the lines within ``bound`` edits of an earlier line. Expects distinct lines numbered by ``position``.

    Lines with the same variant and deleted positions are interchangeable as candidates, so only the earliest is
    compared. This keeps the number of candidates per line small, no matter how many similar lines exist.
    """

    def select_shared_variants(
        position: int, line: str, _, counts: np.ndarray
    ) -> Iterator[tuple]:
        return (
            (position, *pair)
            for pair in deletion_variants(line, bound)
            .view(np.int64)
            .T[counts > 1]
            .tolist()
        )

    # Lines produce a variant per character, so they need a smaller block size than whole texts.
    as_texts = lines.selectExpr("position AS doc_id", "line AS text")
    schema = "position long, variant long, gaps long"
    variants = map_with_counts(
        as_texts,
        lambda line: deletion_variants(line, bound)[0],
        select_shared_variants,
        schema,
        block_bytes=1 << 19,
    )
    earliest = variants.groupBy("variant", "gaps").agg(
        F.min("position").alias("partner")
    )
    candidates_by_variant = earliest.groupBy("variant").agg(
        collect_set("partner").alias("partners")
    )
    matched = lookup(
        variants.select("position", "variant").distinct(),
        candidates_by_variant,
        "variant",
    )
    pairs = (
        matched.select("position", explode("partners").alias("partner"))
        .filter("partner < position")
        .distinct()
    )
    pairs = lookup(
        pairs, lines.selectExpr("position AS partner", "line AS earlier"), "partner"
    )
    pairs = lookup(pairs, lines, "position").select(
        "doc_id", "number", "line", "earlier"
    )
    is_near_duplicate = partial(within_edits, bound=bound)
    return map_rows(
        pairs,
        lambda rows: (row[:2] for row in rows if is_near_duplicate(*row[2:])),
        "doc_id long, number int",
    )


@settled
def repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the 0-based numbers of duplicate lines as ``removed_lines``, for each document that has any.

    A line is a duplicate if an earlier input line, ordered by ``doc_id`` and line number, is within ``max_edits``
    single code point edits. Lines are split on line feeds, and blank lines are always kept. A line of n characters has
    about ``n ** max_edits`` variants, so values above 1 are only practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("the edit bound can't be negative")
    candidates = _candidate_lines(docs, max_edits).withColumn(
        "digest", unhex(sha2("line", 256))
    )
    line_key = struct("doc_id", "number")
    digest_stats = candidates.groupBy("digest").agg(
        F.min(line_key).alias("first"), count("*").alias("copies")
    )
    with_stats = settle(
        lookup(candidates.drop("line"), digest_stats, "digest").drop("digest")
    )
    exact_duplicates = with_stats.filter(line_key != col("first")).select(
        "doc_id", "number"
    )
    # A line whose segments are shared only by its exact duplicates has no near-duplicates.
    fuzzy_candidates = with_stats.filter(
        (line_key == col("first")) & expr("sharers != copies")
    ).select("doc_id", "number")
    lines = settle(
        candidates.join(fuzzy_candidates, ["doc_id", "number"], "left_semi").select(
            "doc_id", "number", "line"
        )
    )
    near_duplicates = _near_duplicate_lines(
        number_rows(lines, "doc_id", "number").rows, max_edits
    )
    return (
        exact_duplicates.union(near_duplicates)
        .groupBy("doc_id")
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )


def _deduplicated_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return when(isnull("removed_lines"), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )


def deduplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return each document's ``n_lines``, ``n_removed``, ``removed_lines`` and deduplicated ``text``.

    See :func:`repeated_lines` for the matching rules. Null or empty text counts as one blank line. Rows with a null id
    are dropped, and the rest are deduplicated by id. Empty input returns no rows, and other columns are ignored.
    """
    removed = coalesce("removed_lines", array())
    return join_to_documents(
        select_texts(docs), repeated_lines(docs, max_edits), "left"
    ).select(
        "doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
        _deduplicated_text().alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``docs``, dropping documents that are left with no words as a result."""
    rows = join_to_documents(docs, repeated_lines(docs, max_edits), "left").withColumn(
        "text", _deduplicated_text()
    )
    return with_replaced_text(
        rows.filter(isnull("removed_lines") | col("text").rlike(WORD_PATTERN)),
        col("text"),
    )


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each corpus document after removing the lines within one edit of an earlier line."""
    return deduplicate_lines(read_documents(spark, sf_dir))
