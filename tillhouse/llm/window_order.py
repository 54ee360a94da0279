"""Find duplicate windows in byte strings by sorting suffixes up to the window size and comparing adjacent ones.

Shuffling one row per byte would be too expensive, so the distributed sort runs on a content-defined sample of the
suffixes (the synchronizing set of Kempa and Kociumaka, 2019), and the order of the rest is induced afterwards:

1. A *phrase* is the bytes from one sample to the next, plus enough lookahead to make the phrases prefix-free.
   Phrases are ranked in byte order, so suffixes of the rank sequence sort in the same order as the byte suffixes.
2. The difference-cover algorithm sorts the suffixes of the rank sequence.
3. In each block of that order, adjacent samples are compared byte by byte. Suffixes that start one byte before a
   sample are sorted by that byte and then by the sample's rank, which in turn orders those two bytes before, and so
   on. In each of these orders, equal windows are adjacent.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from xxhash import xxh3_128_digest

from tillhouse.llm.steps import (
    arrow_schema,
    to_record_batches,
    map_rows,
    settle,
    settled,
)
from tillhouse.llm.suffix_array import suffix_array
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import repartition_for_fanout

# This many consecutive phrases cover a window, which bounds the depth of the suffix sort over phrase ranks.
PHRASES_PER_WINDOW = 9
BLOCK_SAMPLES = 8192

_SAMPLES_SCHEMA = "position long, string long, start long, is_copied boolean, before binary, onward binary"
_MATCHES_SCHEMA = "string long, start long, end long, digest binary"


def ngram_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each n-gram of ``width`` bytes. ``width`` must be at most 8."""
    ngrams = (
        np.ndarray(len(data) - width + 1, "<u8", data + bytes(8), strides=(1,))
        << 64 - 8 * width
    )
    ngrams ^= ngrams >> 29
    ngrams *= 0x9E3779B97F4A7C15
    ngrams >>= 32
    return ngrams.astype(np.uint32)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values. Each pass doubles the covered length."""
    covered = 1
    while step := min(covered, length - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class PositionSampler:
    """Sample a position if, among the n-grams at offsets 0 to ``reach``, the first or last has the minimum hash.

    Every window of ``size`` bytes thus has a sample in its first half, at an offset determined only by its content.
    """

    size: int

    @property
    def width(self) -> int:
        return min(8, (self.size + 1) // 2)

    @property
    def reach(self) -> int:
        return (self.size - self.width + 1) // 2

    def samples(self, data: bytes) -> list[int]:
        hashes = ngram_hashes(data, self.width)
        minima = sliding_minimum(hashes, self.reach + 1)
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[self.reach :])
        ).tolist()

    def phrases(self, data: bytes) -> Iterator[bytes]:
        """Yield the bytes from each sample through those that determine the next, or a full window for small gaps."""
        lookahead = self.reach + self.width
        min_gap = math.ceil((self.size - lookahead) / PHRASES_PER_WINDOW)
        for start, next_start in pairwise([*self.samples(data), len(data)]):
            yield data[
                start : (
                    start + self.size
                    if next_start - start < min_gap
                    else next_start + lookahead
                )
            ]


@settled
def _rank_phrases(strings: DataFrame, sampling: PositionSampler) -> DataFrame:
    """Encode the phrase at index ``at`` of each ``string`` as a ``symbol``, its global rank in byte order."""

    def extract_phrases(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (phrase, xxh3_128_digest(phrase))
            for _, data in rows
            for phrase in set(sampling.phrases(data))
        )

    def hash_phrases(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (string_id, list(map(xxh3_128_digest, sampling.phrases(data))))
            for string_id, data in rows
        )

    strings = strings.select("string", "data")
    dictionary = settle(
        map_rows(strings, extract_phrases, "phrase binary, digest binary").distinct()
    )
    # Cast to string: strings also sort bytewise, even with invalid UTF-8, and Spark compares them without copying.
    sorted_phrases = dictionary.withColumn(
        "phrase", col("phrase").cast("string")
    ).orderBy("phrase")
    symbols = number_rows(sorted_phrases.select("digest")).rows.selectExpr(
        "digest", "position AS symbol"
    )
    phrase_digests = map_rows(
        strings, hash_phrases, "string long, digests array<binary>"
    )
    exploded = phrase_digests.select(
        "string", posexplode("digests").alias("at", "digest")
    )
    return lookup(exploded, symbols, "digest").drop("digest")


@settled
def _rank_sampled_suffixes(strings: DataFrame, sampling: PositionSampler) -> DataFrame:
    """For each ``string``, return the ``positions`` of its sampled suffixes in the global suffix order."""
    suffixes = suffix_array(_rank_phrases(strings, sampling), PHRASES_PER_WINDOW)
    return suffixes.groupBy("string").agg(
        expr("sort_array(collect_list(struct(at, position))).position AS positions")
    )


def _extract_sample_contexts(
    strings: pa.RecordBatch, sampling: PositionSampler, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Emit one row per sample, with the bytes since the previous sample (``before``) and its window (``onward``)."""
    sampled = [(data, sampling.samples(data)) for data in strings["data"].to_pylist()]
    left_contexts = (
        data[prev + 1 : start]
        for data, starts in sampled
        for prev, start in pairwise([-1, *starts])
    )
    right_contexts = (
        data[start : start + sampling.size]
        for data, starts in sampled
        for start in starts
    )
    parent_rows = strings.select(["string", "is_copied"]).take(
        strings["positions"].value_parent_indices()
    )
    offsets = pa.array(
        np.fromiter(chain.from_iterable(starts for _, starts in sampled), np.int64)
    )
    sample_columns = (
        strings["positions"].flatten(),
        parent_rows["string"],
        offsets,
        parent_rows["is_copied"],
    )
    for i in range(0, len(offsets), BLOCK_SAMPLES):
        context = (
            pa.array(list(islice(side, BLOCK_SAMPLES)), pa.binary())
            for side in (left_contexts, right_contexts)
        )
        yield pa.record_batch(
            [*(column.slice(i, BLOCK_SAMPLES) for column in sample_columns), *context],
            schema=schema,
        )


def _to_padded_matrix(
    column: pa.ChunkedArray, pad: Callable[[bytes, int], bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte strings as matrix rows, padded to one byte more than the longest, and their original lengths."""
    lengths = pc.binary_length(column).to_numpy()
    buffer = b"".join(map(pad, column.to_numpy(), repeat(int(lengths.max()) + 1)))
    return np.frombuffer(buffer, np.uint8).reshape(len(lengths), -1), lengths


def _common_prefix_lengths(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent rows."""
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def _iter_adjacent_matches(
    left_bytes: np.ndarray, left_lens: np.ndarray, lcp: np.ndarray, size: int
) -> Iterator[tuple]:
    """Induce the order of the suffixes that start before the sorted samples, shifting left one byte at a time.

    Each row of ``left_bytes`` ends with the ``left_lens`` bytes before a sample, and ``lcp`` is that sample's common
    prefix length with the previous one. Yields the ``shift``, the samples whose window at that shift equals an
    adjacent one, and one sample for each window that may also have a match across either block boundary.
    """
    columns = np.ascontiguousarray(left_bytes.T)
    order = np.arange(len(left_lens))
    prefix_ranks = np.zeros(len(left_lens), np.int64)
    for shift in range(left_lens.max() + 1):
        if shift:
            active = (left_lens[order] >= shift).nonzero()[0]
            sort_indices = active[columns[-shift][order[active]].argsort(kind="stable")]
            order = order[sort_indices]
            prefix_keys = prefix_ranks[sort_indices] << 8 | columns[-shift][order]
            prefix_ranks = np.concatenate(
                ([0], prefix_keys[1:] != prefix_keys[:-1])
            ).cumsum()
        sample_run_ids = (lcp < size - shift).cumsum()
        run_ids = sample_run_ids[order]
        matches_prev = np.concatenate(
            (
                [False],
                (prefix_ranks[1:] == prefix_ranks[:-1]) & (run_ids[1:] == run_ids[:-1]),
                [False],
            )
        )
        is_boundary = (run_ids == 0) | (run_ids == sample_run_ids[-1])
        yield shift, order[matches_prev[:-1] | matches_prev[1:]], order[
            is_boundary & ~matches_prev[:-1]
        ]


def _find_block_repeats(block: pa.Table, size: int, schema: pa.Schema) -> pa.Table:
    """Return the spans of a block's repeated windows, plus boundary windows with a ``digest`` to match across blocks."""
    block = block.sort_by("position")
    string_ids, starts, is_copied = (
        block[name].to_numpy() for name in ("string", "start", "is_copied")
    )
    (left_bytes, left_lens), (right_bytes, right_lens) = _to_padded_matrix(
        block["before"], bytes.rjust
    ), _to_padded_matrix(block["onward"], bytes.ljust)
    lcp = _common_prefix_lengths(right_bytes, right_lens)
    # Deduplicate adjacent samples with identical left and right context, since they produce the same windows.
    same_right = lcp == np.maximum(right_lens[1:], right_lens[:-1])
    is_duplicate = (
        same_right
        & (left_lens[1:] == left_lens[:-1])
        & (left_bytes[1:] == left_bytes[:-1]).all(axis=1)
    )
    is_first = np.append(True, ~is_duplicate)
    first_rows = is_first.nonzero()[0]
    left_bytes = left_bytes[is_first]
    left_lens = left_lens[is_first]
    right_lens = right_lens[is_first]
    has_duplicate = (is_copied | np.append(is_duplicate, False))[is_first]
    # Column 1 + shift is the window starting shift bytes before a sample. All windows of a duplicated sample repeat.
    shifts = np.arange(-1, left_lens.max() + 2, dtype=left_lens.dtype)
    is_repeated = (
        has_duplicate[:, None]
        & (shifts <= left_lens[:, None])
        & (shifts >= size - right_lens[:, None])
    )
    boundary_windows = []
    for shift, matched, candidates in _iter_adjacent_matches(
        left_bytes, left_lens, np.append(size, lcp)[is_first], size
    ):
        is_repeated[matched, 1 + shift] = True
        for sample in candidates[right_lens[candidates] >= size - shift].tolist():
            row = first_rows[sample]
            window = (
                left_bytes[sample, left_bytes.shape[1] - shift :].tobytes()
                + right_bytes[row, : size - shift].tobytes()
            )
            boundary_windows.append(
                (
                    string_ids[row],
                    starts[row] - shift,
                    starts[row] - shift + size,
                    xxh3_128_digest(window),
                )
            )
    rows, edges = np.divmod(
        np.flatnonzero(np.diff(is_repeated)[is_first.cumsum() - 1]), len(shifts) - 1
    )
    rows = rows[::2]
    shift_starts = edges[::2]
    shift_ends = edges[1::2]
    spans = (
        string_ids[rows],
        starts[rows] - shift_ends + 1,
        starts[rows] - shift_starts + size,
        pa.nulls(len(rows), pa.binary()),
    )
    return pa.Table.from_batches(
        [
            pa.record_batch(list(spans), schema=schema),
            *to_record_batches(boundary_windows, schema),
        ]
    )


def find_repeated_spans(strings: DataFrame, size: int) -> DataFrame:
    """Return possibly overlapping (``string``, ``start``, ``end``) spans that cover exactly the repeated windows.

    Each row of ``strings`` has a numeric ``string`` id, at least ``size`` bytes of ``data``, and a ``copies`` count.
    """
    sampler = PositionSampler(size)
    samples_schema = arrow_schema(_SAMPLES_SCHEMA)
    matches_schema = arrow_schema(_MATCHES_SCHEMA)

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            _extract_sample_contexts(batch, sampler, samples_schema)
            for batch in batches
        )

    positions = _rank_sampled_suffixes(strings, sampler)
    with_positions = repartition_for_fanout(
        strings.selectExpr("string", "data", "copies > 1 AS is_copied").join(
            positions, "string"
        )
    )
    samples = with_positions.mapInArrow(extract_contexts, _SAMPLES_SCHEMA).selectExpr(
        "*", f"int(position div {BLOCK_SAMPLES}) AS block"
    )
    # Assign blocks to partitions round-robin. Hash partitioning would skew some tasks to several times the mean load.
    blocks = samples.repartitionById(
        int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    )
    matches = settle(
        blocks.groupBy("block").applyInArrow(
            lambda block: _find_block_repeats(block, size, matches_schema),
            _MATCHES_SCHEMA,
        )
    )
    boundary_windows = matches.filter("digest IS NOT NULL")
    cross_block_digests = boundary_windows.groupBy("digest").count().filter("count > 1")
    return (
        matches.filter("digest IS NULL")
        .union(lookup(boundary_windows, cross_block_digests, "digest", "left_semi"))
        .drop("digest")
    )
