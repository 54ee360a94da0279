"""Remove every passage of a given length in bytes that occurs more than once in the corpus, using a suffix array.

A *window* is any substring of the given length. Most of a corpus can't contain a repeated window and is filtered out
before suffix sorting: each window has a content-defined anchor (its minimizer) and a *seed*, which starts at the anchor
and covers most of the window. Only *candidate regions*, runs of windows with repeated seeds, are kept, and identical
regions are deduplicated and counted. This prefilter never confirms a repeat. All removals come from comparing adjacent
suffixes in :mod:`tillhouse.llm.window_order`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.corpus import join_to_documents, read_documents, select_texts
from tillhouse.llm.occurrences import map_with_counts
from tillhouse.llm.steps import arrow_schema, map_rows, settle, settled
from tillhouse.llm.window_order import (
    ngram_hashes,
    find_repeated_spans,
    sliding_minimum,
)
from tillhouse.operators.joins import lookup

# Leading fraction of a window that is searched for its anchor. Larger values give fewer and shorter seeds.
ANCHOR_FRACTION = 0.225
# Windows per batch in the anchor search. In a run of one repeated character, every window has its own anchor.
ANCHOR_BATCH_SIZE = 4096

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class MinimizerWindows:
    """Anchors each window of ``size`` bytes at its minimizer: the lowest-hashing of its first few n-grams."""

    size: int

    @property
    def choices(self) -> int:
        return math.ceil(self.size * ANCHOR_FRACTION)

    def runs(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions in a text and the number of consecutive windows that share each one."""
        num_windows = len(data) - self.size + 1
        num_candidates = self.choices
        if num_windows < 1:
            return np.empty(0, int), np.empty(0, int)
        ngram_size = min(8, self.size - num_candidates + 1)
        hashes = ngram_hashes(
            data[: num_windows + num_candidates + ngram_size - 2], ngram_size
        )
        min_hashes = sliding_minimum(hashes, num_candidates)
        # The anchor changes when a lower hash enters the search range, or when the current anchor slides out of it.
        anchor_changed = (min_hashes[1:] < min_hashes[:-1]) | (
            min_hashes[:-1] == hashes[: num_windows - 1]
        )
        boundaries = np.concatenate(([True], anchor_changed, [True])).nonzero()[0]
        candidate_hashes = np.ndarray(
            (num_windows, num_candidates),
            hashes.dtype,
            hashes,
            strides=hashes.strides * 2,
        )
        batches = (
            boundaries[:-1][offset : offset + ANCHOR_BATCH_SIZE]
            for offset in range(0, len(boundaries) - 1, ANCHOR_BATCH_SIZE)
        )
        return (
            np.concatenate(
                [batch + candidate_hashes[batch].argmin(axis=1) for batch in batches]
            ),
            boundaries[1:] - boundaries[:-1],
        )

    def seeds(self, data: bytes, anchors: np.ndarray) -> np.ndarray:
        """Hash the seed at each anchor. Identical windows have identical seeds."""
        seed_length = self.size - self.choices + 1
        return np.array(
            [
                xxh3_64_intdigest(data[start : start + seed_length])
                for start in anchors.tolist()
            ],
            np.uint64,
        )

    def covered(self, mask: np.ndarray) -> list[tuple[int, int]]:
        """Return the byte range covered by each run of windows selected by ``mask``."""
        padded = np.concatenate(([False], mask, [False]))
        boundaries = (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()
        return [(start, end - 1 + self.size) for start, end in boundaries]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def _merge_spans_batch(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Merge each row's ``spans`` in one vectorized pass, encoding the row index in the high bits to keep rows separate."""
    row_prefixes = (
        batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
    )
    starts, ends = (
        np.sort(row_prefixes | bounds.to_numpy())
        for bounds in batch["spans"].flatten().flatten()
    )
    after_gap = starts > np.append(-1, ends)[:-1]
    starts = starts[after_gap]
    ends = ends[np.roll(after_gap, -1)]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(batch.num_rows + 1)).astype(
        np.int32
    )
    return pa.record_batch(
        [batch["digest"], pa.ListArray.from_arrays(offsets, spans)], schema=schema
    )


def _structs_to_pairs(structs: list[dict] | None) -> list[tuple[int, int]]:
    return [tuple(struct.values()) for struct in structs or ()]


def _candidate_regions(docs: DataFrame, windows: MinimizerWindows) -> DataFrame:
    """Return the ``data``, ``start`` offset in the document and ``digest`` of each run of windows with repeated seeds."""

    def hash_seeds(text: bytes) -> np.ndarray:
        return windows.seeds(text, windows.runs(text)[0])

    def extract_regions(
        doc_id: int, text: bytes, _, counts: np.ndarray
    ) -> Iterator[tuple]:
        if (counts > 1).any():
            for start, end in windows.covered(
                np.repeat(counts > 1, windows.runs(text)[1])
            ):
                yield doc_id, start, text[start:end], xxh3_128_digest(text[start:end])

    binary_docs = select_texts(docs).withColumn("text", col("text").cast("binary"))
    return map_with_counts(
        binary_docs,
        hash_seeds,
        extract_regions,
        "doc_id long, start long, data binary, digest binary",
    )


@settled
def repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return the byte ``spans`` covered by repeated windows, for each document that has any. Spans may overlap.

    Candidate regions, phrases and windows at block boundaries are compared by their 128-bit hashes.
    """
    if min_bytes < 1:
        raise ValueError("a passage must have at least one byte")
    schema = f"digest binary, spans {SPANS_SCHEMA}"
    output_schema = arrow_schema(schema)

    def merge_spans_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_merge_spans_batch(batch, output_schema) for batch in batches)

    candidates = _candidate_regions(docs, MinimizerWindows(min_bytes))
    deduplicated = candidates.groupBy("digest").agg(
        any_value("data").alias("data"), count("*").alias("copies")
    )
    regions = settle(
        deduplicated.select(monotonically_increasing_id().alias("string"), "*")
    )
    region_spans_agg = collect_list(F.struct("start", "end")).alias("spans")
    region_spans = (
        find_repeated_spans(regions, min_bytes).groupBy("string").agg(region_spans_agg)
    )
    merged_spans = (
        regions.select("string", "digest")
        .join(region_spans, "string")
        .mapInArrow(merge_spans_per_batch, schema)
    )
    occurrences = lookup(
        candidates.selectExpr("doc_id", "start AS first", "digest"),
        merged_spans,
        "digest",
    )
    doc_spans_agg = expr(
        "collect_list(struct(first + start AS start, first + end AS end)) AS spans"
    )
    return (
        occurrences.select("doc_id", "first", inline("spans"))
        .groupBy("doc_id")
        .agg(doc_spans_agg)
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove from each UTF-8 encoded text every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text; matches never cross documents. Returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the ``kept`` bytes, which may contain partial characters.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with a null id are dropped,
    and the rest are deduplicated by id. Empty input produces no rows, and extra columns are ignored.
    """

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, raw_spans in rows:
            spans = _merge_spans(_structs_to_pairs(raw_spans))
            span_pairs = pairwise([(0, 0), *spans, (len(text), len(text))])
            yield doc_id, len(text), spans, b"".join(
                text[start:end] for (_, start), (end, _) in span_pairs
            )

    docs_with_spans = join_to_documents(
        select_texts(docs), repeated_passages(docs, min_bytes), "left"
    )
    schema = f"doc_id long, n_bytes long, spans {SPANS_SCHEMA}, kept binary"
    return map_rows(
        docs_with_spans.select("doc_id", col("text").cast("binary"), "spans"),
        remove_spans,
        schema,
    )


def summarise_removals(deduplicated: DataFrame) -> DataFrame:
    """Return each document's original and removed byte counts, removed span count, and digest of the remaining bytes."""
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def passage_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated passages of 400 bytes or more from the corpus."""
    return summarise_removals(remove_repeated_passages(read_documents(spark, sf_dir)))
