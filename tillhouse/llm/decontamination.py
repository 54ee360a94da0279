"""Detect benchmark passages in training documents, and remove those passages or the documents that contain them.

The benchmark's word windows (n-grams) are broadcast to the executors as a hash set. Every document window is looked up
in that set, and each hit is verified word by word to rule out hash collisions. Documents are never shuffled.

A benchmark that is too large for one broadcast is split into blocks, and the documents are scanned once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    struct,
    substr,
    when,
    zip_with,
)

from tillhouse.llm.corpus import (
    read_benchmark,
    read_documents,
    text_or_empty,
    with_replaced_text,
)
from tillhouse.llm.occurrences import run_starts, splitmix64
from tillhouse.llm.steps import let, settle, share
from tillhouse.llm.terms import (
    Terms,
    split_into_blocks,
    expand_ranges,
    iter_term_slices,
)

FINDINGS_SCHEMA = (
    "struct<n_words: long, spans: array<struct<word: long, n_words: long, start: long, end: long>>,"
    " item_ids: array<string>>"
)
# Minimum slots per hash in the prefilter table, which rejects most non-matching windows.
SLOTS_PER_HASH = 8


@dataclass(frozen=True)
class OverlapConfig:
    """N-gram overlap settings. A window is ``width`` consecutive words of an item, or the whole item if it is shorter.

    Each broadcast covers ``block_bytes`` of item text and uses about six times that much memory.
    """

    width: int = 10
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a window needs at least one word")


def window_hashes(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + word_ids[starts + offset].astype(np.uint64))
    return hashes


class WindowSet:
    """A hash index of fixed-``width`` windows over the word ids of benchmark items."""

    def __init__(self, word_ids: np.ndarray, starts: np.ndarray, width: int):
        hashes = window_hashes(word_ids, starts, width)
        order = np.argsort(hashes)
        self.words = word_ids
        self.width = width
        self.hashes = hashes[order]
        self.starts = starts[order].astype(np.int32)
        self.mask = (1 << (len(hashes) * SLOTS_PER_HASH).bit_length()) - 1
        self.taken = np.zeros(self.mask + 1, bool)
        self.taken[hashes & self.mask] = True

    def probe(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the start position and the range of matching entries for each window whose hash is in the set."""
        hashes = window_hashes(word_ids, starts, self.width)
        is_candidate = self.taken[hashes & self.mask]
        first, stop = (
            np.searchsorted(self.hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        return np.column_stack((starts[is_candidate], first, stop))[first < stop]

    def verify(self, window: np.ndarray, first: int, stop: int) -> np.ndarray:
        """Return the start positions of the entries in ``[first, stop)`` that match ``window`` exactly."""
        starts = self.starts[first:stop]
        return starts[
            (self.words[starts[:, None] + np.arange(self.width)] == window).all(axis=1)
        ]


class BenchmarkIndex:
    """An index of all windows in one block of benchmark items."""

    def __init__(self, items: pa.Table, width: int):
        terms = Terms.of(items["text"].to_pylist())
        self.item_ids = items["item_id"].to_pylist()
        self.bounds = terms.bounds
        self.vocabulary = terms.values.unique()
        word_ids = terms.numbered(self.vocabulary)
        lengths = np.diff(terms.bounds)
        widths = np.minimum(lengths, width)
        self.sets = [
            WindowSet(
                word_ids,
                expand_ranges(
                    terms.bounds[:-1][widths == n], lengths[widths == n] - n + 1
                ),
                n,
            )
            for n in np.unique(widths[widths > 0]).tolist()
        ]

    def occurrences(self, terms: Terms) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, word offset, window width, item ids) for each verified window match."""
        word_ids = terms.numbered(self.vocabulary)
        # A window cannot cross a text boundary or contain an out-of-vocabulary word.
        positions = np.arange(len(word_ids))
        stops = np.where(word_ids < 0, positions, terms.bounds[terms.owners + 1])
        max_widths = np.minimum.accumulate(stops[::-1])[::-1] - positions
        for window_set in self.sets:
            match_cache = {}
            for start, *entry_range in window_set.probe(
                word_ids, np.flatnonzero(max_widths >= window_set.width)
            ).tolist():
                window = word_ids[start : start + window_set.width]
                if (key := window.tobytes()) not in match_cache:
                    item_indices = (
                        np.searchsorted(
                            self.bounds,
                            window_set.verify(window, *entry_range),
                            "right",
                        )
                        - 1
                    )
                    match_cache[key] = frozenset(
                        self.item_ids[item_idx] for item_idx in item_indices.tolist()
                    )
                if match_cache[key]:
                    text_idx = int(terms.owners[start])
                    yield text_idx, start - int(
                        terms.bounds[text_idx]
                    ), window_set.width, match_cache[key]


def _contaminated_spans(
    terms: Terms, text: int, windows: list[tuple[int, int]]
) -> list[tuple]:
    """Merge a text's overlapping or adjacent windows into spans with word and byte offsets."""
    if not windows:
        return []
    window_starts, widths = np.array(sorted(windows)).T
    max_ends = np.maximum.accumulate(window_starts + widths)
    group_starts = run_starts(np.cumsum(window_starts > np.append(-1, max_ends[:-1])))
    starts = window_starts[group_starts]
    ends = np.maximum.reduceat(max_ends, group_starts)
    base = terms.bounds[text]
    return list(
        zip(
            starts,
            ends - starts,
            terms.starts[base + starts],
            terms.ends[base + ends - 1],
        )
    )


def _accumulate_findings(index: Broadcast, text: Column, earlier: Column) -> Column:
    """Scan ``text`` against the current block and merge the matches with the findings from earlier blocks."""

    @arrow_udf(FINDINGS_SCHEMA)
    def scan(texts: pa.Array, findings: pa.Array) -> pa.Array:
        results = []
        for rows, terms in iter_term_slices(texts):
            prior_findings = findings[rows].to_pylist()
            windows = [
                [(span["word"], span["n_words"]) for span in row["spans"]]
                for row in prior_findings
            ]
            id_sets = [{frozenset(row["item_ids"])} for row in prior_findings]
            for row, word_offset, width, item_ids in index.value.occurrences(terms):
                windows[row].append((word_offset, width))
                id_sets[row].add(item_ids)
            for row, n_words in enumerate(np.diff(terms.bounds).tolist()):
                results.append(
                    (
                        n_words,
                        _contaminated_spans(terms, row, windows[row]),
                        sorted(set().union(*id_sets[row]) - {None}),
                    )
                )
        return pa.array(results, findings.type)

    return scan(text.cast("binary"), earlier)


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Scan against every benchmark block, returning each row as a ``document`` struct with findings in ``found``."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    empty_findings = expr("struct(0, array(), array())").cast(FINDINGS_SCHEMA)
    df = docs.select(struct("*").alias("document"), empty_findings.alias("found"))
    index = None
    for block in split_into_blocks(items, config.block_bytes):
        if index:
            df = settle(df)
            index.destroy()
        index = share(docs.sparkSession, BenchmarkIndex(block.toArrow(), config.width))
        df = df.withColumn(
            "found",
            _accumulate_findings(index, text_or_empty("document.text"), col("found")),
        )
    return df


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``spans`` matching benchmark windows, and their ``item_ids``.

    A span is a maximal run of matched words, given by its first ``word``, ``n_words``, and ``start`` and ``end`` UTF-8
    byte offsets. Item ids are returned as sorted strings. Matching ignores ASCII case, punctuation and whitespace.

    Null or empty text has no words, in both documents and items, and long text is never truncated. Every row gets a
    result, including duplicates and rows with a null id. Items that share an id are all searched for and reported
    once; items with a null id are searched for but omitted from ``item_ids``. Empty ``docs`` yields no rows, and an
    empty benchmark yields no spans. Other columns are ignored.
    """
    return _scan_documents(docs, benchmark, config).selectExpr(
        "bigint(document.doc_id) AS doc_id", "found.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a span, leaving the rest unchanged."""
    return (
        _scan_documents(docs, benchmark, config)
        .filter("size(found.spans) = 0")
        .select("document.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, keeping all rows. Null text stays null."""
    clean_starts = array_prepend("found.spans.end", 0)
    clean_ends = col("found.spans.start")

    def concat_clean_segments(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substr(
                data,
                (start + 1).cast("int"),
                (coalesce(end, length(data)) - start).cast("int"),
            )

        return when(
            data.isNotNull(),
            array_join(
                zip_with(clean_starts, clean_ends, slice_bytes).cast("array<string>"),
                "",
            ),
        )

    data = col("document.text").cast("string").cast("binary")
    return with_replaced_text(
        _scan_documents(docs, benchmark, config), let(data, concat_clean_segments)
    )


def summarise_contamination(findings: DataFrame) -> DataFrame:
    """Return each document's total and contaminated word counts, plus the count and digest of matched item ids."""
    return findings.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans.n_words, 0L, (hit, more) -> hit + more) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each corpus document's 10-gram overlap with the benchmark."""
    return summarise_contamination(
        find_contamination(read_documents(spark, sf_dir), read_benchmark(spark, sf_dir))
    )
