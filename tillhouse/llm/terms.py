"""Vectorized tokenization, and splitting of benchmark items into blocks small enough to broadcast.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tillhouse.llm.steps import settle, with_prefix_sums

# Maps each UTF-8 byte to its case-folded value, or to 0 if it is a delimiter.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Approximate number of bytes a task tokenizes at a time.
SLICE_BYTES = 2 << 20
# Per-item size overhead in a block, and the number of buckets used for the prefix sum of item sizes.
ITEM_BYTES, BANDS = 32, 1024


class Terms(NamedTuple):
    """The flattened terms of a batch of texts. The terms of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    # Per term: the index of its source text and its byte range within that text.
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Terms":
        joined = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(CASE_FOLD_TABLE), np.uint8
        )
        in_term = joined != 0
        starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
        buffers = (
            None,
            pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
            pa.py_buffer(joined[in_term]),
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(starts, text_starts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        offsets = text_starts[text_indices]
        return cls(values, bounds, text_indices, starts - offsets, ends - offsets)

    def numbered(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's vocabulary index, or -1 if it is missing. Terms are compared by value, not by hash."""
        return pc.index_in(self.values, value_set=vocabulary).fill_null(-1).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_term_slices(texts: pa.Array) -> Iterator[tuple[slice, Terms]]:
    """Tokenize a batch of binary texts a few megabytes at a time, yielding each row slice and its terms."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield row_slice, Terms.of(texts[row_slice].to_pylist())


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split (``item_id``, ``text``) rows into one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    bucket = pmod(xxhash64("item_id", "text"), lit(BANDS))
    item_size = octet_length("text") + ITEM_BYTES
    with_offsets = with_prefix_sums(
        items, bucket, ["item_id", "text"], before=item_size
    )
    assigned = settle(
        with_offsets.selectExpr(
            "item_id", "binary(text) AS text", f"before div {block_bytes} AS block"
        )
    )
    block_ids = sorted(
        block_id for (block_id,) in assigned.select("block").distinct().collect()
    )
    return [
        assigned.filter(col("block") == block_id).drop("block")
        for block_id in block_ids or [0]
    ]
