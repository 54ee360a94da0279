"""Pack tokenized documents into training sequences using online sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It keeps partially
filled bins evenly distributed across fill levels, so that most documents can be placed in a bin they fill exactly.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    crc32,
    expr,
    octet_length,
    sort_array,
    struct,
)

from tillhouse.llm.corpus import read_documents, select_texts
from tillhouse.llm.encoding import encode_rows, broadcast_tokenizer
from tillhouse.llm.steps import map_rows

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, copy long"

# Number of low bits in a sequence id that hold its index within the shard. The high bits hold the shard id.
SEQUENCE_BITS = 32


class SumOfSquaresPacker:
    """Packs items one at a time into bins of size ``capacity``. Each new bin takes the next id from ``bin_ids``."""

    def __init__(self, capacity: int, bin_ids: Iterator[int] | None = None):
        self.capacity = capacity
        # Number of bins at each fill level, excluding empty and full bins.
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows = defaultdict(list)
        self._unused = bin_ids or count()

    def _best_level(self, size: int) -> int:
        """Return the highest fill level where adding the item minimizes the sum of squared counts; 0 opens a new bin."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - size + 1])[::-1], 0
        )
        old_level_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_level_delta = np.where(
            levels + size < self.capacity, 1 + 2 * self.counts[levels + size], 0
        )
        return int(levels[np.argmin(old_level_delta + new_level_delta)])

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        level = self._best_level(size) if size < self.capacity else 0
        if level:
            bin_id = self._windows[level].pop()
            self.counts[level] -= 1
        else:
            bin_id = next(self._unused)
        if level + size < self.capacity:
            self._windows[level + size].append(bin_id)
            self.counts[level + size] += 1
        return bin_id, level


def _pack_shard(
    shard_id: int, documents: Iterable[tuple], capacity: int, eos_id: int, epochs: int
) -> Iterator[tuple]:
    sequence_ids = count(shard_id << SEQUENCE_BITS)
    packers = [SumOfSquaresPacker(capacity, sequence_ids) for _ in range(epochs)]
    # Rows with a null id are spread across all shards, so each shard starts their copy numbers at a different offset.
    copy_counts = Counter({None: shard_id << SEQUENCE_BITS})
    for _, doc_id, tokens in documents:
        token_ids = np.array([*tokens, eos_id], "<u4")
        packer = packers[copy_counts[doc_id] % epochs]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), chunk.tobytes(), len(
                token_ids
            ), *packer.place(len(chunk)), copy_counts[doc_id]
        copy_counts[doc_id] += 1


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
    docs_per_shard: int = 8192,
    epochs: int = 1,
) -> DataFrame:
    """Tokenize every row, append ``eos_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full sequences and a remainder. Each chunk is a row with its
    ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, its
    ``sequence_id`` and its ``offset`` in that sequence. Documents are sharded by a hash of their id. Each shard is
    sorted longest text first, so short texts fill the remaining gaps and the result is independent of input
    partitioning and task retries. Up to ``epochs`` rows with the same id are guaranteed not to share a sequence.

    Null or empty text becomes the single token ``eos_id``. Rows with duplicate or null ids are all packed and are
    distinguished by ``copy``. Empty input produces no chunks, and extra columns are ignored.
    """
    if min(capacity, epochs) < 1:
        raise ValueError(
            "a sequence must hold at least one token, and there must be at least one epoch"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    num_shards = max(1, math.ceil(docs.count() / docs_per_shard))
    shard = expr(
        f"int(pmod(xxhash64(coalesce(doc_id, xxhash64(text))), {num_shards})) AS shard"
    )
    sharded = (
        select_texts(docs)
        .select(shard, "doc_id", "text")
        .repartitionById(num_shards, "shard")
    )

    def pack_partition(rows):
        for shard_id, documents in groupby(encode_rows(rows, tokenizer), itemgetter(0)):
            yield from _pack_shard(shard_id, documents, capacity, eos_id, epochs)

    return map_rows(
        sharded.sortWithinPartitions(octet_length("text").desc(), "doc_id", "text"),
        pack_partition,
        PIECES_SCHEMA,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks into ``ids``, with ``offsets`` marking the document boundaries."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's ``ids`` with their checksum, ``ids_crc32``."""
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing the corpus into sequences of 2,048 tokens."""
    return with_checksums(pack_documents(read_documents(spark, sf_dir)))
