"""Compute the corpus-wide occurrence count of each document's hashed keys.

A corpus has about as many shingles as words, too many to shuffle as one row each. Instead, documents are hash
partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends them, as arrays of short
fingerprints (tags), to buckets, which sum the counts and reply only for repeated keys. Blocks and buckets grow in
number with the corpus, not in size.

With an all-to-all exchange, the message count would grow quadratically with the corpus until each held a single key.
Messages are therefore routed through a butterfly network: each node sends to a bounded number of others, which
aggregate and forward the counts, and replies follow the reverse path. As a result, hot keys cause no skew, and a unique
key costs a few bytes per hop.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.steps import arrow_schema, to_record_batches, settle, tuples_of

# Maximum number of receivers per node. With 4 MB blocks, one hop handles 4 GB, two 4 TB and three 4 PB.
FAN_OUT = 1024
# Per-row overhead added to the text length when sizing blocks.
ROW_BYTES = 64
TAG_MASK = (1 << 32) - 1
MAX_COUNT = (1 << 31) - 1

Text = str | bytes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, using the constants of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def _key_addresses(keys: list[np.ndarray], num_buckets: int) -> np.ndarray:
    """Encode each key as an address, with its bucket in the high 32 bits and its tag in the low 32 bits."""
    all_keys = np.concatenate(keys)
    return ((all_keys >> 32) % num_buckets << 32 | all_keys & TAG_MASK).astype(np.int64)


@dataclass(frozen=True)
class Hop:
    """One routing stage. Node ids are in base ``radix``, and the hop sets the digit at ``place`` to the target bucket's."""

    radix: int
    place: int

    @classmethod
    def first(cls, num_blocks: int, fan_out: int) -> "Hop":
        """Return the first hop of the shortest route with at least ``num_blocks`` nodes."""
        if fan_out < 2:
            raise ValueError("a node must be able to write to two others")
        num_hops = next(
            num_hops for num_hops in count(1) if fan_out**num_hops >= num_blocks
        )
        radix = next(radix for radix in count(1) if radix**num_hops >= num_blocks)
        return cls(radix, radix ** (num_hops - 1))

    @property
    def is_last(self) -> bool:
        return self.place == 1

    @property
    def onward(self) -> "Hop":
        return Hop(self.radix, self.place // self.radix)

    @property
    def schema(self) -> str:
        """The message schema. ``rests`` holds the digits of each key's bucket that the receiver id doesn't determine."""
        remainders_field = "" if self.is_last else ", rests array<int>"
        return f"sender int, receiver int, tags array<int>, counts array<int>{remainders_field}"

    def pack(
        self, senders: np.ndarray | int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one message per run of entries with the same sender and receiver."""
        senders = np.broadcast_to(senders, addresses.shape)
        remainders = (addresses >> 32) % self.place
        receivers = (addresses >> 32) - remainders + senders % self.place
        starts = run_starts(senders << 32 | receivers)
        offsets = np.append(starts, len(addresses)).astype(np.int32)
        entries = {"tags": addresses, "counts": counts} | (
            {} if self.is_last else {"rests": remainders}
        )
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for name, values in entries.items()
        }
        endpoints = {
            "sender": senders[starts].astype(np.int32),
            "receiver": receivers[starts].astype(np.int32),
        }
        return pa.table(endpoints | list_columns)

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sender, address and count of every entry in the messages."""

        def flatten_column(name: str) -> np.ndarray:
            return messages[name].combine_chunks().flatten().to_numpy()

        lengths = messages["tags"].combine_chunks().value_lengths()
        senders, buckets = np.array(
            [messages["sender"], messages["receiver"]], np.int64
        ).repeat(lengths, axis=1)
        if not self.is_last:
            buckets += flatten_column("rests") - buckets % self.place
        return (
            senders,
            buckets << 32 | flatten_column("tags").view(np.uint32),
            flatten_column("counts"),
        )

    def totals(self, addresses: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each address's count in the replies to one sender. Replies omit unique keys, so the default is 1."""
        if not replies.num_rows:
            return np.ones(len(addresses), np.int32)
        _, repeated_addresses, totals = self.unpack(replies.sort_by("receiver"))
        indices = np.minimum(
            np.searchsorted(repeated_addresses, addresses), len(repeated_addresses) - 1
        )
        return np.where(repeated_addresses[indices] == addresses, totals[indices], 1)


def _sum_by_address(
    addresses: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct addresses, their total counts, and each entry's index into them."""
    distinct, inverse = np.unique(addresses, return_inverse=True)
    return distinct, np.minimum(np.bincount(inverse, counts), MAX_COUNT), inverse


def _count_block_keys(
    key_fn: Callable, hop: Hop, num_nodes: int, block: pa.Table
) -> pa.Table:
    keys = [key_fn(text) for _, text, _ in tuples_of(block)]
    return hop.pack(
        block["block"][0].as_py(),
        *np.unique(_key_addresses(keys, num_nodes), return_counts=True),
    )


def _forward_counts(hop: Hop, received: pa.Table) -> pa.Table:
    addresses, totals, _ = _sum_by_address(*hop.unpack(received)[1:])
    return hop.onward.pack(received["receiver"][0].as_py(), addresses, totals)


def _reply_with_totals(
    hop: Hop, received: pa.Table, next_hop_replies: pa.Table | None = None
) -> pa.Table:
    """Reply to senders with the totals of their repeated keys, summed at the last hop and relayed by earlier hops."""
    senders, addresses, counts = hop.unpack(received)
    totals = (
        np.take(*_sum_by_address(addresses, counts)[1:])
        if hop.is_last
        else hop.onward.totals(addresses, next_hop_replies)
    )
    return hop.pack(*(column[totals > 1] for column in (senders, addresses, totals)))


def _attach_counts(
    key_fn: Callable, hop: Hop, num_nodes: int, block: pa.Table, replies: pa.Table
) -> Iterable[tuple]:
    """Return ``(doc_id, text, keys, counts)`` for each document in a block."""
    ids, texts, _ = zip(*tuples_of(block))
    keys = list(map(key_fn, texts))
    counts = hop.totals(_key_addresses(keys, num_nodes), replies)
    return zip(ids, texts, keys, np.split(counts, np.cumsum(list(map(len, keys)))))


def _partition_round_robin(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning so few groups would cause heavy skew."""
    return df.repartitionById(
        min(num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        group_col,
    )


def _route_messages(messages: DataFrame, hop: Hop, num_nodes: int) -> DataFrame:
    """Route messages through the remaining hops and return the replies, partitioned by sender."""
    by_receiver = _partition_round_robin(messages, "receiver", num_nodes).groupBy(
        "receiver"
    )
    if hop.is_last:
        replies = by_receiver.applyInArrow(
            lambda received: _reply_with_totals(hop, received), hop.schema
        )
    else:
        forwarded = by_receiver.applyInArrow(
            lambda received: _forward_counts(hop, received), hop.onward.schema
        )
        cogrouped = by_receiver.cogroup(
            _route_messages(forwarded, hop.onward, num_nodes).groupBy("sender")
        )
        replies = cogrouped.applyInArrow(
            lambda received, next_hop_replies: _reply_with_totals(
                hop, received, next_hop_replies
            ),
            hop.schema,
        )
    return _partition_round_robin(replies, "sender", num_nodes)


def map_with_counts(
    docs: DataFrame,
    key_fn: Callable[[Text], np.ndarray],
    map_fn: Callable[[int, Text, np.ndarray, np.ndarray], Iterable[tuple]],
    schema: str,
    block_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``map_fn(doc_id, text, keys, counts)`` to each row of ``doc_id`` and ``text``, and materialize the output.

    ``key_fn`` returns a text's keys as uniformly distributed unsigned 64-bit integers. A key has the same count
    wherever it occurs and is never undercounted. About one key in five thousand has a tag collision and gets the sum of
    both counts, so counts can order keys and rule out matches but never confirm one. ``fan_out`` affects only routing.
    """
    total_bytes = docs.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
    hop = Hop.first(math.ceil(total_bytes / block_bytes), fan_out)
    output_schema = arrow_schema(schema)
    num_nodes = hop.radix * hop.place
    docs_with_block = docs.select(
        "doc_id", "text", expr(f"int(pmod(xxhash64(doc_id), {num_nodes})) AS block")
    )
    blocks = deduplicate_by_id(
        _partition_round_robin(docs_with_block, "block", num_nodes), ["block"]
    ).groupBy("block")
    replies = _route_messages(
        blocks.applyInArrow(
            lambda block: _count_block_keys(key_fn, hop, num_nodes, block), hop.schema
        ),
        hop,
        num_nodes,
    )

    def map_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        output_rows = (
            row
            for document in _attach_counts(key_fn, hop, num_nodes, block, block_replies)
            for row in map_fn(*document)
        )
        return pa.Table.from_batches(
            to_record_batches(output_rows, output_schema), output_schema
        )

    return settle(
        blocks.cogroup(replies.groupBy("sender")).applyInArrow(map_block, schema)
    )
