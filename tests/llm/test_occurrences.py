from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, collect_sorted
from tillhouse.llm.occurrences import FAN_OUT, Hop, map_with_counts, splitmix64


@pytest.mark.parametrize(
    "fan_out", [FAN_OUT, 8, 4], ids=["one hop", "two hops", "three hops"]
)
def test_aggregates_counts_across_blocks_and_buckets(spark, fan_out):
    values_by_doc = {
        doc_id: [0, doc_id % 7, doc_id % 7, 1000 + doc_id][: doc_id % 5]
        for doc_id in range(200)
    }
    counts = Counter(v for values in values_by_doc.values() for v in values)
    result_df = map_with_counts(
        documents(
            spark,
            {
                doc_id: " ".join(map(str, values))
                for doc_id, values in values_by_doc.items()
            },
        ),
        lambda text: splitmix64(np.array(text.split(), np.uint64)),
        lambda doc_id, text, keys, key_counts: [(doc_id, key_counts)],
        "doc_id long, counts array<int>",
        block_bytes=300,
        fan_out=fan_out,
    )
    assert collect_sorted(result_df) == [
        (doc_id, [counts[v] for v in values])
        for doc_id, values in values_by_doc.items()
    ]


@pytest.mark.parametrize(
    ("blocks", "hops"), [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (25_000_000, 3)]
)
def test_messages_per_node_are_bounded_regardless_of_corpus_size(blocks, hops):
    hop = Hop.first(blocks, FAN_OUT)
    rng = np.random.default_rng(1)
    assert blocks <= hop.radix * hop.place <= 1.07 * blocks
    sender = blocks // 3
    for hops_left in reversed(range(hops)):
        group_size = hop.radix * hop.place
        addresses = np.unique(rng.integers(group_size << 32, size=50_000)) + (
            sender // group_size * group_size << 32
        )
        messages = hop.pack(sender, addresses, addresses % 5 + 1)
        assert messages.num_rows <= FAN_OUT and hop.is_last == (hops_left == 0)
        senders, received, counts = hop.unpack(messages)
        assert (
            set(senders) == {sender}
            and (received == addresses).all()
            and (counts == addresses % 5 + 1).all()
        )
        sender = messages["receiver"][-1].as_py()
        hop = hop.onward
