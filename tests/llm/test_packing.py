import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
    collect_sorted,
)
from tillhouse.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    packing_layout,
    with_checksums,
)


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(loads: dict[int, int]) -> int:
        return sum(
            count**2
            for count in Counter(load for load in loads.values() if load < 20).values()
        )

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    loads = {}
    for size in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            loads | {bin_id: load + size}
            for bin_id, load in (loads | {-1: 0}).items()
            if load + size <= 20
        ]
        bin_id, offset = packer.place(size)
        assert offset == loads.get(bin_id, 0) <= 20 - size
        loads[bin_id] = offset + size
        assert sum_of_squares(loads) == min(map(sum_of_squares, candidates))


def test_edge_case_rows_round_trip_through_sequences(odd, tokenizer):
    chunks_df = pack_documents(odd, capacity=100, docs_per_shard=5)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df).collect()
    }
    restored = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        assert chunk.start == len(restored[chunk.doc_id, chunk.copy])
        restored[chunk.doc_id, chunk.copy] += sequences[chunk.sequence_id][
            chunk.offset :
        ][: chunk.length].tolist()
    expected = [
        (id_, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for id_, text in EDGE_CASE_ROWS
    ]
    assert sort_nulls_first(
        (doc_id, ids) for (doc_id, _), ids in restored.items()
    ) == sort_nulls_first(expected)
    assert max(map(len, sequences.values())) == 100
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in expected)


def test_packing_is_independent_of_input_partitioning(spark):
    docs = documents(
        spark, {doc_id: generate_text(doc_id, doc_id % 9) for doc_id in range(60)}
    )
    expected_df, result_df = (
        pack_documents(df, capacity=32, docs_per_shard=25)
        for df in (docs, docs.repartition(3))
    )
    assert collect_sorted(expected_df) == collect_sorted(result_df)


def test_null_text_encodes_to_eos_token(spark):
    (chunk,) = with_checksums(pack_documents(documents(spark, {7: None}))).collect()
    assert chunk == (7, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0, 0)


def test_sample_corpus_needs_little_padding(spark, data_root):
    fill_rate_df = packing_layout(spark, data_root / "sf0.01").selectExpr(
        "sum(length) / count(DISTINCT sequence_id) / 2048"
    )
    assert 0.98 < fill_rate_df.first()[0] <= 1


def test_empty_table(empty):
    assert pack_documents(empty).isEmpty()
