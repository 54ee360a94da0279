import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    items,
    generate_text,
    run_reference_sql,
    collect_sorted,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    BenchmarkIndex,
    OverlapConfig,
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    summarise_contamination,
)
from tillhouse.llm.terms import Terms

QUESTION = "Which of the 7 seas is the saltiest, and why is Été so?"


def assert_matches_brute_force(
    result_df, rows: list[tuple], benchmark: list[tuple], width: int
) -> None:
    expected = []
    for doc_id, text in rows:
        n_words, matched_positions, item_ids = brute_force.contamination(
            text, benchmark, width
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert collect_sorted(summarise_contamination(result_df)) == sort_nulls_first(
        expected
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_random_overlaps_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    tokens = ["a ", "A,", "b\n", "c-", "d ", "É ", "é ", "7 ", "_"]
    rows = [
        (doc_id, "".join(rng.choices(tokens, k=doc_id % 40))) for doc_id in range(200)
    ]
    benchmark = [
        (item_id, "".join(rng.choices(tokens, k=2 + item_id % 9)))
        for item_id in range(24)
    ]
    result_df = find_contamination(
        documents(spark, rows), items(spark, benchmark), OverlapConfig(4, block_bytes)
    )
    assert_matches_brute_force(result_df, rows, benchmark, 4)


def test_edge_case_documents_and_items_match_brute_force(spark, odd):
    benchmark = [
        (9, "ONE!"),
        (10, "ha " * 12),
        (10, "end end"),
        (11, None),
        (12, "?"),
        (None, EDGE_CASE_TEXTS[4][:200]),
    ]
    benchmark += [
        (2, "ha ha"),
        (2, "ha ha"),
        (3, EDGE_CASE_TEXTS[2**62][-150:]),
        (4, generate_text(3, 80)),
    ]
    assert_matches_brute_force(
        find_contamination(odd, items(spark, benchmark)), EDGE_CASE_ROWS, benchmark, 10
    )


def test_ngrams_do_not_cross_text_boundaries(spark):
    docs = documents(spark, {1: "x a b", 2: "c y", 3: "b c d", 4: "a b c"}).coalesce(1)
    clean_df = drop_contaminated(
        docs, items(spark, {1: "a b c", 2: "d e f"}), OverlapConfig(3)
    )
    assert collect_sorted(clean_df) == collect_sorted(docs.filter("doc_id < 4"))


def test_hash_collisions_are_not_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda words, starts, width: np.zeros(len(starts), np.uint64),
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["p", "q"], "text": [b"a b c", b"c b"]}), 2
    )
    assert list(index.occurrences(Terms.of([b"b a c", b"a c b"]))) == [(1, 1, 2, {"q"})]


def test_removes_only_contaminated_spans(spark, odd):
    nine_words = "which of the 7 seas is the saltiest and"
    leaked = f"Ça va. WHICH of the 7 seas\nis the saltiest - and why is Été so? Né. {nine_words}"
    docs = odd.unionByName(
        documents(spark, {20: leaked, 21: f"{leaked} why"}), allowMissingColumns=True
    )
    clean_df = remove_contaminated_spans(
        docs.selectExpr("*", "0L AS n_chars"), items(spark, {1: QUESTION})
    )
    expected = [
        *EDGE_CASE_ROWS,
        (20, f"Ça va. ? Né. {nine_words}"),
        (21, "Ça va. ? Né. "),
    ]
    assert clean_df.columns == [*odd.columns, "n_chars"]
    expected_with_lengths = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert collect_sorted(clean_df, "doc_id", "text", "n_chars") == sort_nulls_first(
        expected_with_lengths
    )


def test_sample_corpus_matches_reference_sql_without_shuffle(spark, data_root):
    report = contamination_report(spark, data_root / "sf0.01")
    assert collect_sorted(report) == run_reference_sql(
        contamination_report, data_root / "sf0.01"
    )
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark, empty):
    assert find_contamination(empty, items(spark, {1: QUESTION})).isEmpty()
    assert find_contamination(
        documents(spark, {1: QUESTION}), items(spark, {})
    ).collect() == [(1, 13, [], [])]
