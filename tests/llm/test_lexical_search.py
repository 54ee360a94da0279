import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    items,
    generate_text,
    run_reference_sql,
    collect_sorted,
)
from tillhouse.llm.dual_tree import TopKSearch, MaxTree, Vectors
from tillhouse.llm.lexical_search import (
    RankingConfig,
    benchmark_neighbours,
    search_documents,
)


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(matrix)
    return Vectors(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


def random_topic_vectors(
    rng: np.random.Generator, count: int, n_topics: int
) -> np.ndarray:
    """Generate vectors with many ties. Each has the first of its topic's ten terms and a random subset of the rest."""
    values = rng.integers(np.arange(10) == 0, 4, (count, n_topics, 10))
    return (
        values
        * (np.arange(count)[:, None] % n_topics == np.arange(n_topics))[:, :, None]
    ).reshape(count, -1)


@pytest.mark.parametrize(
    ("n_items", "n_docs", "subjects"),
    [(1, 1, 1), (600, 5, 1), (70, 900, 1), (200, 4000, 20)],
)
def test_dual_tree_search_matches_brute_force_and_prunes_other_topics(
    n_items, n_docs, subjects
):
    rng = np.random.default_rng(n_docs)
    queries = random_topic_vectors(rng, n_items, subjects)
    docs = random_topic_vectors(rng, n_docs, subjects)
    search = TopKSearch(
        MaxTree(to_sparse_vectors(queries)), np.ones(n_items, np.int64), k=3
    )
    ids = rng.permutation(n_docs)
    for batch in np.array_split(np.arange(n_docs), min(n_docs, 2)):
        search.add(ids[batch], to_sparse_vectors(docs[batch]))
    scores = queries @ docs.T
    expected = [
        (item, ids[i], row[i])
        for item, row in enumerate(scores)
        for i in np.lexsort((ids, -row))[:3]
    ]
    assert sorted(zip(*search.best())) == sorted(expected)
    assert search.scored <= 1.2 * n_items * n_docs / subjects


def test_bm25_scores_match_manual_calculation(spark):
    """With N = 2 documents and L = 4 terms, the IDF weights are 693 and 182. Lengths 3 and 1 give m = 112 and 87."""
    docs = documents(spark, {1: "Cat cat, dog", 2: "dog", 3: "..."})
    result_df = search_documents(docs, items(spark, {7: "cat DOG dog"}))
    top_score = 693 * (2 * 10**9 // 3344) + 2 * 182 * (10**9 // 2344)
    assert collect_sorted(result_df) == [
        (7, 1, 1, top_score),
        (7, 2, 2, 2 * 182 * (10**9 // 2044)),
    ]


@pytest.mark.parametrize("block_bytes", [800, 1 << 20])
def test_ties_and_duplicates_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    texts = {
        doc_id - 200: generate_text(doc_id % 150, 1 + doc_id % 150 // 5)
        for doc_id in rng.sample(range(900), 600)
    }
    queries = {
        item_id: generate_text(item_id, 1 + item_id % 6) for item_id in range(25)
    }
    result_df = search_documents(
        documents(spark, texts),
        items(spark, queries),
        RankingConfig(k=3, block_bytes=block_bytes),
    )
    assert collect_sorted(result_df) == brute_force.top_k_documents(texts, queries, 3)


def test_edge_case_documents_and_items_match_brute_force(spark, odd):
    queries = {
        1: "ONE ha",
        2: None,
        3: "?",
        4: "unheard",
        5: EDGE_CASE_TEXTS[3],
        6: generate_text(1, 3000),
        7: "a" * 3000,
    }
    result_df = search_documents(
        odd, items(spark, [*queries.items(), (1, queries[1]), (None, "one")])
    )
    assert collect_sorted(result_df) == brute_force.top_k_documents(
        EDGE_CASE_TEXTS, queries, 20
    )


def test_sample_corpus_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    assert collect_sorted(benchmark_neighbours(spark, sf_dir)) == run_reference_sql(
        benchmark_neighbours, sf_dir
    )


def test_empty_tables(spark, empty):
    assert search_documents(empty, items(spark, {1: "word"})).isEmpty()
    result_df = search_documents(documents(spark, {1: "word"}), items(spark, {}))
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
