import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    collect_sorted,
)
from tillhouse.llm import jaccard_join
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)


def overlapping_texts() -> dict[int, str]:
    """Generate texts from a small vocabulary, so similar pairs span groups whichever centres are chosen."""
    rng = random.Random(4)
    return {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(3, 10)))
        for doc_id in range(400)
    }


def test_clusters_of_overlapping_sets_match_brute_force(spark):
    texts = overlapping_texts()
    expected = brute_force.near_duplicate_clusters(texts, 1, "0.7")
    assert (
        collect_sorted(
            near_duplicate_classes(documents(spark, texts), SimilarityConfig(1, 0.7))
        )
        == expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = overlapping_texts()
    first_ids = {
        brute_force.shingles(text, 1): doc_id
        for doc_id, text in reversed(texts.items())
    }
    similarities = brute_force.links(
        {doc_id: texts[doc_id] for doc_id in first_ids.values()}, 1, "0.6"
    )
    expected = sorted((*pair, float(jaccard)) for pair, jaccard in similarities.items())
    assert (
        collect_sorted(similar_pairs(documents(spark, texts), SimilarityConfig(1, 0.6)))
        == expected
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(24)]
    texts = {
        1: " ".join(words[:20]),
        2: "\t".join(words[:23]).upper(),
        3: " ".join(words[4:]),
        4: "É b",
        5: "é b",
    }
    clusters_df = near_duplicate_classes(
        documents(spark, texts | {6: " É\nB"}), SimilarityConfig(4, 0.85)
    )
    assert collect_sorted(clusters_df) == [
        (1, 17, 1),
        (2, 20, 1),
        (3, 17, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 4),
    ]


@pytest.fixture
def tried(monkeypatch) -> list[int]:
    """Record how many candidate pairs have their full shingle sets compared in each verification call."""
    original_verify = jaccard_join._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return pair_counts


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, tried):
    texts = {
        doc_id: perturb_text(generate_text(0, 150), doc_id, doc_id % 3)
        for doc_id in range(500)
    }
    assert set(
        collect_sorted(near_duplicate_classes(documents(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(tried) < 5 * len(texts)


def test_templated_texts_and_edge_case_rows_are_pruned_before_verification(
    spark, odd, tried
):
    rng = random.Random(0)
    texts = {
        n: " ".join(
            f"{generate_text(i + 50, 9)} x{rng.randrange(4)}" for i in range(14)
        )
        for n in range(100, 300)
    }
    docs = odd.unionByName(
        documents(spark, texts | {300: f"{texts[100]} again"}), allowMissingColumns=True
    )
    expected_pairs = brute_force.links(texts | {300: f"{texts[100]} again"}, 5, "0.8")
    assert collect_sorted(similar_pairs(docs), "one", "other") == sorted(expected_pairs)
    assert sum(tried) < len(texts)


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = dict(
        collect_sorted(read_documents(spark, data_root / "sf0.001"), "doc_id", "text")
    )
    report = jaccard_join.near_duplicate_report(spark, data_root / "sf0.001")
    assert collect_sorted(report) == brute_force.near_duplicate_clusters(
        texts, 4, "0.85"
    )


def test_keeps_one_unchanged_edge_case_row_per_cluster(odd):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        row for row in EDGE_CASE_TEXTS.items() if row[0] != 5
    ]


def test_empty_table(empty):
    assert near_duplicate_classes(empty).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
