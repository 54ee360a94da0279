import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, collect_sorted
from tillhouse.llm import spelling
from tillhouse.llm.spelling import (
    SortedWords,
    SpellingConfig,
    count_words,
    letter_runs,
    spelling_variants,
)

WORDS = st.text("abé", max_size=5)


def make_corpus(spark, counts: dict[str, int]):
    return documents(spark, enumerate(f"{word}, " * n for word, n in counts.items()))


@given(st.sets(WORDS, max_size=40), WORDS)
def test_scan_finds_words_at_edit_distance_one(words, query):
    sorted_words = sorted(words)
    matches = [
        sorted_words[index] for index in SortedWords(sorted_words).one_edit_from(query)
    ]
    assert matches == [
        word for word in sorted_words if brute_force.edit_distance(word, query) == 1
    ]


def test_scan_prunes_ranges_that_cannot_match():
    class AccessTrackingList(list):
        def __getitem__(self, index: int) -> str:
            accessed_indices.append(index)
            return super().__getitem__(index)

    accessed_indices = []
    words = AccessTrackingList(
        ["abcdef", *(f"mn{number:04}" for number in range(5000)), "zbcdeg"]
    )
    assert list(SortedWords(words).one_edit_from("abcdeg")) == [
        0,
        5001,
    ] and accessed_indices == [0, 1, 5001]


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "LETTER": 3125,
        "letters": 625,
        "litters": 125,
        "bitters": 25,
        "biters": 5,
        "jitters": 26,
    }
    counts |= {"Évader": 25, "évader": 25, "evader": 5, "evaded": 4, "vader": 500}
    assert collect_sorted(spelling_variants(make_corpus(spark, counts))) == [
        ("biters", "bitters", "letter", 5, 1, 25),
        ("bitters", "litters", "letter", 25, 3, 125),
        ("evader", "Évader", "Évader", 5, 2, 25),
        ("jitters", None, "jitters", 26, 2, None),
        ("letter", None, "letter", 3125, 1, None),
        ("letters", "letter", "letter", 625, 2, 3125),
        ("litters", "letters", "letter", 125, 3, 625),
        ("Évader", None, "Évader", 25, 2, None),
        ("évader", None, "évader", 25, 2, None),
    ]


@pytest.mark.parametrize("list_words", [1, 12, 1000])
def test_splitting_candidate_lists_preserves_all_pairs(spark, list_words):
    rng = random.Random(list_words)
    counts = {
        "".join(rng.choices("abÿ", k=rng.randint(1, 6))): 2 ** rng.randrange(6)
        for _ in range(400)
    }
    variants_df = spelling_variants(
        make_corpus(spark, counts), SpellingConfig(1, 1, 2, list_words)
    )
    assert collect_sorted(variants_df) == brute_force.spelling_groups(counts, 2)


def test_candidate_list_size_is_bounded_for_words_with_shared_affixes(spark):
    vocabulary = spark.range(3000).selectExpr(
        "format_string('samebeginning%04dsameend', id) AS word", "5L AS n"
    )
    sizes = spelling._build_candidate_lists(vocabulary, 100).groupBy("list").count()
    assert sizes.agg({"count": "max"}).first()[0] <= 100


def test_counts_all_edge_case_rows_and_compares_long_words_without_truncation(
    spark, odd
):
    expected_counts = Counter(
        word for _, text in EDGE_CASE_ROWS for word in brute_force.extract_words(text)
    )
    assert (
        dict(count_words(letter_runs(odd), SpellingConfig(1, 1)).collect())
        == expected_counts
    )
    docs = odd.unionByName(
        make_corpus(spark, {"a" * 2999 + "b": 5}), allowMissingColumns=True
    )
    actual = collect_sorted(
        spelling_variants(docs, SpellingConfig(min_length=20, min_count=1)),
        "n",
        "n_near",
        "form_n",
    )
    assert actual == [(1, 1, 5), (5, 1, None)]


def test_empty_table(empty):
    assert spelling_variants(empty).isEmpty()
