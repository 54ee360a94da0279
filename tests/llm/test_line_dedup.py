import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, collect_sorted
from tillhouse.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    within_edits,
)


@given(st.text("ab", max_size=6), st.text("ab", max_size=6), st.integers(0, 3))
def test_bounded_edit_distance_matches_brute_force(left, right, bound):
    assert within_edits(left, right, bound) == (
        brute_force.edit_distance(left, right) <= bound
    )


@pytest.mark.parametrize("bound", [0, 1, 2])
def test_dedup_of_many_similar_short_lines_matches_brute_force(spark, bound):
    rng = random.Random(bound)

    def generate_line() -> str:
        return "".join(rng.choices("ab\U0001f600 ", k=rng.randint(0, 5 + 3 * bound)))

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(8))
        for doc_id in rng.sample(range(-50, 50), 50)
    }
    deduped_df = deduplicate_lines(documents(spark, texts), bound)
    assert dict(
        collect_sorted(deduped_df, "doc_id", "text")
    ) == brute_force.without_repeated_lines(texts, bound)


def test_compares_full_lines_against_original_input(spark):
    long_line = generate_text(0, 20_000).replace("\n", " ")
    # "xab" has the deletion variant "ab" first but is two edits from "aby" and "abz". Those two must still match.
    texts = {
        1: f"xab\naby\n\nabz\nabzz\n{long_line}",
        2: f"{long_line}!\n\n{long_line[:-2]}??\nxab",
    }
    assert collect_sorted(deduplicate_lines(documents(spark, texts))) == [
        (1, 6, 2, [3, 4], f"xab\naby\n\n{long_line}"),
        (2, 4, 2, [0, 3], f"\n{long_line[:-2]}??"),
    ]


def test_edge_case_rows_keep_columns_and_emptied_documents_are_dropped(odd):
    deduped_df = drop_repeated_lines(odd.withColumn("n_chars", lit(-1)))
    assert deduped_df.columns == [*odd.columns, "n_chars"]
    expected = [
        (doc_id, text or "", len(text or ""), "extra")
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id != 5
    ]
    assert (
        collect_sorted(deduped_df, "doc_id", "text", "n_chars", "removed_lines")
        == expected
    )


def test_empty_table(empty):
    assert deduplicate_lines(empty).isEmpty()
