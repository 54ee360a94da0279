import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm.fingerprints import (
    DEFAULT_CELLS,
    Sketches,
    compare_versions,
    paragraph_digests,
    retry_with_larger_sketches,
)

DIGESTS = st.sets(st.integers(0, 2**64 - 1), max_size=30)


def digests_of(text: str) -> set[int]:
    return set(paragraph_digests(text.encode()).tolist())


@given(st.lists(st.tuples(DIGESTS, DIGESTS, DIGESTS), min_size=1, max_size=5))
def test_peeling_recovers_exact_set_differences(triples):
    pairs = [(old | shared, new | shared) for shared, old, new in triples]
    before, after = (
        [np.fromiter(digests, np.uint64) for digests in side] for side in zip(*pairs)
    )
    diffs = retry_with_larger_sketches(
        before, after, Sketches.of(before).differences(Sketches.of(after))
    )
    assert [
        (sorted(diff.removed.tolist()), sorted(diff.added.tolist()), diff.shared)
        for diff in diffs
    ] == [(sorted(old - new), sorted(new - old), len(old & new)) for old, new in pairs]


def test_stored_fingerprints_of_long_texts_decode_only_small_diffs(spark):
    lines = generate_text(0, 60_000).split("\n")
    docs = documents(
        spark,
        {1: "\n".join(lines), 2: "\n".join([*lines[1:], "", " fresh "]), 3: "fresh"},
    )
    fingerprints = [row.fingerprint for row in sorted(compare_versions(docs).collect())]
    old, new, unrelated = map(Sketches.parse, fingerprints)
    paragraph_diff, _ = old.differences(new)
    assert set(map(len, fingerprints)) == {1024}
    assert (set(paragraph_diff.removed), set(paragraph_diff.added)) == (
        digests_of(lines[0]),
        digests_of("fresh"),
    )
    assert old.differences(unrelated) == [None, None]


def test_large_diff_is_retried_with_larger_sketch(spark):
    old, new = (
        "\n".join(f"line {n}" for n in numbers)
        for numbers in (range(300), range(200, 400))
    )
    docs = documents(spark, {1: old}).withColumn("later", lit(new))
    diff = compare_versions(docs, "later").first().later
    assert diff.likeness == 0.25 and diff.cells > 300 > DEFAULT_CELLS
    assert {int(digest, 16) for digest in diff.removed} == digests_of(old) - digests_of(
        new
    )
    assert {int(digest, 16) for digest in diff.added} == digests_of(new) - digests_of(
        old
    )


def test_single_paragraph_similarity_counts_unchanged_clauses(spark):
    versions = {
        "edited": lit("One, two. Three; five!"),
        "unrelated": lit("Six, seven."),
    }
    row = compare_versions(
        documents(spark, {1: "One, two. Three; four!"}).withColumns(versions), *versions
    ).first()
    assert (row.edited.likeness, row.unrelated.likeness) == (3 / 7, 0)
    assert len(row.edited.removed) == len(row.edited.added) == 1


def test_compares_edge_case_rows_with_identical_and_null_versions(odd):
    rows = compare_versions(
        odd.withColumn("same", col("text")), "same", "source", carry=["size"]
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.same == (row.fingerprint, 1.0, [], [], DEFAULT_CELLS)
        and row.size == "extra"
        for row in rows
    )
    assert {row.doc_id for row in rows if row.source.likeness} == {-5, 0, 1, None}
    assert len({row.fingerprint for row in rows if row.doc_id in (4, 5)}) == 1


def test_empty_table(empty):
    assert compare_versions(empty).isEmpty()
