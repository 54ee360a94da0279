import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    collect_sorted,
)
from tests.support.sources import create_dataframe
from tillhouse.llm import steps, window_order
from tillhouse.llm.passage_dedup import (
    ANCHOR_BATCH_SIZE,
    MinimizerWindows,
    remove_repeated_passages,
    summarise_removals,
)
from tillhouse.llm.suffix_array import suffix_array
from tillhouse.llm.window_order import PHRASES_PER_WINDOW, PositionSampler, ngram_hashes
from tillhouse.operators import ranking
from tillhouse.runtime import materialize

STRINGS = [
    [7] * 14,
    [1, 2] * 6,
    [1, 2] * 6,
    [3],
    *(random.Random(n).choices([-1, 0, 1], k=n) for n in range(20, 26)),
]
SUFFIXES = {
    (string_id, offset): symbols[offset:]
    for string_id, symbols in enumerate(STRINGS)
    for offset in range(len(symbols))
}


@pytest.fixture
def symbols(spark):
    rows = [(*location, suffix[0]) for location, suffix in SUFFIXES.items()]
    return create_dataframe(spark, rows, "string int, at int, symbol bigint")


@pytest.fixture
def scattered(spark):
    """Return a session that splits even small inputs into multiple partitions, each with multiple Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def assert_matches_brute_force(docs, texts: dict, window_size: int) -> None:
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained in brute_force.without_repeated_passages(
            texts, window_size
        )
    ]
    assert (
        collect_sorted(summarise_removals(remove_repeated_passages(docs, window_size)))
        == expected
    )


def test_suffix_array_sorts_full_suffixes(symbols):
    actual = collect_sorted(suffix_array(symbols), "position", "string", "at")
    assert [row[0] for row in actual] == list(range(len(SUFFIXES)))
    assert [SUFFIXES[row[1:]] for row in actual] == sorted(SUFFIXES.values())


def test_suffix_array_sorts_to_given_depth(symbols):
    actual = collect_sorted(suffix_array(symbols, 3), "position", "string", "at")
    assert [SUFFIXES[row[1:]][:3] for row in actual] == sorted(
        suffix[:3] for suffix in SUFFIXES.values()
    )


def test_merge_sorts_sampled_suffixes_once_and_unsampled_twice(symbols, monkeypatch):
    row_counts = []

    def materialize_spy(*args):
        df = materialize(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    assert suffix_array(symbols, 3).count() == len(SUFFIXES)
    assert max(row_counts) == len(SUFFIXES) + sum(
        offset % 3 == 0 for _, offset in SUFFIXES
    )


def test_suffix_array_ranks_across_partitions_and_preserves_extra_columns(scattered):
    rows = [(*location, suffix[0], suffix) for location, suffix in SUFFIXES.items()]
    symbols = create_dataframe(
        scattered, rows, "string int, at int, symbol bigint, suffix array<bigint>"
    )
    actual = collect_sorted(suffix_array(symbols, 9), "position", "suffix")
    assert [suffix[:9] for _, suffix in actual] == sorted(
        suffix[:9] for suffix in SUFFIXES.values()
    )


def test_invalid_utf8_phrases_are_ranked_in_byte_order(scattered):
    # Synthetic byte strings that are not valid UTF-8.
    strings = [
        (n, bytes(random.Random(n).choices(b"\x00a\x7f\x80\xc3\xa9\xff", k=80)))
        for n in range(6)
    ]
    sampler = PositionSampler(20)
    phrases = {
        (n, index): phrase
        for n, data in strings
        for index, phrase in enumerate(sampler.phrases(data))
    }
    ranked_df = window_order._rank_phrases(
        scattered.createDataFrame(strings, "string long, data binary"), sampler
    )
    sorted_phrases = sorted(set(phrases.values()))
    assert collect_sorted(ranked_df, "string", "at", "symbol") == [
        (*location, sorted_phrases.index(phrase))
        for location, phrase in phrases.items()
    ]


@given(
    st.integers(1, 60),
    st.lists(
        st.sampled_from([b"a", b"ab", b"a" * 30, b"cab" * 9, b"\xff"]), max_size=40
    ),
)
def test_window_anchor_is_leftmost_minimum_hash(size, parts):
    data = b"".join(parts) + bytes(size)
    windows = MinimizerWindows(size)
    hashes = ngram_hashes(data, min(8, size - windows.choices + 1))
    expected = [
        start + hashes[start : start + windows.choices].argmin()
        for start in range(len(data) - size + 1)
    ]
    assert [
        anchor for anchor, count in zip(*windows.runs(data)) for _ in range(count)
    ] == expected


def test_each_window_in_long_single_character_run_has_distinct_anchor():
    n_windows = 2 * ANCHOR_BATCH_SIZE + 1
    assert list(zip(*MinimizerWindows(400).runs(b"a" * (n_windows + 399)))) == [
        (start, 1) for start in range(n_windows)
    ]


@given(
    st.integers(1, 60),
    st.lists(
        st.sampled_from([b"a", b"ab", b"a" * 30, b"cab" * 9, b"\xff"]), max_size=40
    ),
)
def test_phrase_order_matches_byte_order_and_every_window_has_a_sample(size, parts):
    data = b"".join(parts) + bytes(size)
    sampler = PositionSampler(size)
    samples = sampler.samples(data)
    phrases = list(sampler.phrases(data))
    order = sorted(
        range(len(samples)), key=lambda i: phrases[i : i + PHRASES_PER_WINDOW]
    )
    windows = [data[samples[i] : samples[i] + size] for i in order]
    assert windows == sorted(windows)
    assert all(
        any(0 <= sample - start <= size // 2 for sample in samples)
        for start in range(len(data) - size + 1)
    )


def test_removes_nothing_when_suffix_array_is_empty(spark, monkeypatch):
    monkeypatch.setattr(
        window_order,
        "suffix_array",
        lambda df, _: df.selectExpr("*", "0L AS position").limit(0),
    )
    result_df = remove_repeated_passages(
        documents(spark, {1: "same text", 2: "same text", 3: "the same tune"}), 4
    )
    assert collect_sorted(result_df, "spans") == [([],)] * 3


@pytest.mark.parametrize(
    ("size", "letters"), [(2, "abcdefghijklmnopqrstuvwxyzé"), (20, "aaaaab")]
)
def test_removes_random_short_repeats_across_many_blocks(
    spark, monkeypatch, size, letters
):
    monkeypatch.setattr(window_order, "BLOCK_SAMPLES", 50)
    rng = random.Random(size)
    texts = {
        doc_id: "".join(rng.choices(letters, k=rng.randint(0, 20 * size)))
        for doc_id in range(30)
    }
    assert_matches_brute_force(documents(spark, texts), texts, size)


def test_boundary_lengths_near_duplicates_and_edge_cases_match_brute_force(spark, odd):
    rng, letters = random.Random(0), "abcdefgh "
    texts = {100 + n: perturb_text(generate_text(9, 700), n, 4) for n in range(5)}
    for length in (*range(397, 404), 450, 520):
        passage = "".join(rng.choices(letters, k=length))
        texts |= {
            length: f"{generate_text(length, 40)}<{passage}>",
            -length: f"[{passage}]{generate_text(length + 1000, 40)}",
        }
    passage = "".join(rng.choices(letters, k=700))
    # Add a repeat within one document, a repeat split across two, and a substring of a duplicated document.
    texts |= {
        200: f"{passage}|{passage[:450]}",
        201: passage[300:500],
        202: passage[500:],
        203: EDGE_CASE_TEXTS[4][50:480],
    }
    assert_matches_brute_force(
        odd.unionByName(documents(spark, texts), allowMissingColumns=True),
        EDGE_CASE_TEXTS | texts,
        400,
    )


def test_empty_table(empty):
    assert remove_repeated_passages(empty).isEmpty()
