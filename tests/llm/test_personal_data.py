"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    collect_sorted,
)
from tillhouse.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
    summarise_spans,
)

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "0007",
    "4111",
    "4111111111111111",
    "é",
]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, " at ", " dot ", "five ", "\u200b"]),
        max_size=25,
    ).map("".join)
)
def test_unobfuscated_spans_match_brute_force(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == brute_force.find_plain_pii(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example (dot) org"),
        ("email", "jo dot doe AT mail.example DOT org"),
        ("email", "jo @ example . org"),
        ("email", "ｊｏ＠ехаmple．org"),
        ("email", "ﬁn\u200b@\u200bexample.oﬀ"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "four one-one one 1111 1111 111 One"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–1111"),
        ("phone", "plus eins (fünf fünf fünf) 555-0100"),
    ],
)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, disguise):
    text = f"\U0001f600 ﬃ two\u200b words:\n{disguise}; nine"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ] == [(kind, disguise, True)]


def test_ordinary_prose_is_not_flagged_as_obfuscated_pii():
    assert not find_pii_spans(
        "Look at example.org at five. One or two of us met at the dot on the map, plus three more."
    )


def test_very_long_runs_take_linear_time():
    assert find_pii_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def test_summary_and_masking(spark):
    docs = documents(
        spark, {1: "é jo@example.org, 192.0.2.256, 192.0.2.1 or jo [at] example.org"}
    )
    digest = hashlib.sha256(b"email:2:16,ip:31:40").hexdigest()
    expected = [(1, 1, 1, 0, 0, digest, "email:2:16,ip:31:40,email:44:63", 1)]
    assert collect_sorted(summarise_spans(find_personal_data(docs))) == expected
    assert collect_sorted(mask_personal_data(docs)) == [
        (1, "é <email>, 192.0.2.256, <ip> or <email>")
    ]


def test_detection_handles_edge_case_rows_and_empty_table(odd, empty):
    assert collect_sorted(
        summarise_spans(find_personal_data(odd)), "doc_id", "spans"
    ) == sort_nulls_first((doc_id, "") for doc_id, _ in EDGE_CASE_ROWS)
    assert find_personal_data(empty).isEmpty()


def test_masking_preserves_edge_case_rows_without_pii(odd, empty):
    assert collect_sorted(mask_personal_data(odd)) == sort_nulls_first(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert mask_personal_data(empty).isEmpty()
