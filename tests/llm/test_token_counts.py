import math
import os
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, sort_nulls_first, collect_sorted
from tillhouse.llm.encoding import MAX_WHITESPACE_RUN, Encoder
from tillhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncated_totals,
)

LENGTHS = [0, 0, 3, 3, 3, 700, 1023, 1024, 5000, 90_000]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        spark.range(1).selectExpr(f"explode(array{tuple(LENGTHS)}) AS length")
    )


@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from([" ", "\n", "'s", "'ll", "<|endoftext|>", "the", "12"])
    )
)
def test_fast_encoder_matches_tokenizer_ids(encoder, tokenizer, parts):
    assert (
        encoder.encode("".join(parts))
        == tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


def test_encodes_very_long_whitespace_run(encoder):
    assert len(encoder.encode(" " * 1_100_000 + "x")) == 1_100_000


@pytest.mark.parametrize("blank", [" ", "\n", " \t"])
@pytest.mark.parametrize("length", [MAX_WHITESPACE_RUN - 2, MAX_WHITESPACE_RUN])
def test_encoder_matches_tokenizer_around_max_whitespace_run(
    encoder, tokenizer, blank, length
):
    text = f"it's{blank * (length // len(blank))}the end"
    assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_matches_other_tokenizer_types():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json).encode("Two  WORDS") == expected


def test_counts_tokens_for_all_edge_case_rows(odd, tokenizer):
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(token_lengths(odd)) == sort_nulls_first(expected)


def test_suffix_sums(histogram):
    def build_expected_row(length: int) -> tuple:
        tail_lengths = [other for other in LENGTHS if other >= length]
        quantile = sum(other <= length for other in LENGTHS) / 10
        retained_tokens = sum(min(other, length) for other in LENGTHS)
        return (
            length,
            LENGTHS.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            quantile,
            retained_tokens,
            10,
            sum(LENGTHS),
        )

    assert collect_sorted(histogram) == [
        build_expected_row(length) for length in sorted(set(LENGTHS))
    ]


def test_quantiles(histogram):
    quantiles = [0, 0.2, 0.21, 0.5, 0.7, 0.99, 1]
    expected = [
        (quantile, LENGTHS[max(math.ceil(Fraction(str(quantile)) * 10) - 1, 0)])
        for quantile in quantiles
    ]
    assert collect_sorted(length_quantiles(histogram, quantiles)) == expected


def test_truncated_totals_for_arbitrary_context_limits(histogram):
    limits = [0, 2, 3, 1024, 2048, 10**6]
    retained_tokens = {
        limit: sum(min(length, limit) for length in LENGTHS) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in LENGTHS),
            retained_tokens[limit],
            sum(LENGTHS) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert collect_sorted(truncated_totals(histogram, limits)) == expected


def test_empty_table(empty):
    assert length_histogram(token_lengths(empty)).isEmpty()
