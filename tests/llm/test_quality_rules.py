import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_first,
    generate_text,
    collect_sorted,
)
from tillhouse.llm.corpus import read_documents, read_labels
from tillhouse.llm.quality_classifier import is_held_out
from tillhouse.llm.quality_rules import (
    QualityRules,
    evaluate_documents,
    quality_verdicts,
    ratios_to_ids,
    ratios_to_texts,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_brute_force_for_random_and_edge_case_rows(spark, odd):
    rng, parts = random.Random(0), [
        "a ",
        "b ",
        "ab ",
        "é\U0001f600",
        "#|",
        "\n",
        "\n",
        "\t",
        "\r\n",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=doc_id % 60)))
        for doc_id in range(100, 400)
    ]
    docs = odd.unionByName(documents(spark, rows), allowMissingColumns=True)
    evaluated_df = evaluate_documents(docs, ratios_to_ids(docs, odd))
    expected = [
        (doc_id, *brute_force.surface_counts(text))
        for doc_id, text in [*EDGE_CASE_ROWS, *rows]
    ]
    assert collect_sorted(evaluated_df, "doc_id", *COUNT_COLUMNS) == sort_nulls_first(
        expected
    )
    assert "Python" not in evaluated_df._jdf.queryExecution().toString()


def test_scores_match_hand_computed_values(spark):
    """The raw n-grams are a, b, ab, a, ! and a!, and the trusted ones are the first three."""
    docs = documents(spark, {1: "a b", 2: "a!"})
    rules = QualityRules(min_words=1, buckets=1 << 20, smoothing=0.1)
    expected = [
        (True, pytest.approx(2 * math.log(1.9) / 3)),
        (False, pytest.approx(2 * math.log(0.1) / 3)),
    ]
    for compute_ratios in (ratios_to_texts, ratios_to_ids):
        evaluated_df = evaluate_documents(
            docs, compute_ratios(docs, docs.filter("doc_id = 1"), rules), rules
        )
        assert [
            row[1:] for row in collect_sorted(evaluated_df, "doc_id", "kept", "score")
        ] == expected


def test_base_rule_boundaries_without_trusted_texts(spark, empty):
    unique_words = [f"w{n}" for n in range(50)]
    texts = {
        1: unique_words[:49],
        2: unique_words,
        3: unique_words[:25] + ["x"] * 25,
        4: unique_words[:25] + ["x"] * 26,
    }
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    evaluated_df = evaluate_documents(docs, ratios_to_texts(docs, empty))
    expected = [
        (1, True, False, 0),
        (2, False, True, 0),
        (3, False, True, 0),
        (4, True, False, 0),
    ]
    assert (
        collect_sorted(evaluated_df, "doc_id", "base_failed", "kept", "score")
        == expected
    )


def test_counts_repeated_words_in_long_text(spark):
    docs = documents(spark, {1: " ".join([generate_text(0, 50_000)] * 2)})
    assert (
        evaluate_documents(docs, ratios_to_ids(docs, docs)).first().n_repeat_words
        == 100_000
    )


def test_filtering_matches_quality_labels_on_sample_corpus(spark, data_root):
    evaluated_df = quality_verdicts(spark, data_root / "sf0.01").filter(
        "NOT base_failed"
    )
    labelled_df = evaluated_df.join(read_labels(spark, data_root / "sf0.01"), "doc_id")
    assert set(collect_sorted(labelled_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_scores_match_exact_ngram_counts_and_threshold_is_inclusive(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *pairwise(tokens)]

    rng = random.Random(0)
    rules = QualityRules(
        min_words=0, max_repeat_percent=100, min_score=0, buckets=1 << 22
    )
    texts = {
        doc_id: "".join(rng.choices(["a ", "b ", "é\n", "ab, ", "?! "], k=doc_id % 12))
        for doc_id in range(60)
    }
    raw_counts, trusted_counts = (
        Counter(ngram for n in ids for ngram in extract_ngrams(texts[n]))
        for ids in (texts, range(10))
    )
    scale = 0.99 * raw_counts.total() / trusted_counts.total()
    log_ratios = {
        ngram: math.log(0.01 + scale * trusted_counts[ngram] / count)
        for ngram, count in raw_counts.items()
    }
    scores = [
        fmean([log_ratios[ngram] for ngram in extract_ngrams(text)] or [0])
        for text in texts.values()
    ]
    docs = documents(spark, texts)
    evaluated_df = evaluate_documents(
        docs, ratios_to_ids(docs, docs.filter("doc_id < 10"), rules), rules
    )
    expected = [
        (doc_id, pytest.approx(score, abs=1e-8), score >= 0)
        for doc_id, score in enumerate(scores)
    ]
    assert (
        collect_sorted(evaluated_df, "doc_id", "score", "kept") == expected
        and 0 in scores
    )


def test_held_out_accuracy(spark, data_root):
    docs = read_documents(spark, data_root / "sf0.01")
    labels = read_labels(spark, data_root / "sf0.01")
    evaluated_df = evaluate_documents(
        docs, ratios_to_ids(docs, labels.filter("quality = 1").filter(~is_held_out()))
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter(is_held_out()), "doc_id"
    )
    assert set(collect_sorted(held_out_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_empty_table(empty):
    assert evaluate_documents(empty, ratios_to_ids(empty, empty)).isEmpty()
