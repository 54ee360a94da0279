import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, collect_sorted
from tests.support.sources import create_dataframe
from tillhouse.llm import quality_classifier as classifier
from tillhouse.llm.corpus import read_labels
from tillhouse.llm.quality_classifier import (
    CHUNK_BYTES,
    FILTER_BYTES,
    Network,
    TrainingConfig,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(max_documents=20, steps=40, batch_documents=8)


@pytest.fixture(scope="module")
def untrained():
    rng = np.random.default_rng(0)
    network = Network(*(array.astype(float) for array in Network.initial(rng, 0.5)))
    return network._replace(output=rng.normal(size=network.output.shape))


@pytest.mark.parametrize("size", [0, 1, 128, 129, 240, 241, 5000])
def test_chunks_cover_every_window(size):
    covered = {
        start + offset
        for start in classifier.chunk_starts(size)
        for offset in range(CHUNK_BYTES - FILTER_BYTES + 1)
    }
    assert covered == set(range(max(size, CHUNK_BYTES) - FILTER_BYTES + 1))


def test_gradient_matches_finite_difference(untrained):
    data = generate_text(0, 70).encode()
    chunks = classifier._extract_chunks(data, classifier.chunk_starts(len(data)))
    for name, gradient in (
        untrained.gradient([chunks], np.ones(1), np.ones(1))._asdict().items()
    ):
        step = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        perturbed = untrained._replace(**{name: getattr(untrained, name) + step})
        loss_delta = np.log(untrained.probability(data) / perturbed.probability(data))
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_held_out_accuracy(spark, data_root):
    scores = classifier.quality_scores(spark, data_root / "sf0.01").filter("held_out")
    by_label = scores.join(read_labels(spark, data_root / "sf0.01"), "doc_id").groupBy(
        "quality"
    )
    accuracy = dict(by_label.agg(expr("avg(int(predicted = quality))")).collect())
    assert accuracy[0] > 0.9 and accuracy[1] > 0.97


def test_training_is_independent_of_partitioning_and_model_filters_documents(spark):
    docs = documents(
        spark,
        {
            n: (
                generate_text(n, 60)
                if n % 2
                else generate_text(n, 60).upper().replace(" ", "!! ")
            )
            for n in range(60)
        },
    )
    labels = create_dataframe(spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    model, repartitioned_model = (
        classifier.train_classifier(df, labels, FAST_TRAINING_CONFIG)
        for df in (docs, docs.repartition(3))
    )
    assert all(map(np.array_equal, model, repartitioned_model))
    assert collect_sorted(classifier.filter_by_score(docs, model)) == collect_sorted(
        docs.filter("doc_id % 2 = 1")
    )


def test_invalid_labels_are_ignored_and_single_class_predicts_prior(spark, odd):
    labels = create_dataframe(
        spark,
        [(-5, 1), (3, 1), (3, 1), (4, None), (5, 0), (5, 1), (99, 0), (None, 0)],
        LABELS_SCHEMA,
    )
    scores = classifier.score_documents(
        odd, classifier.train_classifier(odd, labels, FAST_TRAINING_CONFIG)
    )
    assert [score for (score,) in collect_sorted(scores, "score")] == pytest.approx(
        [0.75] * len(EDGE_CASE_ROWS)
    )


def test_end_of_very_long_text_affects_score(untrained):
    text = generate_text(0, 30_000)
    assert untrained.probability(text.encode()) != untrained.probability(
        f"{text[:-9]}#########".encode()
    )


@pytest.mark.parametrize("n_words", [0, 5, 70])
def test_score_matches_reference_forward_pass(untrained, n_words):
    data = generate_text(0, n_words).encode()
    input_ids = [*data, *[classifier.PADDING_ID] * (CHUNK_BYTES - len(data))]
    log_odds = []
    for start in {
        *range(0, len(input_ids) - CHUNK_BYTES, classifier.CHUNK_STRIDE),
        len(input_ids) - CHUNK_BYTES,
    }:
        windows = [
            input_ids[i : i + FILTER_BYTES]
            for i in range(start, start + CHUNK_BYTES - FILTER_BYTES + 1)
        ]
        pooled = np.max(
            [
                sum(untrained.filters[index] for index in enumerate(window))
                for window in windows
            ],
            axis=0,
        )
        hidden = np.maximum(pooled @ untrained.hidden + untrained.hidden_bias, 0)
        log_odds.append(hidden @ untrained.output + untrained.output_bias)
    assert untrained.probability(data) == pytest.approx(
        1 / (1 + np.exp(-np.mean(log_odds)))
    )


def test_bytes_throughout_long_sampled_text_update_weights(spark):
    # Use sixteen widely spaced control bytes. Weights for unseen bytes change only through weight decay.
    text = "".join(f"{'a' * 1000}{chr(byte)}" for byte in range(16))
    labels = create_dataframe(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    config = TrainingConfig(steps=3, batch_documents=2, weight_decay=0)
    trained = classifier.train_classifier(
        documents(spark, {0: "b", 1: text}), labels, config
    )
    is_updated = (
        trained.filters != Network.initial(np.random.default_rng(0), 0.5).filters
    ).any(axis=(0, 2))
    assert is_updated[:16].all() and not is_updated[16:32].any()


def test_score_threshold_is_inclusive(spark):
    neutral_model = Network.initial(np.random.default_rng(0), 0.5)
    assert (
        classifier.filter_by_score(documents(spark, {1: "any"}), neutral_model).count()
        == 1
    )


def test_empty_table(spark, empty):
    assert classifier.score_documents(
        empty,
        classifier.train_classifier(empty, create_dataframe(spark, [], LABELS_SCHEMA)),
    ).isEmpty()
