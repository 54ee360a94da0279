"""A byte-level quality classifier: a small convolutional neural network implemented in NumPy.

Each text is split into overlapping chunks. A convolution, max pooling and a hidden layer produce a logit for each
chunk, and the sigmoid of the mean logit is the document's probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from tillhouse.llm.corpus import (
    deduplicate_by_id,
    read_documents,
    read_labels,
    text_or_empty,
    select_texts,
)
from tillhouse.runtime import materialize

CHUNK_BYTES, CHUNK_STRIDE = 128, 112
FILTER_BYTES, FILTERS, HIDDEN_UNITS = 4, 32, 32
# Token ID used to pad texts shorter than one chunk.
PADDING_ID = 256
# Number of chunks scored per batch. Bounds memory usage regardless of text length.
CHUNK_BATCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    The sample contains at most ``max_documents``, half per label. Texts are added untruncated, in pseudorandom order,
    until their label reaches half of ``max_bytes``.
    """

    max_documents: int = 4000
    max_bytes: int = 64 << 20
    steps: int = 300
    batch_documents: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


def chunk_starts(size: int) -> np.ndarray:
    """Return the start offset of each chunk. The last chunk is aligned with the end of the text."""
    last_start = max(size - CHUNK_BYTES, 0)
    return np.append(np.arange(0, last_start, CHUNK_STRIDE), last_start)


def _extract_chunks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Return the token IDs of the chunks at ``starts``, one column per chunk."""
    token_ids = np.frombuffer(data, np.uint8)
    if len(token_ids) < CHUNK_BYTES:
        token_ids = np.append(
            token_ids, np.full(CHUNK_BYTES - len(token_ids), PADDING_ID)
        )
    return token_ids[np.arange(CHUNK_BYTES)[:, None] + starts].astype(np.intp)


def _max_pool(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the max response and its window index per chunk and filter. Avoids ``argmax``, slow on this axis."""
    pooled = responses.max(axis=0)
    window_indices = np.arange(len(responses), dtype=np.uint8)[:, None, None]
    return pooled, ((responses == pooled) * window_indices).max(axis=0)


def _single_threaded_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a matrix or vector on one core. Multithreaded BLAS is slower at these sizes."""
    return np.einsum("ij,j...->i...", left, right)


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Network(NamedTuple):
    """Model weights. ``filters[k, s]`` holds every filter's weight for token ``s`` at kernel offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> "Network":
        """Initialize a network that predicts ``prior`` for every text."""
        weights = (
            rng.normal(0, 0.2, (FILTER_BYTES, PADDING_ID + 1, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution output, with shape (windows, chunks, filters)."""
        num_windows = CHUNK_BYTES - FILTER_BYTES + 1
        responses = self.filters[0].take(chunks[:num_windows], axis=0)
        for offset in range(1, FILTER_BYTES):
            responses += self.filters[offset].take(
                chunks[offset : offset + num_windows], axis=0
            )
        return responses

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(
            _single_threaded_matmul(pooled, self.hidden) + self.hidden_bias, 0
        )
        return (
            activations,
            _single_threaded_matmul(activations, self.output) + self.output_bias,
        )

    def probability(self, data: bytes) -> float:
        starts, logit_sum = chunk_starts(len(data)), 0.0
        for batch_start in range(0, len(starts), CHUNK_BATCH_SIZE):
            responses = self._responses(
                _extract_chunks(
                    data, starts[batch_start : batch_start + CHUNK_BATCH_SIZE]
                )
            )
            logit_sum += float(self._head(responses.max(axis=0))[1].sum())
        return float(_sigmoid(logit_sum / len(starts)))

    def gradient(
        self,
        documents: list[np.ndarray],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "Network":
        """Compute the gradient of the weighted cross-entropy loss for a batch of chunked documents."""
        chunks = np.hstack(documents)
        sizes = np.array([document.shape[1] for document in documents])
        doc_idx = np.repeat(np.arange(len(documents)), sizes)
        responses = (
            self._responses(chunks[:, i : i + CHUNK_BATCH_SIZE])
            for i in range(0, len(doc_idx), CHUNK_BATCH_SIZE)
        )
        pooled, max_idx = map(np.vstack, zip(*map(_max_pool, responses)))
        activations, logits = self._head(pooled)
        d_logits = (
            sample_weights
            * (_sigmoid(np.bincount(doc_idx, logits) / sizes) - labels)
            / sizes
        )[doc_idx]
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_pooled = _single_threaded_matmul(d_hidden, self.hidden.T)
        d_filters = np.zeros(self.filters.shape)
        for offset in range(FILTER_BYTES):
            token_ids = chunks[max_idx + offset, np.arange(len(doc_idx))[:, None]]
            np.add.at(d_filters[offset], (token_ids, np.arange(FILTERS)), d_pooled)
        d_weights = _single_threaded_matmul(pooled.T, d_hidden)
        d_output = _single_threaded_matmul(activations.T, d_logits)
        return Network(
            d_filters, d_weights, d_hidden.sum(0), d_output, d_logits.sum(keepdims=True)
        )


def _fit(
    examples: dict[int, list[bytes]], prior: float, config: TrainingConfig
) -> Network:
    """Train with Adam on class-balanced batches, reweighted to match the true class distribution."""
    rng = np.random.default_rng(config.seed)
    network = Network.initial(rng, prior)
    if not all(examples.values()):
        return network
    labels = np.arange(config.batch_documents) % 2
    sample_weights = np.where(labels, prior, 1 - prior) * 2 / len(labels)
    moments1, moments2 = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        sampled_texts = (
            examples[label][rng.integers(len(examples[label]))] for label in labels
        )
        batch = [
            _extract_chunks(data, chunk_starts(len(data))) for data in sampled_texts
        ]
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for param, grad, m, v in zip(
            network, network.gradient(batch, labels, sample_weights), moments1, moments2
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= learning_rate * (update + config.weight_decay * param)
    return network


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Train a network on ``labels`` (``doc_id``, ``quality`` 0 or 1), using a sample limited by ``config``.

    Null labels, conflicting labels and labels with no matching document are ignored. If fewer than two classes remain,
    the network predicts the smoothed class prior for every text. Training is deterministic for the same input rows.
    """
    bounds = labels.groupBy("doc_id").agg(
        expr("min(int(quality)) AS label"), expr("max(int(quality)) AS other")
    )
    valid = bounds.filter("label = other AND label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid = materialize(valid.drop("other"))
    num_positive, num_labeled = valid.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    sort_keys = xxhash64(lit(config.seed), "doc_id"), "doc_id"
    strata = [
        valid.filter(f"label = {label}")
        .orderBy(*sort_keys)
        .limit(config.max_documents // 2)
        for label in (0, 1)
    ]
    sample = deduplicate_by_id(
        select_texts(docs).join(broadcast(strata[0].union(strata[1])), "doc_id")
    )
    window = Window.partitionBy("label").orderBy(*sort_keys)
    size = octet_length("text")
    capped = sample.withColumn("before", F.sum(size).over(window) - size).filter(
        f"before < {config.max_bytes // 2}"
    )
    examples = {0: [], 1: []}
    for _, label, text in sorted(capped.select("doc_id", "label", "text").collect()):
        examples[label].append(text.encode())
    return _fit(examples, (num_positive + 1) / (num_labeled + 2), config)


def quality_score(network: Network) -> Column:
    """Return a column with the predicted probability that a row's full ``text`` has quality 1."""

    @arrow_udf("double")
    def predict_proba(batch: pa.Array) -> pa.Array:
        return pa.array(
            [network.probability(text.as_py()) for text in batch], pa.float64()
        )

    return predict_proba(text_or_empty().cast("binary"))


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each document. The score depends only on the text.

    Null or empty text is scored as one chunk of padding. Every row is scored, including duplicates and rows with a
    null ID. Empty input returns no rows, and extra columns are ignored.
    """
    return select_texts(docs).select("doc_id", quality_score(network).alias("score"))


def filter_by_score(
    docs: DataFrame, network: Network, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose score is greater than or equal to ``threshold``."""
    return docs.filter(quality_score(network) >= threshold)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_corpus_classifier(docs: DataFrame, corpus_dir: str) -> Network:
    """Train a network on the corpus labels, excluding the holdout set."""
    return train_classifier(
        docs, read_labels(docs.sparkSession, corpus_dir).filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, sf_dir)
    scored = score_documents(docs, train_corpus_classifier(docs, sf_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )
