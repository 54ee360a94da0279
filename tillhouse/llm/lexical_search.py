"""Exact BM25 ranking of all documents for each query in a query set, using integer scores.

A score is the inner product of a query's term weights and a document's saturated term frequencies. Queries (``item``
in column names) are broadcast in blocks of bounded size, one tree per block. Documents are projected onto the block's
vocabulary to compute corpus statistics, and each task searches its partition with :mod:`tillhouse.llm.dual_tree`.

Documents are searched in two phases. The first searches a small sample to set a minimum score per query, so tasks in
the second can prune from their first document and return very few candidates outside the final top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from tillhouse.llm.corpus import (
    deduplicate_by_id,
    read_benchmark,
    read_documents,
    text_or_empty,
    select_texts,
)
from tillhouse.llm.dual_tree import TopKSearch, MaxTree, Vectors
from tillhouse.llm.steps import settle, settled, share
from tillhouse.llm.terms import (
    Terms,
    split_into_blocks,
    slice_by_size,
    iter_term_slices,
)

# Approximate number of vector entries per document tree.
TREE_ENTRIES = 1 << 20
# The first phase samples one in this many documents.
FIRST_BATCH_SIZE = 16
# Number of salt buckets used to pre-merge each query's per-task results.
MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class RankingConfig:
    """Settings for top-``k`` BM25 ranking, with k1 in tenths and b in percent.

    Each broadcast block holds ``block_bytes`` of query text and requires one pass over the documents.
    """

    k: int = 20
    k1_tenths: int = 12
    b_percent: int = 25
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if self.k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k must be at least 1, k1 at least 0, and b between 0 and 100 percent"
            )


def term_counts(terms: Terms, vocabulary: pa.Array) -> Vectors:
    """Count the occurrences of each vocabulary term in each text."""
    term_ids = terms.numbered(vocabulary)
    keys, counts = np.unique(
        (terms.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return Vectors(
        np.searchsorted(keys >> 32, np.arange(len(terms.bounds))),
        keys.astype(np.int32),
        counts,
    )


def _document_vectors(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the ``length``, vocabulary ``terms`` and term ``counts`` of each document with at least one term."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, terms in iter_term_slices(batch["text"]):
                offsets, *entries = (
                    column.astype(np.int32)
                    for column in term_counts(terms, vocabulary.value)
                )
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, column) for column in entries
                )
                columns = (
                    batch["doc_id"][row_slice],
                    batch["hash"][row_slice],
                    pa.array(np.diff(terms.bounds)),
                    *list_arrays,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "hash", "length", "terms", "counts"]
                )

    rows = select_texts(docs).select(
        "doc_id", xxhash64("text").alias("hash"), col("text").cast("binary")
    )
    vectors = rows.mapInArrow(
        count_terms,
        "doc_id long, hash long, length long, terms array<int>, counts array<int>",
    )
    return settle(
        deduplicate_by_id(vectors, text="hash").drop("hash").filter("length > 0")
    )


def _idf_weights(vectors: DataFrame, n_documents: int, n_terms: int) -> np.ndarray:
    """Return each term's inverse document frequency in thousandths, or 0 if no document contains it."""
    doc_frequencies = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = floor(1000 * log(lit(2.0 * n_documents + 2) / (2 * col("count") + 1)))
    idf_table = doc_frequencies.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _local_top_k(
    vectors: DataFrame, query_tree: Broadcast, min_scores: np.ndarray, k: int
) -> DataFrame:
    """Return each partition's top ``k`` documents per query, among those that meet the query's minimum score."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKSearch(query_tree.value, min_scores, k)
        for batch in batches:
            for row_slice in slice_by_size(
                batch["terms"].value_lengths().to_numpy(), TREE_ENTRIES
            ):
                doc_ids, damping, terms, counts = batch[row_slice].columns
                sizes = terms.value_lengths().to_numpy()
                counts = counts.flatten().to_numpy().astype(np.int64)
                saturated_tf = (
                    10**9
                    * counts
                    // (1000 * counts + np.repeat(damping.to_numpy(), sizes))
                )
                offsets = np.append(0, sizes.cumsum())
                top_k.add(
                    doc_ids.to_numpy(),
                    Vectors(offsets, terms.flatten().to_numpy(), saturated_tf),
                )
        yield pa.record_batch(list(top_k.best()), ["item", "doc_id", "score"])

    rows = vectors.filter("size(terms) > 0").select(
        "doc_id", "damping", "terms", "counts"
    )
    return rows.mapInArrow(search_partition, "item long, doc_id long, score long")


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query with their ``rank``, merging in two stages so no task receives all candidates."""

    def select_top_k(rows: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("item", *partition_cols).orderBy(
            desc("score"), "doc_id"
        )
        return rows.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    return select_top_k(
        select_top_k(candidates, pmod(F.hash("doc_id"), lit(MERGE_PARTITIONS)))
    )


@settled
def _search_block(
    docs: DataFrame, block: DataFrame, ranking: RankingConfig
) -> DataFrame:
    spark = docs.sparkSession
    queries = block.toArrow()
    terms = Terms.of(queries["text"].to_pylist())
    vocabulary = share(spark, terms.values.unique())
    vectors = _document_vectors(docs, vocabulary)
    n_documents, total_length = vectors.agg(count("*"), F.sum("length")).first()
    relative_length = (
        f"{ranking.b_percent * n_documents}BD * length div {total_length or 1}"
    )
    damping = expr(
        f"{ranking.k1_tenths} * ({100 - ranking.b_percent} + {relative_length})"
    )
    vectors = vectors.withColumn("damping", damping)

    query_vectors = term_counts(terms, vocabulary.value)
    weights = _idf_weights(vectors, n_documents, len(vocabulary.value))
    non_empty_indices = np.flatnonzero(np.diff(query_vectors.bounds))
    results = spark.range(0).selectExpr(
        "id AS item", "id AS doc_id", "id AS score", "int(id) AS rank"
    )
    if len(non_empty_indices):
        query_tree = MaxTree(
            query_vectors._replace(
                values=query_vectors.values * weights[query_vectors.terms]
            ).take(non_empty_indices)
        )
        broadcast_tree = share(spark, query_tree)
        min_scores = np.ones(len(non_empty_indices), np.int64)
        is_sampled = pmod(xxhash64("doc_id"), lit(FIRST_BATCH_SIZE)) == 0
        sample_hits = settle(
            _best(
                _local_top_k(
                    vectors.filter(is_sampled), broadcast_tree, min_scores, ranking.k
                ),
                ranking.k,
            )
        )
        kth_hits = sample_hits.filter(col("rank") == ranking.k).toArrow()
        min_scores[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
        remaining_hits = _local_top_k(
            vectors.filter(~is_sampled), broadcast_tree, min_scores, ranking.k
        )
        results = _best(remaining_hits.union(sample_hits.drop("rank")), ranking.k)
    id_mapping = pa.table(
        {
            "item": np.arange(len(non_empty_indices)),
            "item_id": queries["item_id"].take(non_empty_indices),
        }
    )
    return results.join(broadcast(spark.createDataFrame(id_mapping)), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def search_documents(
    docs: DataFrame, queries: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top documents for each query (``item_id``, ``text``): 1-based ``rank``, ``doc_id`` and ``score``.

    Scores are BM25 without its constant factor, in billionths, and repeated query terms count once per occurrence.
    Only positive scores are returned, with ties broken by ascending ``doc_id``.

    Null or empty texts have no terms: such queries return no rows, and such documents are excluded from the corpus
    statistics. Long texts are not truncated. In both inputs, rows with a null id are dropped and the rest are
    deduplicated by id. The result is empty if either input is empty, and other columns are ignored.
    """
    deduplicated = (
        queries.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.max(text_or_empty()).alias("text"))
    )
    blocks = split_into_blocks(deduplicated, ranking.block_bytes)
    return reduce(
        DataFrame.union, (_search_block(docs, block, ranking) for block in blocks)
    )


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 corpus documents for each benchmark item."""
    return search_documents(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
