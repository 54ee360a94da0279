"""Exact corpus token statistics, computed from a single histogram of document token lengths.

The corpus is tokenized once. Lengths that sum to n tokens have at most sqrt(2n) distinct values, so the histogram
stays small, and its suffix sums give exact totals, quantiles and truncation statistics for any context limit.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, struct

from tillhouse.llm.corpus import read_documents, select_texts
from tillhouse.llm.encoding import encode_rows, broadcast_tokenizer
from tillhouse.llm.steps import map_rows, with_prefix_sums
from tillhouse.runtime import materialize

LENGTHS_PER_BAND = 1024


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return the ``doc_id`` and untruncated token ``length`` of each row.

    Null or empty text has length 0. Duplicate rows and rows with a null id are kept, and other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(rows):
        return (
            (doc_id, len(token_ids))
            for doc_id, token_ids in encode_rows(rows, tokenizer)
        )

    return map_rows(select_texts(docs), count_tokens, "doc_id long, length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``length``. Duplicate rows are counted, and empty input produces no rows.

    ``n_docs`` is the number of documents of this length. ``docs_at_least`` and ``tokens_at_least`` are suffix sums
    over this length and all greater ones, and ``total_docs`` and ``total_tokens`` are the corpus totals. ``quantile``
    is the fraction of documents of at most this length, and ``truncated_tokens`` is the corpus token count after
    truncating every document to this length.
    """
    counts = materialize(lengths.groupBy("length").agg(count("*").alias("n_docs")))
    doc_count = col("n_docs")
    token_count = col("n_docs") * col("length")
    band = expr(f"-(length div {LENGTHS_PER_BAND})")
    cumulative = with_prefix_sums(
        counts, band, [desc("length")], longer_docs=doc_count, longer_tokens=token_count
    )
    totals = counts.agg(
        struct(F.sum(doc_count).alias("docs"), F.sum(token_count).alias("tokens"))
    ).scalar()
    return cumulative.withColumn("total", totals).selectExpr(
        "length",
        "n_docs",
        "longer_docs + n_docs AS docs_at_least",
        "longer_tokens + n_docs * length AS tokens_at_least",
        "(total.docs - longer_docs) / total.docs AS quantile",
        "total.tokens - longer_tokens + longer_docs * length AS truncated_tokens",
        "total.docs AS total_docs",
        "total.tokens AS total_tokens",
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """For each ``fraction``, return the smallest ``length`` whose cumulative share of documents reaches it."""
    decimal_fractions = array(*(lit(Decimal(str(fraction))) for fraction in fractions))
    exploded = histogram.withColumn("fraction", explode(decimal_fractions))
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= fraction * total_docs"
    )
    return candidates.groupBy(col("fraction").cast("double").alias("fraction")).agg(
        F.min("length").alias("length")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    overflow = exploded.groupBy("context_limit", "total_tokens").agg(
        expr("max(if(length > context_limit, docs_at_least, 0)) AS truncated_docs"),
        expr(
            "max(if(length > context_limit, tokens_at_least - docs_at_least * context_limit, 0)) AS lost_tokens"
        ),
    )
    return overflow.selectExpr(
        "context_limit",
        "truncated_docs",
        "total_tokens - lost_tokens AS kept_tokens",
        "lost_tokens",
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the corpus token length histogram, with the quantile and truncated token total at each length."""
    return length_histogram(token_lengths(read_documents(spark, sf_dir)))
