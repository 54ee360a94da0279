"""Corpus table readers and the conventions shared by all corpus operators.

A document is a row with ``doc_id`` and ``text``. Null text is treated as empty, and long text is never truncated.
Other columns are only read if an operator references them, so their names and values don't matter.

Operators that evaluate each text independently return a result for every row, including duplicates and rows with a
null id. Cross-document operators work on the output of :func:`deduplicate_by_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/benchmark.parquet")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def deduplicate_by_id(
    df: DataFrame, partition_cols: Sequence[str] = (), text: Column | str = "text"
) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the lowest text hash and dropping rows with a null id.

    ``partition_cols`` are columns that are determined by the id and by which ``df`` is already partitioned.
    """
    row_num = row_number().over(
        Window.partitionBy(*partition_cols, "doc_id").orderBy(xxhash64(text))
    )
    return (
        df.filter("doc_id IS NOT NULL")
        .withColumn("_place", row_num)
        .filter("_place = 1")
        .drop("_place")
    )


def join_to_documents(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join findings to deduplicated docs on ``doc_id``, adding ``text``. A ``document`` struct avoids name clashes."""
    nested = select_texts(docs, struct("*").alias("document")).drop("text")
    text = text_or_empty("document.text")
    return (
        deduplicate_by_id(nested, text=text)
        .join(findings, "doc_id", how)
        .withColumn("text", text)
    )


def with_replaced_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text and recomputing ``n_chars`` if that column exists."""
    df = df.select("document", text.alias("text"))
    document = col("document").withField("text", col("text"))
    if "n_chars" in df.schema["document"].dataType.names:
        document = document.withField("n_chars", char_length("text").cast("long"))
    return df.select(document.alias("document")).select("document.*")
