"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Its output is checkpointed to
Parquet, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, regardless of their names. All stages process long texts without truncation, break ties by lowest ``doc_id``,
and return an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillhouse.llm import jaccard_join, line_dedup, mixing, packing, quality_classifier
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.steps import settle
from tillhouse.runtime import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and keep rows scoring at least 0.5.

    Null text is scored as an empty string. Duplicate rows and rows with a null ID are scored like any other row.
    """
    return quality_classifier.filter_by_score(
        docs, quality_classifier.train_corpus_classifier(docs, sf_dir)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their words.

    Null text is kept as an empty string. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles and keep the lowest ID in each cluster.

    Texts that are null or have no words are kept. Rows with a null ID are dropped, and the rest are deduplicated by ID.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the standard mix samples a document, containing only the sampled words.

    Null is treated as a separate source. Rows with no words or a null ID are never sampled, and duplicates count once.
    """
    return mixing.mixed_documents(docs, mixing.standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs, checksums and positions in the packed sequences.

    Duplicate rows and rows with a null ID are all packed, and null or empty text encodes to just the EOS token.
    Repeated samples of a document go into different sequences.
    """
    return packing.pack_documents(
        docs, epochs=mixing.MixConfig().max_epochs
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on a corpus and return the chunks of the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    packing.assemble_sequences(run(build_session(), sys.argv[1])).write.parquet(
        sys.argv[2]
    )
