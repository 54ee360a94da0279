"""Build a suffix array over many strings using the difference-cover algorithm, with a distributed sort at each step.

The algorithm is DC3 from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006). Strings
are represented as rows of ``string``, ``at`` (a zero-based offset) and ``symbol``. Each suffix keeps its ``at``
throughout the recursion: the lexicographic names of the triples at offsets 1, 4, 7, ... and 2, 5, 8, ... form two
shorter strings whose symbols are spaced with a ``stride`` of three.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lead,
    spark_partition_id,
)

from tillhouse.llm.steps import settle
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranges import constant_array
from tillhouse.operators.ranking import number_rows

# Tiebreakers appended to each sort key. They avoid skew by spreading equal suffixes across tasks.
POSITION_COLUMNS = ("string", "at")
TRIPLE_COLUMNS = ("symbol", "second", "third")

# No single sort key compares all three residues modulo 3, but any two can be compared. The recursion orders residues 1
# and 2. Residue 0 is compared with residue 1 or 2 by that many symbols, then by the rank of the next sampled suffix.
SKIPS = (1, 2)
# The two merges therefore have four entry kinds. Row i marks which kinds of preceding entry add to the rank of kind i.
RANK_CONTRIBUTIONS = np.array(
    [
        [0, 1, 0, 0],  # residue 0, merged with residue 1
        [1, 0, 0, 0],  # residue 1
        [0, 0, 1, 1],  # residue 0, merged with residue 2
        [0, 0, 1, 0],  # residue 2
    ]
)


def _lead(column: str, offset: int, stride: int) -> Column:
    """Return the value ``offset`` symbols ahead, or null (which sorts first) past the end of the string."""
    return lead(column, offset).over(
        Window.partitionBy("string", col("at") % stride).orderBy("at")
    )


def _residue(stride: int) -> Column:
    return expr(f"int(at div {stride} % 3)")


def _sum_by_suffix(df: DataFrame) -> DataFrame:
    """Sum the rows of each suffix, partitioning by string so the subsequent window can reuse the partitioning."""
    sum_exprs = [
        F.sum(name).alias(name) for name in df.columns if name not in POSITION_COLUMNS
    ]
    return df.repartition("string").groupBy(*POSITION_COLUMNS).agg(*sum_exprs)


def _sample_ranks(sample: DataFrame, depth: float, stride: int) -> DataFrame:
    """Rank the sampled suffixes by assigning lexicographic names to their triples, recursing on duplicate names."""
    if depth <= 3:
        return number_rows(sample, *TRIPLE_COLUMNS, *POSITION_COLUMNS).rows.selectExpr(
            *POSITION_COLUMNS, "position AS rank"
        )
    triple_ranks = number_rows(
        sample.select(*TRIPLE_COLUMNS).distinct(), *TRIPLE_COLUMNS
    )
    ranked = lookup(sample, triple_ranks.rows, TRIPLE_COLUMNS, null_safe=True)
    if triple_ranks.count == sample.count():
        return ranked.selectExpr(*POSITION_COLUMNS, "position AS rank")
    return _rank_terms(
        ranked.selectExpr(*POSITION_COLUMNS, "position AS symbol"),
        depth / 3,
        stride * 3,
    ).drop("symbol")


def _add_partition_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Increase each entry's ``rank`` by the number of preceding partition entries that contribute to its ``kind``."""
    running_counts = np.zeros((len(RANK_CONTRIBUTIONS), 1), np.int64)
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        running_counts = np.hstack(
            [running_counts[:, -1:], RANK_CONTRIBUTIONS[:, kinds]]
        ).cumsum(axis=1)
        ranks = batch["rank"].to_numpy() + running_counts[kinds, np.arange(len(kinds))]
        yield batch.set_column(
            batch.schema.get_field_index("rank"), batch.field("rank"), pa.array(ranks)
        )


def _merge_terms(keyed: DataFrame, stride: int) -> DataFrame:
    """Run both merges in one sort. Ranks are computed per partition, then offset by earlier partitions' counts."""
    residue = _residue(stride)
    merge_keys = [
        expr(
            f"named_struct('skip', {skip}, 'second', if({skip} = 2, second, NULL), 'rest', rank_{skip})"
        )
        for skip in SKIPS
    ]
    exploded = keyed.select(
        *POSITION_COLUMNS, "symbol", "rank", inline(array(*merge_keys))
    ).filter(residue.isin(0, col("skip")))
    # Spark's sort prefix compares the first key without reading the row, so put the most selective key first.
    merged = exploded.orderBy(
        "symbol", "skip", "second", "rest", *POSITION_COLUMNS
    ).selectExpr(
        *POSITION_COLUMNS,
        "symbol",
        "coalesce(rank, 0) AS rank",
        "2 * (skip - 1) + int(rank IS NOT NULL) AS kind",
    )
    slot = spark_partition_id() * len(RANK_CONTRIBUTIONS) + col("kind")
    local_ranks = settle(
        merged.mapInArrow(_add_partition_ranks, merged.schema)
        .withColumn("slot", slot)
        .drop("kind")
    )
    slot_counts = dict(local_ranks.groupBy("slot").count().collect())
    sizes = np.zeros(
        (
            max(slot_counts, default=0) // len(RANK_CONTRIBUTIONS) + 1,
            len(RANK_CONTRIBUTIONS),
        ),
        np.int64,
    )
    sizes.put(list(slot_counts), list(slot_counts.values()))
    offsets = constant_array(
        ((sizes.cumsum(axis=0) - sizes) @ RANK_CONTRIBUTIONS.T).ravel().tolist()
    )
    return local_ranks.select(
        *POSITION_COLUMNS, "symbol", (get(offsets, "slot") + col("rank")).alias("rank")
    )


def _rank_terms(symbols: DataFrame, depth: float, stride: int) -> DataFrame:
    """Return partial ranks that sum, per suffix, to the number of preceding suffixes. Sampled suffixes have one row."""
    lead_cols = _lead("symbol", 1, stride).alias("second"), _lead(
        "symbol", 2, stride
    ).alias("third")
    triples = settle(symbols.select(*POSITION_COLUMNS, "symbol", *lead_cols))
    sample_ranks = _sample_ranks(triples.filter(_residue(stride) > 0), depth, stride)
    ranked = _sum_by_suffix(
        triples.drop("third").unionByName(sample_ranks, allowMissingColumns=True)
    )
    # Materialize the window output, because a sort reads its input twice (first to sample the range boundaries).
    keyed = settle(
        ranked.withColumns(
            {f"rank_{skip}": _lead("rank", skip, stride) for skip in SKIPS}
        )
    )
    return _merge_terms(keyed, stride)


def suffix_array(symbols: DataFrame, depth: float = float("inf")) -> DataFrame:
    """Add ``position``, the zero-based rank of the suffix starting at each row among the suffixes of all strings.

    Suffixes that share their first ``depth`` symbols may appear in any order, which lets the recursion stop early.
    """
    partial_ranks = _rank_terms(symbols, depth, 1)
    is_sampled = _residue(1) > 0
    unsampled = (
        partial_ranks.filter(~is_sampled)
        .groupBy(*POSITION_COLUMNS, "symbol")
        .agg(F.sum("rank").alias("rank"))
    )
    positions = number_rows(
        partial_ranks.filter(is_sampled).union(unsampled), "rank", *POSITION_COLUMNS
    ).rows.drop("rank")
    if set(symbols.columns) - {*POSITION_COLUMNS, "symbol"}:
        return symbols.join(positions.drop("symbol"), list(POSITION_COLUMNS))
    return positions
