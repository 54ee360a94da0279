"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots each
source fills. A source's slots, numbered across all shards, are mapped through a pseudorandom permutation of its block
indexes, so blocks are sampled without replacement within an epoch. Planning uses only document sizes and DataFrame
operations, and all randomness comes from seeded hashes, so reruns and task retries are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    join_to_documents,
    read_documents,
    select_texts,
    with_replaced_text,
    words,
)
from tillhouse.llm.steps import let, with_prefix_sums
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize

# Number of bands for prefix sums over sources and over a source's shards, and the minimum for its documents.
NUM_BANDS = 1024
# Bin width for the range join that matches a slot's sampled ticket to the source that owns it.
TICKETS_PER_CELL = 64
SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 512
    slots_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.slots_per_shard) < 1
        ):
            raise ValueError(
                "the share can't be negative, and epochs, blocks and shards must hold something"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sizes`` has each document's ``source`` and ``size`` in words, and ``targets`` each source's ``source_size`` and
    ``target``. Each row of ``spans`` assigns ``length`` words of a document, from word index ``start``, to an
    ``offset`` within a ``slot`` of a ``shard``, for one ``epoch`` of its source.
    """

    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and ``size`` in words of each document. Null text has size 0.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = select_texts(docs, col("source").cast("string").alias("source")).filter(
        "doc_id IS NOT NULL"
    )
    word_counts = texts.select(
        "doc_id",
        xxhash64("text").alias("hash"),
        "source",
        F.size(words("text")).alias("size"),
    )
    deduplicated = word_counts.groupBy("doc_id").agg(
        F.min(struct("hash", "source", "size")).alias("row")
    )
    return materialize(
        deduplicated.selectExpr("doc_id", "row.source", "bigint(row.size) AS size")
    )


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = number_rows(
        sizes.select("source").distinct(), asc_nulls_last("source")
    ).rows
    cycle_index = (col("position") % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate target word counts by weight, capping sources at ``max_epochs`` and redistributing the excess by weight."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = lookup(totals, weights, "source", "left", null_safe=True)
    sources = materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    capacity = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    scale, next_scale = -1.0, 0.0
    while next_scale is not None and next_scale > scale * (1 + 1e-12):
        scale = next_scale
        is_capped = capacity <= weight * scale
        remaining_words = F.sum("source_size") * config.share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
    return sources.withColumn("target", least(capacity, weight * scale))


def _source_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's quota in ``words`` and ``blocks``, and its range of sampling tickets (one per block)."""
    block_words = config.block_words
    word_quotas = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS words"
    ).filter("words > 0")
    quotas = word_quotas.withColumn(
        "per_epoch", expr(f"(source_size + {block_words - 1}) div {block_words}")
    ).withColumn(
        "blocks",
        expr(
            f"(words div source_size) * per_epoch + (words % source_size + {block_words - 1}) div {block_words}"
        ),
    )
    band = pmod(xxhash64("source"), lit(NUM_BANDS))
    return materialize(
        with_prefix_sums(quotas, band, ["source"], first_ticket=col("blocks"))
    )


def _shortfall_shards(
    quotas: DataFrame, sampled_counts: DataFrame, first_shard: int, shard_size: int
) -> DataFrame:
    """Allocate the quota left unfilled by sampling to consecutive extra shards of ``shard_size`` slots."""
    totals = lookup(
        quotas,
        sampled_counts.groupBy("source").agg(F.sum("drawn").alias("won")),
        "source",
        "left",
        null_safe=True,
    )
    shortfalls = totals.selectExpr(
        "source", "blocks - coalesce(won, 0) AS short"
    ).filter("short > 0")
    offsets = with_prefix_sums(
        shortfalls,
        pmod(xxhash64("source"), lit(NUM_BANDS)),
        ["source"],
        first=col("short"),
    )
    parts = offsets.selectExpr(
        "*",
        f"explode(sequence(first div {shard_size}, (first + short - 1) div {shard_size})) AS part",
    )
    slot_count_expr = f"least((part + 1) * {shard_size}, first + short) - greatest(part * {shard_size}, first) AS drawn"
    return materialize(
        parts.selectExpr("source", f"part + {first_shard} AS shard", slot_count_expr)
    )


def _shard_counts(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Count each source's slots per shard (``drawn``), with its running total over previous shards (``earlier``).

    Every slot samples one ticket with replacement, so a shard's counts are multinomial. Extra shards then cover any
    shortfall against a source's quota.
    """
    num_slots = quotas.agg(F.sum("blocks")).first()[0] or 0
    ticket = pmod(xxhash64(lit(config.seed), "id"), lit(max(num_slots, 1))).alias(
        "ticket"
    )
    draws = quotas.sparkSession.range(num_slots).select(
        expr(f"id div {config.slots_per_shard} AS shard"), ticket
    )
    bins_expr = f"sequence(first_ticket div {TICKETS_PER_CELL}, (first_ticket + blocks - 1) div {TICKETS_PER_CELL})"
    ticket_ranges = quotas.selectExpr(
        "source", "first_ticket", "blocks", f"explode({bins_expr}) AS cell"
    )
    join_condition = f"ticket div {TICKETS_PER_CELL} = cell AND ticket - first_ticket BETWEEN 0 AND blocks - 1"
    sampled_counts = materialize(
        draws.join(ticket_ranges, expr(join_condition))
        .groupBy("source", "shard")
        .agg(count("*").alias("drawn"))
    )
    shortfall_counts = _shortfall_shards(
        quotas,
        sampled_counts,
        -(-num_slots // config.slots_per_shard),
        config.slots_per_shard,
    )
    band = expr(f"shard div {NUM_BANDS}")
    return with_prefix_sums(
        sampled_counts.union(shortfall_counts),
        band,
        ["shard"],
        ["source"],
        earlier=col("drawn"),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``size`` - 1 determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _assign_slots(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a source ``block`` to each slot, along with the source's remaining word quota (``room``).

    A source gets no more slots once it meets its quota, and its last block is truncated to meet it exactly. A source's
    trailing partial block comes last in every epoch.
    """
    counts = lookup(
        _shard_counts(quotas, config), quotas, "source", null_safe=True
    ).filter("earlier < blocks")
    # Each row explodes into many slots, which AQE can't anticipate when it coalesces small partitions.
    num_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw = expr("explode(sequence(earlier, least(earlier + drawn, blocks) - 1))")
    draws = counts.repartition(num_partitions, "shard").withColumn("draw", draw)
    draws = draws.selectExpr(
        "*", "draw div per_epoch AS epoch", "draw % per_epoch AS turn"
    )
    draws = draws.withColumn("key", xxhash64(lit(config.seed), "source", "epoch"))
    position = col("turn")
    full_blocks = expr(f"source_size div {config.block_words}")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "source", "draw"
    )
    return draws.withColumn("slot", row_number().over(shard_window) - 1).select(
        "shard",
        "slot",
        "source",
        "epoch",
        when(position < full_blocks, permute_index(position, full_blocks, col("key")))
        .otherwise(position)
        .alias("block"),
        expr(f"words - epoch * source_size - turn * {config.block_words} AS room"),
    )


def _block_parts(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Order each source's documents pseudorandomly and return the span of each document within each ``block``."""
    block_words = config.block_words
    num_bands = max(NUM_BANDS, math.isqrt(sizes.count()))
    band = pmod(xxhash64(lit(config.seed), "doc_id"), lit(num_bands))
    offsets = with_prefix_sums(
        sizes.filter("size > 0"), band, ["doc_id"], ["source"], first=col("size")
    )
    parts = offsets.selectExpr(
        "*",
        f"explode(sequence(first div {block_words}, (first + size - 1) div {block_words})) AS block",
    )
    return parts.withColumn(
        "start", expr(f"greatest(block * {block_words} - first, 0)")
    ).selectExpr(
        "source",
        "block",
        "doc_id",
        "start",
        f"least((block + 1) * {block_words} - first, size) - start AS length",
        f"first + start - block * {block_words} AS offset",
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix from the output of :func:`document_sizes` and ``weights``, a table of ``source`` and ``weight``.

    Each source contributes its target, rounded to a whole word. Null is treated as a regular source. Sources with a
    missing, null or negative weight contribute nothing, nor do documents without words. Long documents span multiple
    blocks. Empty input produces an empty mix, and extra columns are ignored.
    """
    targets = source_targets(sizes, weights, config)
    slots = _assign_slots(_source_quotas(targets, config), config).alias("slots")
    parts = _block_parts(sizes, config).alias("parts")
    joined = slots.join(
        parts,
        expr(
            "slots.source <=> parts.source AND slots.block = parts.block AND offset < room"
        ),
    )
    spans = joined.selectExpr(
        "shard",
        "slot",
        "offset",
        "slots.source",
        "epoch",
        "doc_id",
        "start",
        "least(length, room - offset) AS length",
    )
    return MixPlan(sizes, targets, spans)


def sampled_word_counts(plan: MixPlan) -> DataFrame:
    """Return each document's sampled word count (``taken``, including repeats) with its source's size and target."""
    sampled_counts = plan.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    joined = lookup(
        plan.sizes.join(sampled_counts, "doc_id", "left"),
        plan.targets,
        "source",
        null_safe=True,
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def _slice_spans(all_words: Column) -> Column:
    """Return the slice of ``all_words`` for each of a document's ``spans``."""

    def slice_span(word_array: Column, span: Column) -> Column:
        return F.slice(
            word_array, (span["start"] + 1).cast("int"), span["length"].cast("int")
        )

    return let(
        all_words,
        lambda word_array: transform(
            "spans", lambda span: slice_span(word_array, span)
        ),
    )


def mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as training blocks: the ``words`` and ``source`` for each ``slot`` of each ``shard``.

    Null or empty texts appear in no block, and long texts span several. Rows with a null id are dropped, and the rest
    are deduplicated by id. An empty plan produces no blocks, and extra columns are ignored.
    """
    doc_spans = plan.spans.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("spans")
    )
    exploded_spans = inline_outer(
        arrays_zip(
            col("spans").alias("span"), _slice_spans(words("text")).alias("words")
        )
    )
    parts = (
        join_to_documents(docs, doc_spans, "inner")
        .select(exploded_spans)
        .select("span.*", "words")
    )
    sorted_parts = sort_array(collect_list(struct("offset", "words")))
    return parts.groupBy("shard", "slot", "source").agg(
        flatten(sorted_parts["words"]).alias("words")
    )


def mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as rows of ``docs``: one per sampled document and epoch, containing only the sampled words.

    A fully sampled document keeps its exact text.
    """
    spans = sort_array(collect_list(struct("start", "length"))).alias("spans")
    doc_spans = plan.spans.repartition("doc_id").groupBy("doc_id", "epoch").agg(spans)
    words_with_whitespace = regexp_extract_all(
        "text", lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*+"), 0
    )
    return with_replaced_text(
        join_to_documents(docs, doc_spans, "inner"),
        array_join(flatten(_slice_spans(words_with_whitespace)), ""),
    )


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan the default mix: 1.5 times the corpus, with source weights cycling through 3, 1, 2 and at most two epochs."""
    sizes = document_sizes(docs)
    return plan_mix(sizes, cyclic_weights(sizes))


def source_mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document in the corpus."""
    return sampled_word_counts(standard_mix(read_documents(spark, sf_dir)))
