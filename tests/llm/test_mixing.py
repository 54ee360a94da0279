from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted
from tests.support.sources import create_dataframe
from tillhouse.llm import mixing
from tillhouse.llm.mixing import MixConfig

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def test_permutations_are_bijective_and_differ_by_key(spark):
    indexes = spark.range(2).selectExpr(
        "id AS key", "explode(array(1, 2, 7, 100)) AS size"
    )
    indexes = indexes.selectExpr("*", "explode(sequence(0, size - 1)) AS index")
    rows = collect_sorted(
        indexes.withColumn(
            "to", mixing.permute_index(col("index"), col("size"), col("key"))
        )
    )
    permutations = {
        (key, size): [row[3] for row in rows if row[:2] == (key, size)]
        for key, size, *_ in rows
    }
    assert all(
        sorted(permutation) == list(range(size))
        for (_, size), permutation in permutations.items()
    )
    assert (
        len(
            {
                tuple(permutations[0, 100]),
                tuple(permutations[1, 100]),
                tuple(range(100)),
            }
        )
        == 3
    )


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = create_dataframe(
        spark, [(1, "B", 10), (2, "a", 800), (3, "é", 190), (4, None, 0)], SIZES_SCHEMA
    )
    mix = mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes), MixConfig(block_words=16)
    )
    assert collect_sorted(mix.targets, "source", "weight") == [
        (None, 3),
        ("B", 3),
        ("a", 1),
        ("é", 2),
    ]
    expected = [
        (1, 10, 10, 20, 20),
        (2, 800, 800, 1100, 1100),
        (3, 190, 190, 380, 380),
        (4, 0, 0, 0, 0),
    ]
    assert collect_sorted(mixing.sampled_word_counts(mix).drop("source")) == expected


def test_shard_counts_are_multinomial_and_blocks_are_sampled_without_replacement(spark):
    sizes = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "10L AS size"
    )
    weights = create_dataframe(
        spark, [("0", 3), ("1", 1), ("unknown", 5)], "source string, weight int"
    )
    mix = mixing.plan_mix(
        sizes, weights, MixConfig(share=0.4, block_words=1, slots_per_shard=100)
    )
    spans = mix.spans.collect()
    assert Counter(span.source for span in spans) == {"0": 9000, "1": 3000}
    assert (
        len({(span.doc_id, span.start) for span in spans})
        == len({span[:2] for span in spans})
        == 12_000
    )
    counts = Counter(
        span.shard for span in spans if span.source == "1" and span.shard < 100
    ).values()
    assert mean(counts) == pytest.approx(25, abs=2) and variance(
        counts
    ) == pytest.approx(18.75, rel=0.5)


def test_mixed_blocks_and_documents_contain_planned_words(spark):
    rows = [
        (n, " ".join(f"{n}.{i}" for i in range(n * 3)), "xy"[n % 2]) for n in range(12)
    ]
    docs = documents(spark, rows)
    sizes = mixing.document_sizes(docs)
    mix = mixing.plan_mix(
        sizes,
        mixing.cyclic_weights(sizes),
        MixConfig(share=1.1, block_words=8, slots_per_shard=4),
    )
    spans = mix.spans.collect()
    planned = Counter(
        f"{span.doc_id}.{span.start + i}" for span in spans for i in range(span.length)
    )
    blocks = [row.words for row in mixing.mixed_blocks(docs, mix).collect()]
    assert (
        Counter(word for block in blocks for word in block) == planned
        and max(planned.values()) == 2
    )
    assert max(map(len, blocks)) == 8 and sum(len(block) < 8 for block in blocks) <= 3
    assert (
        Counter(
            word
            for row in mixing.mixed_documents(docs, mix).collect()
            for word in row.text.split()
        )
        == planned
    )


def test_edge_case_mix_is_independent_of_partitioning_and_uses_no_python_udfs(odd):
    mix = mixing.standard_mix(odd)
    sampled = collect_sorted(mixing.sampled_word_counts(mix), "doc_id", "size", "taken")
    sizes = {
        doc_id: len(brute_force.words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: size for doc_id, size, _ in sampled} == sizes and len(
        sampled
    ) == len(sizes)
    assert sum(row[2] for row in sampled) == pytest.approx(
        1.5 * sum(sizes.values()), abs=0.5
    )
    assert all(size <= n_sampled <= 2 * size for _, size, n_sampled in sampled)
    assert (
        collect_sorted(
            mixing.sampled_word_counts(mixing.standard_mix(odd.repartition(3))),
            "doc_id",
            "size",
            "taken",
        )
        == sampled
    )
    mixed = mixing.mixed_documents(odd, mix)
    assert mixed.columns == odd.columns and (
        3,
        EDGE_CASE_TEXTS[3],
        "extra",
    ) in collect_sorted(mixed, "doc_id", "text", "spans")
    assert "Python" not in mixed._jdf.queryExecution().toString()
    assert mixing.mixed_blocks(odd, mix).agg(F.sum(F.size("words"))).first()[0] == sum(
        row[2] for row in sampled
    )


def test_many_small_sources_match_reference_targets_with_bounded_shard_size(spark):
    sizes = {f"{n:04}": 1 + n * n % 17 for n in range(900)}
    weights, targets = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sizes)}, {}
    while len(targets) < len(sizes):
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in uncapped.items()
        }
    sizes_df = create_dataframe(
        spark,
        [(int(source), source, size) for source, size in sizes.items()],
        SIZES_SCHEMA,
    )
    mix = mixing.plan_mix(
        sizes_df,
        mixing.cyclic_weights(sizes_df),
        MixConfig(block_words=8, slots_per_shard=50),
    )
    spans = mix.spans.collect()
    assert max(Counter(span.shard for span in spans).values()) == 50
    sampled_counts = Counter(span.source for span in spans for _ in range(span.length))
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_empty_table(empty):
    assert mixing.sampled_word_counts(mixing.standard_mix(empty)).isEmpty()
