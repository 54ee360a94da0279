from collections import Counter
from functools import partial

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, collect_sorted
from tests.support.sources import create_dataframe
from tillhouse.llm.steps import SHUFFLE_CLEANUP_KEY, settle
from tillhouse.runtime import run_concurrently


def write_corpus(spark, corpus_dir, docs, labels) -> str:
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, odd, tmp_path):
    high_quality = {n: generate_text(n, 120) for n in range(10, 40)}
    low_quality = {
        n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(40, 60)
    }
    # Document 60 shares a line with 10. Document 61 is 11 with different line breaks, so only shingling detects it.
    duplicates = {
        60: f"{generate_text(60, 100)}\n{generate_text(10, 12)}",
        61: generate_text(11, 120, line_words=50),
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (high_quality | low_quality | duplicates).items()
    ]
    docs = odd.unionByName(documents(spark, rows), allowMissingColumns=True)
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [
            (doc_id, int(doc_id in high_quality))
            for doc_id in high_quality | low_quality
        ],
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, corpus_dir))
        assert docs.dtypes == odd.dtypes
        stage_outputs.append(collect_sorted(docs, "doc_id", "text"))
    filtered, line_deduped, near_deduped = (
        {n: text for n, text in rows if n in range(10, 62)}
        for rows in stage_outputs[:3]
    )
    assert filtered == high_quality | duplicates
    assert line_deduped == high_quality | duplicates | {60: generate_text(60, 100)}
    assert near_deduped == high_quality | {60: generate_text(60, 100)}
    # Both small sources are upsampled to two full epochs.
    assert all(stage_outputs[3].count(row) == 2 for row in near_deduped.items())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert Counter(collect_sorted(packed.filter("start = 0"), "doc_id")) == Counter(
        row[:1] for row in stage_outputs[3]
    )
    assert packed.groupBy("sequence_id", "doc_id").count().filter("count > 1").isEmpty()


def test_each_stage_handles_edge_case_rows(spark, odd, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, odd, [(4, 1)])
    stages = (
        partial(stage, spark, odd, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    filtered, line_deduped, near_deduped, mixed, packed = run_concurrently(
        spark, *stages
    )
    assert collect_sorted(filtered) == collect_sorted(odd)
    assert (
        collect_sorted(line_deduped, "doc_id")
        == collect_sorted(near_deduped, "doc_id")
        == [(n,) for n in EDGE_CASE_TEXTS if n != 5]
    )
    assert set(collect_sorted(mixed, "doc_id")) == {
        (n,) for n in EDGE_CASE_TEXTS if n > 1
    }
    assert collect_sorted(packed.filter("start = 0"), "doc_id") == collect_sorted(
        odd, "doc_id"
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_empty_corpus_produces_no_sequences(spark, empty, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, empty, [])
    ).isEmpty()
