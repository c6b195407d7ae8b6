"""Tests for the corpus pipeline, both per stage on constructed cases and end to end."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hallwatch.llm.tables import read_table
from hallwatch.runtime import materialize
from tests.llm.support import index_by_id
from tests.support import table, collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def clean_texts(spark, sample_dir):
    """Return four long texts from high-quality sample documents that overlap neither each other nor the benchmark."""
    labeled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    benchmark_texts = [
        text for _, text in read_table(spark, sample_dir, "benchmark").collect()
    ]
    selected_texts = []
    for (text,) in (
        labeled_df.filter("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .select("text")
        .collect()
    ):
        body = " ".join(line for line in text.split("\n") if len(line) > 200)
        seen = "".join([*selected_texts, *benchmark_texts])
        if len(body) > 2000 and not any(
            body[start : start + 25] in seen for start in range(0, len(body) - 25, 25)
        ):
            selected_texts.append(body)
        if len(selected_texts) == 4:
            return selected_texts
    raise AssertionError("The sample has too few clean texts.")


def test_each_stage_removes_expected_documents(spark, sample_dir, clean_texts):
    first, second, third, fourth = clean_texts
    leaked_item = read_table(spark, sample_dir, "benchmark").first().text
    texts = [
        first,
        second,
        first,
        f"{second} coda",
        f"{third}\n{first[:600]}",
        f"{fourth} {leaked_item}",
        "$$$ ### " * 200,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in enumerate([*texts, first[100:1000]])
    ]
    docs_df = table(spark, SCHEMA, [*rows, rows[0]])
    docs_df = docs_df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("kept", "row", "number", "kept_text", "slot")
        ),
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, sample_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs_df.select("doc_id"))]
        )
    assert ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 7],
        [0, 1, 4, 5, 7],
        [0, 1, 4, 5],
        [0, 1, 4],
    ]

    mixed_rows = index_by_id(corpus_pipeline.mix_to_weights(spark, docs_df, sample_dir))
    assert {
        doc_id: (row.text, row.n_chars, row.kept_text)
        for doc_id, row in mixed_rows.items()
    } == {
        doc_id: (text, len(text), "extra")
        for doc_id, text in [(0, first), (1, second), (4, f"{third}\n")]
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_and_empty_input(
    spark, sample_dir, clean_texts, name, stage
):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, clean_texts[0], None, None, None),
        (None,) * 5,
    ]
    docs_df = table(spark, SCHEMA, rows)
    assert index_by_id(stage(spark, docs_df, sample_dir))[3][:5] == rows[2]
    assert stage(spark, docs_df.limit(0), sample_dir).collect() == []


def test_pipeline_outputs_deduplicated_high_quality_documents_at_target_weights(
    spark, sample_dir
):
    mix_df = corpus_pipeline.run(spark, sample_dir)
    assert mix_df.count() == mix_df.select("text").distinct().count() > 500
    assert (
        mix_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .agg(F.avg("quality"))
        .first()[0]
        > 0.95
    )
    source_counts = (
        mix_df.groupBy("source", "target_weight")
        .agg(F.count_distinct("mix_slot"))
        .collect()
    )
    total_slots = sum(num_blocks for *_, num_blocks in source_counts)
    assert all(
        abs(num_blocks - weight * total_slots) < 1
        for _, weight, num_blocks in source_counts
    )
