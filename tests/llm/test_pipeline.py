"""Run the pipeline on the sample corpus and validate each stage's output against its input."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

import corpus_pipeline
from quayside.llm.queries import read_table
from quayside.llm.scratch import Scratch
from quayside.workspace import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Map each stage name to its input and output rows."""
    docs_df = with_clashing_columns(read_table(spark, sample, "documents"))
    docs_df = docs_df.selectExpr("*", "'own' AS score", "'own' AS spans")
    rows_by_stage, before = {}, docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample), name)
        rows_by_stage[name] = before, (before := docs_df.collect())
    return rows_by_stage


def test_all_stages_except_last_preserve_input_columns(stages):
    for before, after in list(stages.values())[:-1]:
        assert list(after[0].asDict()) == list(before[0].asDict())
        assert all(
            (row.score, row.spans, row.n_chars) == ("own", "own", len(row.text))
            for row in after
        )
        assert_clashing_columns_kept(after)


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(spark, sample, stages):
    retained_ids = {row.doc_id for row in stages["toxicity"][1]}
    outcomes = Counter(
        (row.toxic, row.doc_id in retained_ids)
        for row in read_table(spark, sample, "labels").collect()
    )
    assert outcomes[1, False] >= 4 * outcomes[1, True]
    assert outcomes[0, True] >= 50 * outcomes[0, False]


def test_near_duplicates_stage_keeps_first_document_per_cluster(stages):
    before, after = stages["near_duplicates"]
    clusters = brute_force.near_duplicate_classes(
        [(row.doc_id, row.text) for row in before]
    )
    assert sorted(row.doc_id for row in after) == sorted(
        {cluster_id for _, cluster_id, _ in clusters}
    )


def test_suffix_array_dedup_stage_removes_repeated_passages(stages):
    before, after = stages["suffix_array_dedup"]
    deduplicated = brute_force.remove_repeated_bytes_naive(
        [row.text for row in before],
        200,
        only=lambda passage: len(passage) >= 400 or len(passage.split()) > 50,
    )
    expected = {
        row.doc_id: kept_bytes.decode(errors="ignore")
        for row, (_, kept_bytes) in zip(before, deduplicated)
        if kept_bytes.strip()
    }
    assert (
        {row.doc_id: row.text for row in after}
        == expected
        != {row.doc_id: row.text for row in before}
    )


def test_removes_repeats_over_word_or_byte_threshold_and_keeps_stock_phrases(
    spark, sample
):
    many_words = generate_text("words", 51, 99)
    many_bytes = generate_text("bytes", 30, 10**15)
    stock_phrase = generate_text("stock", 50, 99)
    assert 200 < len(many_words.encode()) < 400 and len(stock_phrase.encode()) > 200
    passages = [many_words, many_bytes, stock_phrase] * 2
    rows = [
        (doc_id, f"{doc_id} {passage} {doc_id}")
        for doc_id, passage in enumerate(passages)
    ]
    edge_case_rows = [(6, many_words), (7, None), (8, " ")]
    actual = corpus_pipeline.cut_repeats(
        spark, make_documents_df(spark, rows + edge_case_rows), sample
    ).collect()
    expected = {
        doc_id: text if stock_phrase in text else f"{doc_id}{doc_id}"
        for doc_id, text in rows
    }
    assert {row.doc_id: row.text for row in actual} == expected | {7: "", 8: " "}


def test_mixing_upsamples_by_50_percent_and_all_documents_are_packed(stages):
    words_before, words_after = (
        sum(len(brute_force.split_words(row.text)) for row in rows)
        for rows in stages["source_mixing"]
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10)
    mixed, pieces = stages["packing"]
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert (
        len({row.sequence_id for row in pieces})
        <= 1.01 * sum(row.length for row in pieces) / 2048
    )


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_scratch_deletes_intermediate_files_and_keeps_results(spark):
    with Scratch(spark, "example") as scratch:
        step_df = scratch.step(spark.range(3))
        result_df = scratch.result(step_df)
        step_files = step_df.inputFiles()
    assert result_df.count() == 3
    assert step_files and not any(
        Path(urlparse(file).path).exists() for file in step_files
    )


def test_scratch_step_limits_arrow_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    with Scratch(spark, "example", batch_bytes=100_000) as scratch:
        sizes = [
            row.rows
            for row in scratch.step(
                texts_df.mapInArrow(get_batch_sizes, "rows BIGINT")
            ).collect()
        ]
    assert sum(sizes) == 100 and max(sizes) <= 11
    assert [
        row.rows
        for row in texts_df.mapInArrow(get_batch_sizes, "rows BIGINT").collect()
    ] == [100]
