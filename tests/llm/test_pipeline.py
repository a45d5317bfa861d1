"""Corpus pipeline tests on synthetic documents seeded with duplicates and a placeholder insult."""

import pytest

import corpus_pipeline
from peermatch.storage.scratch import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_prose,
    collect_sorted_rows,
    table,
)


def write_data_dir(spark, data_dir, texts, labels):
    table(spark, texts).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, rng, tmp_path):
    clean = {i: generate_prose(rng, 20) for i in range(120)}
    unique_text = generate_prose(rng, 20)
    toxic = {i: f"{generate_prose(rng, 5)} You snollygoster." for i in range(200, 240)}
    duplicates = {
        300: clean[0],
        301: f"{clean[1]} The end.",
        302: f"{unique_text} {clean[2]}",
        303: clean[3][:459],
    }
    edge_cases = {400: None, 401: "", 402: generate_prose(rng, 20_000), None: "No id."}
    texts = clean | toxic | duplicates | edge_cases
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic][:-5]]
    data_dir = write_data_dir(spark, tmp_path, [*texts.items(), (5, clean[5])], labels)
    removed_ids_by_stage = [set(toxic), {0, 400}, {301}, {303}]

    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    for (stage_name, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage
    ):
        input_dtypes, docs_df, remaining_ids = (
            docs_df.dtypes,
            stage(run_stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        ), stage_name
    assert set(collect_sorted_rows(docs_df)) == {
        (i, f"{unique_text} " if i == 302 else texts[i], *CONFLICTING_COLUMNS)
        for i in remaining_ids
    }

    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((row.doc_id for row in chunks if row.piece == 0), key=str) == sorted(
        remaining_ids, key=str
    )
    assert all(
        row.offset + row.length <= 2048 and len(row.token_ids) == 4 * row.length
        for row in chunks
    )


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_handles_empty_and_null_only_tables(spark, tmp_path, texts):
    chunks_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, texts, []))
    assert collect_sorted_rows(chunks_df, "doc_id", "length") == [(None, 1)] * len(
        texts
    )
