import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from peermatch.llm.exact_dedup import (
    ChunkingConfig,
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_manifests,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    table,
)
from tests.support import get_executed_plan


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        ]
    return sort_rows(results)


@pytest.fixture
def rows(rng):
    long_text = generate_prose(rng, 20_000)
    repeated_text = generate_prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + " ",
        "y" * 100_000,
        "A. B.",
        " B.A.",
        "A. B. B.",
        *[repeated_text] * 20,
    ]
    return [
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
        (None, "twice"),
        (None, "no id"),
    ]


def test_duplicates_match_group_by_text(spark, rows, any_limits):
    assert collect_sorted_rows(
        find_exact_duplicates(table(spark, rows))
    ) == brute_force_dedup(rows)


def test_dedup_keeps_one_full_row_per_text(spark, rows, any_limits):
    docs_df = table(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        row[:1] for row in brute_force_dedup(rows) if row[3]
    )
    assert {row[2:] for row in collect_sorted_rows(deduped_df)} == {
        tuple(CONFLICTING_COLUMNS)
    }


def test_fingerprint_collisions_are_resolved_by_content(spark):
    collision_config = ChunkingConfig(
        mean_segments=1, fingerprint=lambda chunk: F.length(chunk).cast("long")
    )
    manifests_df = build_chunk_manifests(
        table(spark, enumerate(["ab.cd.", "ab.ce.", "cd.ab.", "ab.cd."])),
        collision_config,
    )
    manifests = {row.doc.doc_id: tuple(row.recipe) for row in manifests_df.collect()}
    assert manifests[0] == manifests[3] == manifests[2][::-1]
    assert len(set(manifests.values())) == 3


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark, rng):
    text = generate_prose(rng, 2000) + "😀" * 700
    rows = (
        chunk_documents(table(spark, [(0, text), (1, "New start. " + text)]))
        .orderBy("position")
        .collect()
    )
    before, after = (
        [row.chunk for row in rows if row.doc.doc_id == doc_id] for doc_id in (0, 1)
    )
    assert "".join(before) == text
    assert len(before) > 20 and set(before[1:]) <= set(after)


def test_plan_has_no_python_udfs(spark):
    assert not any(
        node in get_executed_plan(build_chunk_manifests(table(spark, [(1, "a")])))
        for node in ("Python", "Pandas", "InArrow")
    )


def test_empty_table(spark):
    assert collect_sorted_rows(find_exact_duplicates(table(spark, []))) == []
