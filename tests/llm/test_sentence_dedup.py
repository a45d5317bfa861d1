import re
import sys

import pytest
from pyspark.sql import functions as F

from peermatch.llm.queries import texts_without_repeats
from peermatch.llm.sentence_dedup import (
    SpanRule,
    drop_repeated_spans,
    remove_repeated_spans,
    repeated_spans,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
    words,
)
from tests.support import sample_data_path


def test_span_removal_matches_brute_force(spark, rng, any_limits):
    sentence_pool = [generate_prose(rng, 1) + " " for _ in range(6)]
    docs = [
        sentence_pool[:3] * (i % 3 == 0)
        + rng.choices(sentence_pool, k=rng.randrange(12))
        for i in range(60)
    ]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(docs):
        duplicate_indices = set()
        for start, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            duplicate_indices |= (
                {start, start + 1, start + 2} if span in seen else set()
            )
            seen.add(span)
        deduped_text = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        expected.append(
            (doc_id, deduped_text, len("".join(sentences)) - len(deduped_text))
        )
    assert collect_sorted_rows(
        remove_repeated_spans(table(spark, enumerate(map("".join, docs))))
    ) == sort_rows(expected)


def test_removes_duplicate_passages_and_keeps_short_repeats(spark, rng):
    passage = generate_prose(rng, 6)
    long_sentence = generate_prose(rng, 1, 55)
    short_sentences = "Yes. No. Maybe. Yes."
    a, b, c, d = (generate_prose(rng, 3) for _ in range(4))
    long_text = generate_prose(rng, 20_000)
    cases = [
        (f"{short_sentences}\n{passage}\n{long_sentence}",) * 2,
        (f"😀 {a} {passage.replace(' ', '  ')} {b}", f"😀 {a} {b}"),
        (f"{c}\n{long_sentence}\n{short_sentences} {d}", f"{c}\n{short_sentences} {d}"),
        (passage, ""),
        (f"{long_text} {passage} {long_text}", f"{long_text} "),
    ]
    result_df = remove_repeated_spans(
        table(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )


def test_removes_short_trailing_sentences_and_unpunctuated_duplicates(spark, rng):
    passage = f"{generate_prose(rng, 3)} So. It is."
    run_on = " ".join(words(rng, 120))
    a, b, c, d = (" ".join(words(rng, 30)) for _ in range(4))
    texts = [
        f"{passage} {a} {run_on} {b}",
        f"{passage} {generate_prose(rng, 3)}",
        f"{c} {run_on} {d}",
    ]
    _, (_, after_passage, _), (_, surrounding_text, n_removed) = collect_sorted_rows(
        remove_repeated_spans(table(spark, enumerate(texts)))
    )
    assert f"{passage} {after_passage}" == texts[1]
    assert surrounding_text == f"{c} {d}" and n_removed == len(run_on) + 1


def test_removes_entire_duplicate_that_starts_and_ends_mid_sentence(spark, rng):
    cases = []
    for lengths in [
        (14, 30, 7, 14),
        (14, 16, 17, 14),
        (16, 9, 3, 6, 17),
        (25, 26),
        (25, 25),
    ]:
        passage = ". ".join(" ".join(words(rng, n)) for n in lengths)
        a, b, c, d = (" ".join(words(rng, 5)) for _ in range(4))
        duplicate = f"😀 {c} {passage.replace(' ', '  ')} {d}."
        cases += [
            (f"{a} {passage} {b}.",) * 2,
            (duplicate, f"😀 {c} {d}." if sum(lengths) > 50 else duplicate),
        ]
    result_df = remove_repeated_spans(
        table(spark, enumerate(text for text, _ in cases))
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "text")) == dict(
        enumerate(expected for _, expected in cases)
    )


def brute_force_repeated_ranges(docs):
    """Return merged duplicate ranges per document by checking every sentence span and 51-word n-gram."""
    seen_spans = set()
    seen_ngrams = set()
    ranges_by_doc = {}
    for doc_id, text in sorted(docs):
        tokens, offsets = text.split(), [
            *(word.start() for word in re.finditer(r"\S+", text)),
            len(text),
        ]
        ngrams = (
            (hash(tuple(tokens[i : i + 51])), offsets[i], offsets[i + 51])
            for i in range(len(tokens) - 50)
        )
        duplicates = []
        for seen, spans in (seen_spans, SpanRule().spans(text)), (seen_ngrams, ngrams):
            for span, start, stop in spans:
                if span in seen:
                    duplicates.append((start, stop))
                seen.add(span)
        for start, stop in sorted(duplicates):
            ranges = ranges_by_doc.setdefault(doc_id, [])
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = ranges[-1][0], max(ranges[-1][1], stop)
            else:
                ranges.append((start, stop))
    return ranges_by_doc


def collect_repeated_ranges(spark, docs):
    return {
        row.doc.doc_id: list(map(tuple, row.ranges))
        for row in repeated_spans(table(spark, docs)).collect()
    }


def test_overlapping_and_periodic_duplicates_match_brute_force(spark, rng, any_limits):
    word_pool = generate_prose(rng, 12, 33).split()
    starts = (rng.sample(range(len(word_pool)), 2) for _ in range(40))
    texts = [
        " ".join(
            word
            for start in pair
            for word in word_pool[start : start + rng.randint(45, 90)]
        )
        for pair in starts
    ]
    docs = list(
        enumerate(
            [*texts, *texts[:3], "la " * 51, "la " * 52, "do re " * 40, "re do " * 26]
        )
    )
    assert collect_repeated_ranges(spark, docs) == brute_force_repeated_ranges(docs)


def test_detects_duplicates_with_few_complete_sentences_in_sample_data(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("documents", "sf0.1")
    }
    docs = [(doc_id, texts[doc_id]) for doc_id in (2943, 6118, 277, 3091, 290, 7658)]
    actual = collect_repeated_ranges(spark, docs)
    assert actual == brute_force_repeated_ranges(docs)
    for doc_id, n_words in (6118, 65), (3091, 61), (7658, 51):
        assert n_words in [
            len(texts[doc_id][start:stop].split()) for start, stop in actual[doc_id]
        ]


def test_handles_edge_case_rows(spark, rng):
    text_a = generate_prose(rng, 4)
    text_b = generate_prose(rng, 4)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, text_a),
        (50, text_b),
        (50, text_b),
        (50, "same id"),
    ]
    result_df = remove_repeated_spans(
        table(spark, [*unchanged, (-1, text_a), (51, text_b)])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [
            *((*row, 0) for row in unchanged),
            (-1, "", len(text_a)),
            (51, "", len(text_b)),
        ]
    )
    assert collect_sorted_rows(remove_repeated_spans(table(spark, []))) == []


def test_drop_repeated_spans_preserves_schema_and_updates_lengths(spark, rng):
    passage = generate_prose(rng, 4)
    docs_df = table(
        spark, enumerate([passage, passage, f"Mine. {passage}", None])
    ).withColumn("n", F.lit(-1))
    result_df = drop_repeated_spans(docs_df, length_column="n")
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == [
        (0, passage, *CONFLICTING_COLUMNS, -1),
        (2, "Mine. ", *CONFLICTING_COLUMNS, 6),
        (3, None, *CONFLICTING_COLUMNS, -1),
    ]


@pytest.mark.parametrize(
    "text, sentences",
    [
        (' "Go!" he said.\nPi is 3.14', ['"Go!"', "he said.", "Pi is 3.14"]),
        ("一。二！三", ["一。", "二！", "三"]),
        ("Well...  yes\r\n\r\nno. ", ["Well...", "yes", "no."]),
    ],
)
def test_splits_on_sentence_boundaries(text, sentences):
    assert [span for span, _, _ in SpanRule(1, 1).spans(text)] == sentences


def test_removes_long_duplicates_and_preserves_unique_texts_in_sample_data(spark):
    def hash_ngrams(text, n):
        tokens = text.split()
        return {
            hash(tuple(tokens[start : start + n]))
            for start in range(len(tokens) - n + 1)
        }

    deduped_texts = dict(
        collect_sorted_rows(
            texts_without_repeats(spark, sample_data_path("sf0.01")), "doc_id", "text"
        )
    )
    seen_short = set()
    seen_long = set()
    n_before = 0
    n_after = 0
    for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"]):
        short_ngrams = hash_ngrams(row["text"], 20)
        long_ngrams = hash_ngrams(row["text"], 50)
        if (
            not short_ngrams & seen_short
            and len(short_ngrams) >= len(row["text"].split()) - 19
        ):
            assert deduped_texts[row["doc_id"]] == row["text"]
        n_before += len(long_ngrams & seen_long)
        n_after += len(hash_ngrams(deduped_texts[row["doc_id"]], 50) & seen_long)
        seen_short |= short_ngrams
        seen_long |= long_ngrams
    assert n_after < 0.02 * n_before


def test_hashing_avoids_per_word_python_overhead(spark, rng, monkeypatch):
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow
    trace_events = spark.sparkContext.accumulator(0)

    def count_trace_event(frame, event, arg):
        if frame.f_globals.get("__name__", "").startswith("peermatch"):
            trace_events.add(1)
            return count_trace_event

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracing(batches):
            sys.settrace(count_trace_event)
            try:
                yield from func(batches)
            finally:
                sys.settrace(None)

        return original_map_in_arrow(df.coalesce(1), run_with_tracing, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", traced_map_in_arrow)
    passage = generate_prose(rng, 2_000)
    docs = [(0, f"one {passage}"), (1, f"other {passage}")]
    assert collect_repeated_ranges(spark, docs) == {
        1: [(len("other "), len(docs[1][1]))]
    }
    assert 0 < trace_events.value < len(passage.split()) / 2
