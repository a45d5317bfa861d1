import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from peermatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from peermatch.llm.queries import packed_pieces
from peermatch.llm.word_cache import resolve_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.support import sample_data_path

TOKENIZER = resolve_tokenizer_file("byte_bpe_50k.json")


def tokenize_into_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(stop - capacity, 0) : stop]
            yield doc_id, chunk_index, stop - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_bin_loads(slots):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def test_plan_matches_naive_best_fit_decreasing(rng):
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randrange(80)
        )
        slots = [
            (
                s.first_sequence + i // s.per_sequence,
                s.first_offset + i % s.per_sequence * s.length,
                s.length,
            )
            for s in plan_best_fit(Counter(lengths), capacity)
            for i in range(s.n_pieces)
        ]
        assert get_contiguous_bin_loads(slots) == best_fit_loads(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus(rng):
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packs_edge_case_rows_and_skewed_lengths(spark, rng, any_limits):
    random_texts = [
        "".join(rng.choices("  's1.\n\t\x1c\x85\xa0é’日😀", k=40)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        generate_prose(rng, 1000),
        *["Same."] * 30,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    packed_df = pack_pieces(
        tokenize_and_split(table(spark, rows), TOKENIZER, 32, 0), 32
    )
    expected = sort_rows(tokenize_into_chunks(rows, 32))
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "token_ids"
        )
        == expected
    )
    loads = get_contiguous_bin_loads(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert loads == best_fit_loads([chunk[3] for chunk in expected], 32)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


def test_accepts_empty_table_and_rejects_invalid_input(spark):
    assert (
        collect_sorted_rows(
            pack_pieces(tokenize_and_split(table(spark, []), TOKENIZER, 8, 0), 8)
        )
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 2"):
        pack_pieces(
            tokenize_and_split(table(spark, [(1, "a b c")]), TOKENIZER, 8, 0), 2
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            table(spark, []), resolve_tokenizer_file("word_bpe_49k.json"), 8, 0
        )


def test_sample_data_packs_with_high_utilization(spark):
    packed_df = packed_pieces(spark, sample_data_path("sf0.01"))
    chunks = tokenize_into_chunks(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")], 2048
    )
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == sort_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    loads = get_contiguous_bin_loads(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert max(loads) <= 2048 and sum(loads) > 0.99 * 2048 * len(loads)
