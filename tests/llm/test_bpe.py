import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peermatch.llm import word_cache
from peermatch.llm.bpe import BytePairCodec, PairMerger, RankQueue, load_ranks
from peermatch.llm.queries import token_round_trip
from peermatch.llm.word_cache import SPLIT_PATTERN, WordCache, resolve_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.support import sample_data_path

RANKS = load_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
EDGE_CASE_CHARS = "  ''stredlmvA1.-\n\t\r\x00\x1c\x85\xa0\u2003\u3000é°ᚠ’あ日²😀"


def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode(cache, texts):
    ids, lengths = cache.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]


EXPECTED = library(RANKS)
CACHE = WordCache(PairMerger(RANKS).encode_words)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=5))
def test_encoding_matches_tiktoken(texts):
    assert encode(CACHE, texts) == list(map(EXPECTED, texts))


def test_handles_merges_that_create_lower_ranked_pairs(rng):
    for _ in range(200):
        tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
        )
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *tokens]
            )
        }
        texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(20)]
        assert encode(WordCache(PairMerger(ranks).encode_words), texts) == list(
            map(library(ranks), texts)
        )


def test_full_cache_does_not_affect_encoding(rng, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 1500)
    cache = WordCache(PairMerger(RANKS).encode_words)
    for text in (generate_prose(rng, 5) for _ in range(5)):
        assert encode(cache, [text]) == [EXPECTED(text)]


def test_queue_drains_buckets_in_rank_order(rng):
    queue = RankQueue(300_000)
    ranks = [rng.choice([0, 63, 64, 4096, rng.randrange(300_000)]) for _ in range(999)]
    queue.push(ranks, range(999))
    assert [
        (rank, position) for rank, bucket in queue.drain() for position in bucket
    ] == sorted(zip(ranks, range(999)))


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_and_long_pre_tokens_round_trip(spark, rng, vocabulary):
    ranks = load_ranks(resolve_tokenizer_file(vocabulary))
    codec = BytePairCodec(spark, ranks)
    reference_encode = library(ranks)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        "a" * 30_001,
        "".join(rng.choices("acgt", k=30_000)),
        generate_prose(rng, 60_000),
    ]
    encoded_df = table(spark, [(None, text) for text in texts]).select(
        "text", codec.encode(F.col("text")).alias("ids")
    )
    rows = (
        encoded_df.withColumn("decoded", codec.decode(F.col("ids")))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"] == reference_encode(row["text"] or "")
            and row["decoded"] == (row["text"] or "").encode()
        )


def test_huge_pre_token_encodes_in_subquadratic_time(rng):
    text = "".join(rng.choices("acgt", k=500_000))
    tokens_by_rank = {rank: token for token, rank in RANKS.items()}
    assert b"".join(map(tokens_by_rank.get, encode(CACHE, [text])[0])) == text.encode()


def test_skips_unknown_ids_and_handles_empty_table(spark):
    codec = BytePairCodec(spark, RANKS)
    ids_df = table(
        spark, [(None,), ([-1, RANKS[b"a"], None, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(codec.decode(F.col("ids")))) == [
        (b"",),
        (b"a",),
    ]
    assert (
        collect_sorted_rows(table(spark, []).select(codec.encode(F.col("text")))) == []
    )


def test_sample_data_round_trips(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], EXPECTED(row["text"]), row["text"])
        for row in read_sample_rows("documents")
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_rows(
        token_round_trip(spark, sample_data_path("sf0.01"))
    ) == sort_rows(expected)
