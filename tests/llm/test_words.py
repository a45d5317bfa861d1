import re
import sys
from bisect import bisect_left
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import xxhash

from peermatch.llm.sentence_dedup import RUN_ON_WORDS, SpanRule
from peermatch.llm.word_runs import runs, find_anchored_segments
from peermatch.llm.words import WHITE_SPACE, TokenizedTexts

SENTENCE_END = re.compile(r"""[\n.!?…。！？](?:(?<=[\n。！？])\s*|["')\]”’»]*\s+)""")
INNER_WORD = re.compile(r"(\S+)\s+(?=\S)")


@pytest.fixture
def batches(rng):
    # Synthetic texts built from random characters and word fragments.
    fragments = [
        *"ab.!?…。！？\"')]”’»é😀一\n\r\x1c\x85\xa0 　\0   ",
        "la " * 30,
        "w x y z ",
    ]
    sizes = (
        [rng.choice([0, 1, 3, 20, 200]) for _ in range(rng.randrange(6))]
        for _ in range(150)
    )
    return [
        ["".join(rng.choices(fragments, k=size)) for size in batch] for batch in sizes
    ]


def list_spans(tokenized, starts, ends):
    return list(
        zip(
            tokenized.rows(starts),
            map(bytes.decode, tokenized.joined(starts, ends)),
            *tokenized.ranges(starts, ends),
        )
    )


def reference_sentences(text, long_words):
    text_start = len(text) - len(text.lstrip())
    for start, stop in pairwise(
        [
            text_start,
            *(match.end() for match in SENTENCE_END.finditer(text, text_start)),
            len(text),
        ]
    ):
        if words := text[start:stop].split():
            inner_words = (
                INNER_WORD.finditer(text, start, stop)
                if len(words) > long_words
                else ()
            )
            split_offsets = (
                word.end()
                for word in inner_words
                if xxhash.xxh32_intdigest(word[1].encode()) % RUN_ON_WORDS == 0
            )
            yield from (
                (text[begin:end].split(), begin, end)
                for begin, end in pairwise([start, *split_offsets, stop])
            )


def reference_spans(text, rule):
    sentences = list(reference_sentences(text, rule.long_words))
    word_offsets = [0, *accumulate(len(words) for words, _, _ in sentences)]

    def find_min_span_end(start):
        default_end = max(
            start + rule.n_sentences,
            bisect_left(word_offsets, word_offsets[start] + rule.min_words),
        )
        return min(
            default_end,
            bisect_left(word_offsets, word_offsets[start] + rule.long_words),
        )

    for start, (end, next_end) in enumerate(
        pairwise(map(find_min_span_end, range(len(word_offsets))))
    ):
        for last in range(end - 1, min(max(end, next_end - 1), len(sentences))):
            span = sentences[start : last + 1]
            yield " ".join(word for words, _, _ in span for word in words), span[0][
                1
            ], span[-1][2]


def reference_ngrams(text, width):
    words = text.split()
    offsets = [*(word.start() for word in re.finditer(r"\S+", text)), len(text)]
    return [
        (" ".join(words[i : i + width]), offsets[i], offsets[i + width])
        for i in range(len(words) - width + 1)
    ]


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(1, 1, 1), SpanRule(2, 5, 3), SpanRule(2, 3, 7)]
)
def test_batched_spans_match_reference_implementation(batches, rule):
    for texts in batches:
        expected = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in reference_spans(text, rule)
        ]
        assert (
            list_spans(*rule.locate(pa.array(["Sliced off.", *texts])[1:])) == expected
        )


@pytest.mark.parametrize("width", [1, 4, 23, 51])
def test_each_ngram_is_in_one_segment_and_equal_ngrams_share_an_anchor(batches, width):
    anchor_by_ngram = {}
    for texts in batches:
        tokenized = TokenizedTexts(pa.array(texts, pa.string()))
        starts, ends = runs(tokenized, width)
        expected = [
            (row, *ngram)
            for row, text in enumerate(texts)
            for ngram in reference_ngrams(text, width)
        ]
        assert list_spans(tokenized, starts, ends) == expected
        segments = zip(*find_anchored_segments(tokenized, width))
        ngram_anchors = [
            (ngram_start, anchor)
            for start, end, anchor in segments
            for ngram_start in range(start, end - width + 1)
        ]
        assert [ngram_start for ngram_start, _ in ngram_anchors] == starts.tolist()
        for ngram, (_, anchor) in zip(tokenized.joined(starts, ends), ngram_anchors):
            assert anchor_by_ngram.setdefault(ngram, anchor) == anchor
