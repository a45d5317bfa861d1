"""All URLs in these tests are synthetic."""

import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from peermatch.llm.queries import URL_RULES, url_verdicts
from peermatch.llm.url_filter import (
    UNKNOWN_LETTER_COST,
    count_page_words,
    count_words,
    judge_urls,
    segment_names,
    viterbi,
)
from tests.llm.corpus import sort_rows, collect_sorted_rows, table
from tests.support import sample_data_path

PAGES_SCHEMA = "page_id long, url string"
GOOD = "garden library recipe museum school travel".split()
BAD = "lucky bonus spin cash prize vegas".split()
NEUTRAL_WORDS = "best my online world city daily".split()


@pytest.fixture
def word_counts(spark):
    text = " ".join(
        [
            *GOOD,
            *BAD,
            *NEUTRAL_WORDS,
            "roads",
            "ro",
            "choose",
            "chooses",
            "pain",
            *["Spain"] * 5,
        ]
        * 50
    )
    return count_words(table(spark, [(1, text), (2, None)]), F.col("text"))


def test_viterbi_finds_minimum_cost_segmentation(rng):
    for _ in range(200):
        costs = {
            "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.uniform(1, 12)
            for _ in range(6)
        }
        name = "".join(rng.choices("ab", k=rng.randint(1, 8)))

        def compute_cost(parts):
            return sum(
                min(costs.get(part, 99), 3 + UNKNOWN_LETTER_COST * len(part))
                for part in parts
            )

        split_masks = product([False, True], repeat=len(name) - 1)
        segmentations = (
            [0, *(i for i, is_split in enumerate(mask, 1) if is_split), len(name)]
            for mask in split_masks
        )
        min_cost = min(
            compute_cost(name[start:stop] for start, stop in pairwise(bounds))
            for bounds in segmentations
        )
        actual = viterbi(name, costs, 3)
        assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
            min_cost
        )


def test_segments_names_using_corpus_word_counts(spark, word_counts):
    expected = [
        ["choose", "spain"],
        ["best", "casino", "online"],
        ["roads"],
        ["xqzw", "garden"],
        ["日本"],
        [],
    ]
    names_df = table(
        spark, [("".join(parts),) for parts in expected * 2], "name string"
    )
    result_df = segment_names(names_df, word_counts, ["casino", "ads"])
    assert collect_sorted_rows(result_df) == sort_rows(
        ("".join(parts), parts) for parts in expected
    )


def test_segmentation_vocabulary_includes_page_body_words(spark, tmp_path):
    # Synthetic test page.
    page = (
        1,
        "http://gardenlibrary.net/museumtravel",
        "<title>Home</title><p>garden library</p><p>museum travel</p>",
    )
    table(spark, [page], f"{PAGES_SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert url_verdicts(spark, str(tmp_path)).first().words == [
        "garden",
        "library",
        "net",
        "museum",
        "travel",
    ]


def test_page_word_counts_include_all_text_and_exclude_markup(spark):
    # Synthetic test pages; two are intentionally truncated.
    page = """<TITLE>Garden</TITLE><style>p{margin:0}</style><script>t="</p>";track()</script><!-- note -->
        <nav><a title="a > b">Home</a><a>Shop</a></nav><p><b>G</b>arden<br>caf&eacute;<footer>&copy; Shop</footer>"""
    pages_df = table(
        spark,
        [(page,), (None,), ("",), ("<title>Home",), ("<script>var",)],
        "html string",
    )
    assert dict(collect_sorted_rows(count_page_words(pages_df))) == {
        "garden": 2,
        "home": 2,
        "shop": 2,
        "café": 1,
    }


def test_applies_rules_and_handles_edge_case_rows(spark, word_counts, any_limits):
    long_host = "garden" * 2000
    cases = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        (
            "http://bestcasinobonus.com/fr/",
            "bestcasinobonus.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "http://bestcasinobonus.net/%zz",
            "bestcasinobonus.net",
            "/%zz",
            None,
            "block",
        ),
        (f"http://{long_host}/a\nb", long_host, "/a\nb", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/", "://")),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result_df = judge_urls(
        table(spark, [(i, case[0]) for i, case in rows], PAGES_SCHEMA),
        word_counts,
        URL_RULES,
    )
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sort_rows(
        (i, *case[1:]) for i, case in rows
    )


def test_classifies_held_out_hosts_by_word_features(spark, rng, word_counts):
    def make_url(topic_words):
        return f"http://{rng.choice(NEUTRAL_WORDS)}{''.join(rng.sample(topic_words, 2))}.net/{rng.choice(NEUTRAL_WORDS + topic_words)}"

    labelled_urls = list(
        {make_url(BAD if i % 5 == 0 else GOOD): i % 5 == 0 for i in range(400)}.items()
    )
    labels_df = table(
        spark, [*labelled_urls[:250], (None, None)], "url string, blocked boolean"
    )
    held_out = labelled_urls[250:]
    result_df = judge_urls(
        table(spark, enumerate(url for url, _ in held_out), PAGES_SCHEMA),
        word_counts,
        labels=labels_df,
    )
    is_correct = [
        (verdict == "block") == held_out[i][1]
        for i, verdict in collect_sorted_rows(result_df, "page_id", "verdict")
    ]
    assert sum(is_correct) >= 0.97 * len(held_out)


def test_empty_tables(spark, word_counts):
    assert (
        collect_sorted_rows(
            judge_urls(table(spark, [], PAGES_SCHEMA), word_counts.limit(0))
        )
        == []
    )


def test_blocks_only_spam_hosts_in_sample_data_when_no_rule_matches(spark):
    unmatched_rows = (
        url_verdicts(spark, sample_data_path("sf0.1")).filter("rule IS NULL").collect()
    )
    spam_pattern = re.compile(
        "ads-track|spam-farm|casino-win|adult-x|cheap-pills|free-bets"
    )
    assert {
        (bool(spam_pattern.search(row.host)), row.verdict) for row in unmatched_rows
    } == {(True, "block"), (False, "allow")}
