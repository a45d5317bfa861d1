"""HTML extraction tests. All pages are synthetic, and some have intentionally malformed markup."""

import html
import re

import pytest

from peermatch.llm.html_extraction import (
    extract_main_text,
    induce_wrappers,
    main_text,
    simple_tree_matching,
)
from peermatch.llm.queries import main_texts
from tests.llm.corpus import (
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.support import sample_data_path

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(rng, headline, paragraphs):
    """Build a page whose markup does not distinguish the template from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    optional_banner = "<div class=k><p>Sale!</p></div>" * rng.randrange(2)
    return (
        f"<div class=a>Welcome to our site</div>{optional_banner}<div class=b><h1>{headline}</h1>"
        f"<div class='c{rng.randrange(99)}'>{body}<p>Print this story</p></div>"
        f"<div class=d>Visitor {rng.random()}</div></div><div class=e>{'All rights reserved. ' * 80}</div>"
    )


def make_site_pages(host, pages):
    return [(f"http://{host}/{index}", page) for index, page in enumerate(pages)]


def extract_page_texts(spark, pages):
    result_df = extract_main_text(
        table(spark, [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA)
    )
    return [
        text for _, text in sorted(collect_sorted_rows(result_df, "page_id", "text"))
    ]


def test_alignment_detects_templates_in_non_semantic_markup(spark, rng, any_limits):
    articles = [
        [
            generate_prose(rng, 1),
            *(generate_prose(rng, 4) for _ in range(rng.randint(3, 8))),
        ]
        for _ in range(102)
    ]
    pages = [
        make_non_semantic_page(rng, article[0], article[1:]) for article in articles
    ]
    assert "All rights reserved" in main_text(pages[0])
    actual = extract_page_texts(
        spark,
        make_site_pages("large.example", pages[:100])
        + make_site_pages("small.example", pages[100:]),
    )
    assert actual == ["\n\n".join(article) for article in articles]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_duplicate_articles_are_not_treated_as_template(spark, rng, tag):
    article = [generate_prose(rng, 3) for _ in range(5)]
    articles = [
        article,
        article,
        article,
        article,
        [*article, "An update."],
        [*article, "Another update."],
    ]
    pages = [f"<{tag}><p>{'<p>'.join(paragraphs)}</{tag}>" for paragraphs in articles]
    assert extract_page_texts(
        spark, make_site_pages("a", pages[:3]) + make_site_pages("b", pages[3:])
    ) == ["\n\n".join(article) for article in articles]


def test_keeps_passage_shared_by_two_articles_but_removes_sitewide_boilerplate(
    spark, rng
):
    shared_passage = generate_prose(rng, 2)
    articles = [
        [generate_prose(rng, 4), shared_passage, generate_prose(rng, 4)]
        for _ in range(22)
    ]
    pages = [f"<article><p>{'<p>'.join(article)}</article>" for article in articles]
    actual = extract_page_texts(
        spark,
        make_site_pages("small.example", pages[:2])
        + make_site_pages("large.example", pages[2:]),
    )
    assert actual == ["\n\n".join(article) for article in articles[:2]] + [
        "\n\n".join(article[::2]) for article in articles[2:]
    ]


def test_wrappers_apply_to_unseen_pages(spark, rng):
    training_rows = [
        (
            i,
            "http://a/",
            make_non_semantic_page(rng, f"Old {i}", [generate_prose(rng, 9)]),
        )
        for i in range(4)
    ]
    unseen_df = table(
        spark,
        [
            (
                9,
                "http://A/new",
                make_non_semantic_page(rng, "New", ["Just one short line."]),
            )
        ],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(
        unseen_df, induce_wrappers(table(spark, training_rows, PAGES_SCHEMA))
    )
    assert collect_sorted_rows(result_df, "text") == [("New\n\nJust one short line.",)]


def test_tree_matching_preserves_order_and_hierarchy():
    def make_tree(label, *children):
        return label, {}, list(children)

    left = make_tree(
        "r",
        make_tree("a", make_tree("x")),
        make_tree("b", make_tree("y"), make_tree("z")),
        make_tree("c"),
    )
    right = make_tree(
        "r",
        make_tree("b", make_tree("y"), make_tree("z")),
        make_tree("a", make_tree("x")),
        make_tree("d", make_tree("c")),
    )
    assert [left_node[0] for left_node, _ in simple_tree_matching(left, right)] == [
        "r",
        "b",
        "y",
        "z",
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n <b>c</b>d<br>e<p>1 < 2",
            "a &lt; b é cd e\n\n1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<header>h</header><nav>n</nav><div>a<span class=ad>x</span>b</div><aside>s</aside><form>f</form>",
            "ab",
        ),
        (
            "<p>out<article><header><h1>T</h1></header><p>body<div id=comments><p>first!</div></article>",
            "T\n\nbody",
        ),
        (
            "<form><div class=sidebar-layout><main><p>kept<p hidden>gone</main></div></form>",
            "kept",
        ),
        (
            "<ul><li><a href=/>Home</a><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c",
            "one\n\ntwo\n\na\n\nb\n\nc",
        ),
        (
            "<article><p>same<p>same<p><a href=/>a link</a></article>",
            "same\n\nsame\n\na link",
        ),
        ("</p></b>text<p>&#" + "9" * 5000 + ";<a href='cut", "text\n\n\ufffd"),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_markup(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows(spark, rng):
    paragraphs = [generate_prose(rng, 1) for _ in range(20_000)]
    long_page = "".join(
        f"<{tag}>{text}</{tag}>" for text, tag in zip(paragraphs, ["p", "h2"] * 10_000)
    )
    cases = [
        (None, ""),
        ("", ""),
        ("😀", "😀"),
        ("<div>" * 20_000 + "deep", "deep"),
        (long_page, "\n\n".join(paragraphs)),
    ]
    rows = [
        (i, url, *case) for url in ("http://a/", None) for i, case in enumerate(cases)
    ]
    rows += [
        rows[2],
        (None, "no url", "<p>a", "a"),
        (7, "http://a/", f"{long_page}<p>end", f"{cases[-1][1]}\n\nend"),
    ]
    result_df = extract_main_text(table(spark, [row[:3] for row in rows], PAGES_SCHEMA))
    assert collect_sorted_rows(result_df) == sort_rows(
        (i, url, text, len(text)) for i, url, _, text in rows
    )
    assert collect_sorted_rows(extract_main_text(table(spark, [], PAGES_SCHEMA))) == []


def test_extracts_exact_article_text_from_sample_data(spark):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_sample_rows("pages", "sf0.1")
    ]
    assert collect_sorted_rows(
        main_texts(spark, sample_data_path("sf0.1")), "page_id", "text"
    ) == sort_rows(expected)
