"""Tests for HTML main text extraction. All pages and URLs are synthetic."""

from __future__ import annotations

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import read_sample_table
from tests.support.compare import collect_by_key, rows
from tests.support.plans import configured
from tillworks.llm import grouping, queries
from tillworks.llm.alignment import longest_common_subsequence
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.html_lines import parse_lines

SCHEMA = "page_id long, url string, html string"


def make_unstructured_page(*lines: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_text_by_url(spark, pages: dict[str, str]) -> dict[str, str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages.items())], SCHEMA
    )
    return collect_by_key(extract_main_text(pages_df), "url", "text")


def test_extracts_complete_articles_from_sample_data(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_sample_table(data_dir, "pages")
    }
    actual = collect_by_key(
        queries.page_main_text(spark, str(data_dir / "sf0.01")),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


@pytest.mark.parametrize("broadcast_bytes", [0, grouping.BROADCAST_BYTES])
def test_removes_section_boilerplate_regardless_of_partition_boundaries(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", broadcast_bytes)
    urls = [
        (section, f"https://a.example/s{section:02}/{n}")
        for section in range(20)
        for n in "xy"
    ]
    pages = {
        url: make_unstructured_page("Site", f"Section {s}", f"Story {url}", "Imprint")
        for s, url in urls
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert extract_text_by_url(spark, pages) == {
            url: f"Story {url}" for url in pages
        }


def test_duplicate_pages_other_hosts_and_quotes_do_not_remove_content(spark):
    pages = {
        "http://a.example/1": make_unstructured_page("Site", "First"),
        "https://WWW.a.example:8080/1?print": make_unstructured_page("Site", "First"),
        "http://a.example/0": make_unstructured_page("Site", "Zeroth"),
        "http://a.example/2": make_unstructured_page("Site", "Second"),
        "http://b.example/1": make_unstructured_page("Site", "Alone"),
        "http://c.example/1": "<article><p>Quote<p>One</p><div>Print this</div></article>Today",
        "http://c.example/2": "<article><p>Quote<p>Two</p><div>Print this</div></article>Tomorrow",
        "http://d.example/1": '<h1>Title</h1>Today<div class="post-body">Story</div>',
    }
    expected = [
        "First",
        "First",
        "Zeroth",
        "Second",
        "Site\nAlone",
        "Quote\nOne",
        "Quote\nTwo",
    ]
    expected += ["Title\nStory"]
    assert extract_text_by_url(spark, pages) == dict(zip(pages, expected))


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {n}" for n in range(20_000)]
    pages = [
        (None, "not a url", "<p>a"),
        (1, None, "<p>b"),
        (2, "http://a/", None),
        (3, "http://a/", ""),
        (4, "http://a/x", "c"),
        (4, "http://a/x", "c"),
        (5, "http://b/1", make_unstructured_page(*many_lines, "d")),
        (6, "http://b/2", make_unstructured_page("e", *many_lines)),
    ]
    assert rows(
        extract_main_text(spark.createDataFrame(pages, SCHEMA)), "page_id", "text"
    ) == [
        (None, "a"),
        (1, "b"),
        (2, ""),
        (3, ""),
        (4, "c"),
        (4, "c"),
        (5, "d"),
        (6, "e"),
    ]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<P>one\n <B>t</B>wo<br>three<p>&lt;p&gt; &amp;amp; &#x41;&#0066;&nbsp;",
            ["one two three", "<p> &amp; AB"],
        ),
        ('<p title="a > b">1 < 2</span></p></p>end<a href="', ["1 < 2", "end"]),
        (
            "<header>h</header><article><header><h1>T</h1></header><footer>f</footer>",
            ["T"],
        ),
        (
            '<div class="x Cookie-Notice"><p>n</div><div id=comments><article>c</article></div>k',
            ["k"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar road">k</div><p hidden>h',
            ["k"],
        ),
        ("<form>Name<main>wrapped<form>Search</form></main></form>", ["wrapped"]),
        (
            '<div class="sidebar-left"><main><h2 id="social-life">k</h2></main>s</div>',
            ["k"],
        ),
        ("<article>k<article>reply</article></article>", ["k"]),
        ('<ul><li class="ad">x<li>y</ul>', ["y"]),
    ],
)
def test_parses_markup_into_lines(page, lines):
    assert [line.text for line in parse_lines(page)] == lines


def test_parses_pathological_markup_in_linear_time():
    for page in [
        "<div>" * 10**5,
        "<a " * 10**5,
        "<!--" * 10**5,
        "</p>" * 10**5,
        '<a b="' * 10**5,
    ]:
        assert [line.text for line in parse_lines("x" + page)] == ["x"]
    assert parse_lines("&#" + "9" * 10**5)[0].text == "�"


@given(*[st.text("abcd", max_size=25)] * 2)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[pos] in remaining for pos in positions)
