"""Test main-text extraction from HTML. All pages, including malformed markup, are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymart.llm.html_extraction import common_lines, extract_main_text
from tallymart.llm.html_lines import text_lines
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, with_conflicting_columns


def table(spark, pages: list[tuple]):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(literal_table(spark, rows, schema))


def extract_page_texts(spark, pages: list[tuple]) -> list[str]:
    extracted_df = extract_main_text(table(spark, pages))
    return [text for _, text in sorted(collect_rows(extracted_df["page_id", "text"]))]


def make_non_semantic_page(*paragraphs: str, motto: str = "News you can use") -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return "".join(
        f"<div>{line}</div>" for line in (motto, "Front", *paragraphs, "Imprint")
    )


@settings(deadline=None, database=None, max_examples=500)
@given(*[st.lists(st.integers(0, 4), max_size=30)] * 2)
def test_common_lines_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    common_positions = sorted(common_lines(left, right))
    right_iter = iter(right)
    assert len(common_positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in common_positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;lt;\n b&nbsp;&#x263A;<p><b>c</b>d<br>e",
            ["a &lt; b \u263a", "cd e"],
        ),
        ('<script>x="</p>"</script ><STYLE>p{}</STYLE><title>t</title>a', ["a"]),
        ("<!DOCTYPE html><!-- <p>no --><p title='a>b'>1 < 2<!-- open", ["1 < 2"]),
        (
            "<div hidden>a</div><div style='display: none'>b</div></div></p>c<img src=",
            ["c"],
        ),
        (
            "<ul><li>a<li>b</ul><svg/><table><tr><td>c<td>d</table><script>e",
            ["a", "b", "c", "d"],
        ),
        ("<b>" * 50_000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;", ["A\ufffd\ufffd"]),
    ],
    ids=[
        "references",
        "raw text",
        "comments",
        "hidden",
        "unclosed",
        "deep",
        "huge references",
    ],
)
def test_converts_block_elements_to_lines(html, lines):
    assert [line.text for line in text_lines(html)] == lines


def test_removes_shared_lines_without_semantic_markup(spark):
    rng = random.Random(1)
    articles = [[generate_text(rng, 12), generate_text(rng, 20)] for _ in range(9)]
    articles[1].append(articles[0][0])
    pages = [
        (f"http://a/news/{i}", make_non_semantic_page(*articles[i])) for i in range(4)
    ]
    pages += [
        (f"https://A/shop/{i}", make_non_semantic_page(*articles[i], motto="Buy"))
        for i in range(4, 8)
    ]
    pages += [("http://b/news/1", make_non_semantic_page(*articles[8]))]
    single_page_host_lines = ["News you can use", "Front", *articles[8], "Imprint"]
    assert extract_page_texts(spark, pages)[1:] == [
        "\n\n".join(lines) for lines in [*articles[1:8], single_page_host_lines]
    ]


def test_removes_page_specific_boilerplate_using_markup(spark):
    html = """<body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Menu</nav>
        <div class="cookie-notice">We use cookies</div>
        <main><article class="tag-cookies"><header><h1>Title</h1></header>
        <p>See <a href="/x">this</a>.<span class="ad">Buy!</span><div class="adSlot">Buy!</div>
        <p>End<form>Your mail</form><section id="comments"><article>First!</article></section>
        </article>Next</main><aside>More</aside><div>Loose</div><footer>Imprint</footer></form>"""
    links_html = '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>Text'
    form_html = "<form>Menu<article><h1>Story</h1><aside>More</aside></article></form>"
    pages = [
        ("http://a/", html),
        (None, links_html),
        ("", form_html),
        ("http://a/b", None),
        ("a", ""),
    ]
    assert extract_page_texts(spark, pages) == [
        "Title\n\nSee this.\n\nEnd",
        "Text",
        "Story",
        "",
        "",
    ]


def test_removes_unlabelled_ads_and_comments_by_dom_position(spark):
    rng = random.Random(4)
    articles = [
        [generate_text(rng, word_count) for word_count in (4, 90, 30, 20)]
        for _ in range(3)
    ]
    pages = [
        (
            f"http://a/{i}",
            f"""<div class=q1><h1>The Daily Example</h1></div><div class=q2>{generate_text(rng, 8)}</div>
            <div class=q3><h1>{title}</h1><p>{first}<ul><li>{list_item}</ul></div>
            <div class=q2>{generate_text(rng, 8)}</div><div class=q3><p>{last}</div>
            <div class=q4><h2>Readers say</h2><div><p>{generate_text(rng, 99)}</div></div><p>Imprint""",
        )
        for i, (title, first, list_item, last) in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(article) for article in articles
    ]


def test_removes_article_line_only_if_shared_by_all_neighbours(spark):
    rng = random.Random(2)
    articles = [[generate_text(rng, 40), *["A proverb"] * (i < 3)] for i in range(6)]
    pages = [
        (
            f"http://a/{i}",
            f"<article><p>{'<p>'.join(article)}<p>Tell a friend</article>",
        )
        for i, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == [
        "\n\n".join(article) for article in articles
    ]


@pytest.mark.parametrize("wrap", ["{}", "<article>{}</article>"])
def test_preserves_content_of_duplicate_pages(spark, wrap):
    article = [generate_text(random.Random(i), 60) for i in range(3)]
    versions = [[*article, f"Seen {views} times"] for views in (1, 1, 2, 3, 4)]
    pages = [
        (f"http://a/{i}", wrap.format("<p>" + "<p>".join(v)))
        for i, v in enumerate(versions)
    ]
    assert extract_page_texts(spark, pages + pages[:1]) == [
        "\n\n".join(v) for v in versions + versions[:1]
    ]


def test_diffs_long_pages_without_truncation(spark):
    menu = [f"<li>Entry {i}" for i in range(20_000)]
    articles = [
        [f"Line {i} of the story {name}" for i in range(20_000)] for name in "ab"
    ]
    pages = [
        ("http://a/1", "".join(menu + menu[:9]) + "<p>" + "<p>".join(articles[0])),
        (
            "http://a/2",
            "".join(menu[:9] + menu + menu[:9]) + "<p>" + "<p>".join(articles[1]),
        ),
    ]
    assert extract_page_texts(spark, pages)[0] == "\n\n".join(articles[0])


def test_balances_skewed_host_and_url_across_partitions_with_same_result(
    spark, configure
):
    rng = random.Random(3)
    urls = [f"http://{rng.choice('aaaabcd')}/{rng.randrange(90)}" for _ in range(200)]
    urls += ["http://a/5#top"] * 100 + [None] * 30
    pages_df = table(
        spark,
        [
            (
                url,
                make_non_semantic_page(generate_text(rng, 30), motto=rng.choice("xy")),
            )
            for url in urls
        ],
    )
    configure("spark.sql.shuffle.partitions", 1)
    single_partition_rows = collect_rows(extract_main_text(pages_df))
    partitioned_df = extract_main_text(pages_df.repartition(5), pages_per_range=6)
    assert_same_rows(partitioned_df, single_partition_rows)
    assert (
        partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20
    )
