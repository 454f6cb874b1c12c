"""Tests for main text extraction. Sites and pages in this file are synthetic, some with deliberately malformed HTML."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from quotewright.llm.html_page import Page
from quotewright.llm.queries import page_texts
from quotewright.llm.site_templates import extract_main_text
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text, 1 < 2 &amp; 3 > 2", "plain text, 1 < 2 & 3 > 2"),
        (
            "<p>a<b>b</b>\n c<p>&lt;i&gt;&#233;&#x8A9E;&nbsp;&copy;<br>d</p></p></div>e",
            "ab c\n<i>é語 ©\nd\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>body</p><aside>s</aside><form>f</form><footer>c",
            "body",
        ),
        (
            "<p>out</p><article><header><h1>T</h1>by me</header><p>in<div class='ad-slot'>buy</div></article>",
            "T\nin",
        ),
        (
            "<main><article><h1>T</h1>a</article><div id=comments><article>a comment</article></div></main>",
            "T\na",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>whole page</div></form>",
            "T\nwhole page",
        ),
        (
            "<p>a <button>Share</button><span hidden>h</span>b<div><a href=/>Home</a> | <a href=/x>More</a></div>",
            "a b",
        ),
        (
            "<div>stray</div><div><h1>T</h1><p>most of the text</p></div>",
            "T\nmost of the text",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a<!-- never closed", "a"),
        ("&#" + "9" * 5_000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("<div><b>x" * 30_000, "\n".join("x" * 30_000)),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text(set(), set())[0] == text


def test_unmarked_boilerplate_is_removed_only_when_repeated_within_host(spark, crowded):
    def render_html(body):
        return f"<div><div>Home</div><div>About us</div></div><div><p>{body}</p><p>Thanks for reading</p></div>"

    same_host_urls = [
        "https://a.example/x",
        "HTTP://A.example:80?y",
        "//user@a.example",
    ]
    rows = [
        (n, same_host_urls[n % 3], render_html(generate_text(n, 9))) for n in range(12)
    ]
    expected = [(n, generate_text(n, 9)) for n in range(12)]
    other_pages = [
        (20, "https://b.example/", "alone"),
        *[(21, "https://c.example/", "copied")] * 9,
    ]
    other_pages += [
        (30 + n, [None, "", "not a url"][n % 3], f"hostless {n}") for n in range(6)
    ]
    rows += [(page_id, url, render_html(body)) for page_id, url, body in other_pages]
    expected += [
        (page_id, f"Home\nAbout us\n{body}\nThanks for reading")
        for page_id, _, body in other_pages
    ]
    rows += [
        (None, None, None),
        (40, same_host_urls[0], None),
        (41, same_host_urls[0], render_html(generate_text(41, 50_000))),
    ]
    expected += [(None, ""), (40, ""), (41, generate_text(41, 50_000))]
    assert run_extraction(spark, rows) == sort_rows(expected)


def test_article_block_is_template_only_when_on_nearly_every_page(spark):
    def build_article_lines(n):
        return [
            f"Title {n}",
            generate_text(n, 9),
            *["A sentence that many share."] * (n < 6),
        ]

    def render_article(blocks):
        return f"<article>{''.join(f'<p>{block}' for block in blocks)}</article>"

    rows = [
        (
            n,
            "https://a.example/",
            render_article([*build_article_lines(n), "Follow us!"]),
        )
        for n in range(10)
    ]
    rows += [
        (
            n,
            "https://b.example/",
            f"<p>Visit {n}</p>{render_article(['Published ten times'])}",
        )
        for n in range(10, 20)
    ]
    expected = [
        (n, "\n".join(build_article_lines(n)) if n < 10 else "Published ten times")
        for n in range(20)
    ]
    assert run_extraction(spark, rows) == sort_rows(expected)


def render_page(layout, *blocks):
    menu = (
        f"<div><div>Section {layout}</div><div>More from section {layout}</div></div>"
    )
    return f"{menu}<div>{''.join(f'<p>{block}' for block in blocks)}</div><div>{generate_text(900 + layout, 20)}</div>"


def test_detects_template_for_each_layout_of_large_host(spark, crowded):
    layouts = [n % 5 for n in range(60)] + [5] * 3
    rows = [
        (n, "https://a.example/", render_page(layout, generate_text(n, 9)))
        for n, layout in enumerate(layouts)
    ]
    expected = [(n, generate_text(n, 9)) for n in range(len(layouts))]
    rows += [
        (n, "https://a.example/", render_page(6, generate_text(n, 9))) for n in (70, 71)
    ]
    expected += [
        (
            n,
            f"Section 6\nMore from section 6\n{generate_text(n, 9)}\n{generate_text(906, 20)}",
        )
        for n in (70, 71)
    ]
    rows += [rows[0], (None, *rows[1][1:]), (72, "https://a.example/", render_page(0))]
    expected += [expected[0], (None, generate_text(1, 9)), (72, "")]
    assert run_extraction(spark, rows) == sort_rows(expected)


def test_republished_unmarked_article_is_not_treated_as_template(spark):
    articles = [[generate_text(n, 30)] for n in range(40)]
    articles += [[generate_text(50, 30), generate_text(51, 30)]] * 4
    articles += [[generate_text(52, 60), f"Edition {n}"] for n in range(4)]
    rows = [
        (n, "https://a.example/", render_page(n % 4, *blocks))
        for n, blocks in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == sort_rows(
        (n, "\n".join(blocks)) for n, blocks in enumerate(articles)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = collect_sorted_tuples(
        page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    )
    assert actual == sort_rows(
        (row["page_id"], row["url"], *extract_article(row["html"])) for row in rows
    )
