"""Test main-text extraction on synthetic sites, including malformed HTML."""

import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loangauge.llm import queries
from loangauge.llm.html_tree import parse
from loangauge.llm.main_text import Page
from loangauge.llm.site_templates import extract_main_text, learn_site_templates
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    prose,
    table,
)
from tests.support import values

BODY = prose(0, 20)


def make_unstructured_page(page_number, *paragraphs):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="k{page_number}">Welcome to the <b>site</b></div><h1>Title {page_number}</h1>{body}'
        "<p>Follow us for more.</p><div><span>All rights</span> reserved</div>"
    )


def extract_texts_by_id(spark, rows):
    return dict(
        values(extract_main_text(table(spark, "pages", rows)), "page_id", "text")
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("just  text", "just text"),
        ("<p>a &amp;amp; b&nbsp;&#233;\n c<p>d<br>e", "a &amp; b é c\nd\ne"),
        ("<p>un<b>bro</b>ken <i>words</p><p>next</i> one", "unbroken words\nnext one"),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">d',
            "d",
        ),
        (
            "<p>1 < 2 <3 and a > b</p><p hidden>x</p><div style='display: none'>y</div>",
            "1 < 2 <3 and a > b",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>b</p><footer>f</footer>",
            "T\nb",
        ),
        (
            '<div class="has-sidebar"><main><p>a</p><div class="adSlot">x</div></main><aside>y</aside></div>',
            "a",
        ),
        (
            '<article><p>a</p></article><div id="comments"><article><p>a far longer remark</p></article></div>',
            "a",
        ),
        ("<form><h1>T</h1><p>body text</p></form><form>Sign up</form>", "T\nbody text"),
        (
            "<div><a>Home</a> <a>News</a></div><div><p>one two three</p><p>four</p></div>",
            "one two three\nfour",
        ),
        (
            "<section><p>a long first part</p></section><section><p>b</p></section>",
            "a long first part\nb",
        ),
        (
            f"<div><h1>T</h1><p>{BODY}</p><p>{BODY}</p></div><div><p>{'remark ' * 900}</p></div>",
            f"T\n{BODY}\n{BODY}",
        ),
        (
            f"<div><h1>T</h1><p>By Ann</p><p>3 May</p></div><div><p>{BODY}</p></div>",
            f"T\nBy Ann\n3 May\n{BODY}",
        ),
        ('<article class="post comments-open"><h2>T</h2><p>b</p></article>', "T\nb"),
        (
            '<div class="content-sidebar-wrap"><article><h2>T</h2><p>b</p></article><div id="sidebar">x</div>',
            "T\nb",
        ),
        (
            '<div class="content-sidebar-wrap"><h2>T</h2><p>b</p></div><div class="cookie-law-info">x</div>',
            "T\nb",
        ),
        (
            '<div>Hello</div><div class="sidebar-right"><article><h2>T</h2><p>b</p></article></div>',
            "T\nb",
        ),
        ("<article><h2>Comments</h2><p>in code</p></article>", "Comments\nin code"),
        (
            '<div><h2 class="section-header">T</h2><p>b</p><table><tr class="header"><th>c</table></div>',
            "T\nb\nc",
        ),
        ("<form><nav>x</nav><article><h2>T</h2><p>b</p></article></form>", "T\nb"),
        (
            '<article><section id="related-work"><h2 id="market-share">T</h2><p>b</p></section></article>',
            "T\nb",
        ),
        (
            '<h1>T</h1><section id="search"><h2 id="share">U</h2><p>b</p></section><div class="fb-comments">x',
            "T\nU\nb",
        ),
        (
            "<article><p>a</p><section><h2>Responses</h2><p>b</p></section></article>",
            "a\nResponses\nb",
        ),
        (
            '<article><pre>x <span class="hljs-comment"># y</span> <i class="comment">z</i></pre></article>',
            "x # y z",
        ),
        (
            '<article><p>a<ins class="ads">x</ins><div class="share-buttons">y</div><section id="comments">z',
            "a",
        ),
        (
            '<div><h1>T</h1><p>a</p></div><div class="comments-area"><article><p>a far longer remark',
            "T\na",
        ),
        (
            f"<header><h1>Site</h1><p>{BODY}</p></header><article><p>short</p></article>",
            "short",
        ),
        (f"<header><h1>Site</h1><p>{BODY}</p></header><article></article>", ""),
        (
            "<div><h1>T</h1><p>by me</p></div><div><p>all the rest of the story",
            "T\nby me\nall the rest of the story",
        ),
        ("<table><tr><td><a>Home</a> | <a>News</a><td>the story</table>", "the story"),
        (
            '<div class="post has-comments"><header><h2>T</h2></header><p>b</p></div>',
            "T\nb",
        ),
        (
            "<div><p>a</p></div><div><h3>Comments (2)</h3><p>a remark that is far longer</p></div>",
            "a",
        ),
        (
            "<table><tr><td><p>about<td><p>the story</p><p>goes on</p></table>",
            "the story\ngoes on",
        ),
        ("<article>first</article><article>other</article>", "first"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href='x", "cut"),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_extracts_main_text_without_site_template(source, text):
    assert Page(parse(source), {}, 0.8).main_text() == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</div>", "<", "<!--", '<a b="', "<p><i>", "&#1" + "0" * 5000],
)
def test_parses_large_malformed_html_without_recursion(piece):
    source = "start " + piece * (200_000 // len(piece))
    assert Page(parse(source), {}, 0.8).main_text().startswith("start")


def test_removes_subtrees_only_on_hosts_where_they_repeat(spark):
    rows = [
        (n, f"https://Big.example:80/{n}", make_unstructured_page(n, prose(n, 30)))
        for n in range(6)
    ]
    texts = extract_texts_by_id(
        spark,
        [*rows, (9, "https://small.example/", make_unstructured_page(9, "alone"))],
    )
    assert (
        texts.pop(9)
        == "Welcome to the site\nTitle 9\nalone\nFollow us for more.\nAll rights reserved"
    )
    assert texts == {n: f"Title {n}\n{prose(n, 30)}" for n in range(6)}


def test_removes_rotating_banners_but_keeps_shared_sentences_and_republished_articles(
    spark,
):
    articles = {
        n: [prose(min(n, 8), 40), *["A common saying."] * (n % 2)] for n in range(12)
    }
    banners = [f"<div class='x7'>Offer {n % 3}</div>" for n in articles]
    rows = [
        (n, "http://a.example/", make_unstructured_page(n, *articles[n]) + banners[n])
        for n in articles
    ]
    assert extract_texts_by_id(spark, rows) == {
        n: "\n".join([f"Title {n}", *articles[n]]) for n in articles
    }


def test_keeps_repeated_cells_and_subheadings_that_belong_to_main_content(spark):
    def make_page(n):
        cells = f"<tr><th>Item<th>Sold<tr><td>thing {n}<td>Yes<td><p>No</p>"
        return f"<article><h2>Stock</h2><table>{cells}</table><table><tr><td>Terms<td>apply</table></article>"

    texts = extract_texts_by_id(
        spark, [(n, "http://a.example/", make_page(n)) for n in range(5)]
    )
    assert texts == {n: f"Stock\nItem\nSold\nthing {n}\nYes\nNo" for n in range(5)}


def test_templates_match_reference_subtree_counts(spark):
    rng = random.Random(0)
    blocks = [f"<div>box {n}</div>" for n in range(30)]
    pages = [
        (rng.choice("aaabc"), set(rng.choices(blocks, range(30), k=6)))
        for _ in range(120)
    ]
    page_counts = Counter(host for host, _ in pages)
    block_counts = Counter(
        (host, block) for host, page_blocks in pages for block in page_blocks
    )
    expected = {
        (host, parse(block)[1].fingerprint, count / page_counts[host]): 1
        for (host, block), count in block_counts.items()
        if count >= 3 and count / page_counts[host] >= 0.1
    }
    rows = [
        (n, f"//{host}/", f"<p>page {n}</p>" + "".join([*page_blocks, *page_blocks]))
        for n, (host, page_blocks) in enumerate(pages)
    ]
    templates_df = learn_site_templates(table(spark, "pages", rows), min_share=0.1)
    assert to_multiset(templates_df.select("host", F.explode("template"))) == expected


def test_repeatedly_crawled_page_is_not_treated_as_boilerplate(spark):
    rows = [
        (n, f"http://a.example/?visit={n}", "<div>the only page</div>")
        for n in range(9)
    ]
    assert set(extract_texts_by_id(spark, rows).values()) == {"the only page"}


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    rows = [
        (None, None, None),
        (1, "no url", ""),
        *[(2, None, "<p>twice")] * 2,
        (3, "http://a/", f"<p>{long_text}"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, "pages", rows))
    )
    assert to_multiset(extracted_df, "page_id", "text") == {
        (None, ""): 1,
        (1, ""): 1,
        (2, "twice"): 2,
        (3, long_text): 1,
    }
    assert_conflicting_columns_preserved(extracted_df.collect())


def test_main_texts_query_extracts_articles(spark, medium_folder):
    def extract_article(source):
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", source, re.DOTALL)[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read_table(spark, medium_folder, "pages").collect()
    expected = {
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        ): 1
        for page in pages
    }
    assert to_multiset(queries.main_texts(spark, medium_folder)) == expected
