"""Tests of article extraction on synthetic pages with known article text."""

import re
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepflow.llm.html_lines import read_lines
from stepflow.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_kernel,
    main_text,
    smooth,
)
from stepflow.llm.queries import page_main_texts
from stepflow.llm.tables import SCHEMAS
from stepflow.sources.tables import literal_table
from tests.llm.corpus import generate_prose, read_stored_rows
from tests.support import keyed, rows_of

KERNEL = gaussian_kernel(1.0)
SEMANTIC_TAGS = {"menu": "nav", "sidebar": "aside", "story": "article"} | {
    name: name for name in ("header", "footer")
}
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <br> <nav> <article> </article>".split(),
    *"<script> </script> <!-- --> <![ <![if ]> <? <! < > & &# &#x110000; </html> <p/>".split(),
    *"<noscript> </noscript> <button> </button> <h2>Comments".split(),
    '<div class="',
    "<b hidden>",
    "some words ",
]


def make_synthetic_page(rng: Random, style: str) -> tuple[str, str]:
    """Return a page's HTML and article text. Only 'semantic' and 'named' styles label sections."""

    def make_text(min_words: int, max_words: int) -> str:
        return generate_prose(rng, rng.randint(min_words, max_words))

    def make_section(name: str, content: str) -> str:
        if style == "semantic" and name in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[name]}>{content}</{SEMANTIC_TAGS[name]}>"
        if style == "table" and name != "advert":
            return f"<table><tr><td>{content}</table>"
        if style == "flat" and name == "story":
            return content
        css_class = {
            "semantic": name,
            "named": name,
            "obscure": f"x{sum(name.encode())}",
        }.get(style)
        return (
            f'<div class="{css_class}">{content}</div>'
            if css_class
            else f"<div>{content}</div>"
        )

    def make_links(n: int) -> str:
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{make_text(1, 5)}</a>' for _ in range(n))
            + "</ul>"
        )

    blocks = [make_text(4, 9)]
    article_html = f"<h1>{blocks[0]}</h1>"
    for i in range(rng.randint(3, 12)):
        tag = rng.choice(["p"] * 5 + ["h2", "blockquote"]) if i > 1 else "p"
        is_short = tag == "h2" or (i > 1 and rng.random() < 0.3)
        start = make_text(2, 4)
        middle = make_text(1, 2)
        end = make_text(1, 3) if is_short else make_text(30, 90)
        inline = rng.choice(["a", "em", "span"])
        article_html += (
            f"<{tag}>{start}\n  <{inline}>{middle}</{inline}> &amp; {end}</{tag}>"
        )
        blocks.append(f"{start} {middle} & {end}")
        if i == 1:
            article_html += make_section(
                "advert", f'{make_text(1, 3)} <a href="/buy">{make_text(4, 8)}</a>'
            )
    comments = "".join(
        make_section(
            "comment",
            f"<b>{make_text(1, 2)}</b><p>{make_text(5, 60)}</p><a href=#>Reply</a>",
        )
        for _ in range(rng.randint(0, 8))
    )
    body = [
        make_section("header", f"<a href=/>{make_text(1, 2)}</a> {make_text(3, 6)}"),
        make_section("notice", f"<p>{make_text(15, 35)}</p><button>Accept</button>"),
        make_section("menu", make_links(rng.randint(3, 12))),
        make_section("story", article_html),
        make_section("comments", f"<h3>Comments</h3>{comments}"),
        make_section(
            "sidebar",
            f"<h3>{make_text(1, 3)}</h3><p>{make_text(10, 30)}</p>{make_links(6)}",
        ),
        f"<form><p>{make_text(5, 15)}</p><input name=q></form>",
        make_section("footer", f"<p>&copy; {make_text(8, 25)}</p>{make_links(3)}"),
    ]
    head = (
        f"<head><title>{blocks[0]}</title><script>if (a<b) x = '</p>';</script></head>"
    )
    return f"<!DOCTYPE html><html>{head}<body>{''.join(body)}</body></html>", " ".join(
        blocks
    )


def test_read_lines_splits_on_blocks_and_counts_tags_and_link_text():
    lines, _ = read_lines(
        "<div>a<b>b</b>\n c<br>d <a href=x>e  f</a></div><hr><p>g<p>h"
    )
    actual = [
        (line.text, line.n_tags, line.n_linked, line.element.tag) for line in lines
    ]
    assert actual[:2] == [("ab c", 3, 0, "div"), ("d e f", 4, 3, "div")]
    assert actual[2:] == [("g", 2, 0, "p"), ("h", 1, 0, "p")]


@given(st.lists(st.floats(0, 9), min_size=1, max_size=20))
def test_smoothing_and_clustering_match_reference_formulas(samples):
    values = np.array(samples)
    positions = np.arange(len(samples))
    distances = np.abs(positions[:, None] - positions)
    weights = np.exp(-0.5 * distances**2) * (distances <= 3)
    assert smooth(values, KERNEL) == pytest.approx(
        weights @ values / weights.sum(axis=1)
    )

    def compute_inertia(threshold: float) -> float:
        clusters = values[values < threshold], values[values >= threshold]
        return sum(cluster.var() * len(cluster) for cluster in clusters if len(cluster))

    assert (
        compute_inertia(cluster_threshold(values))
        <= min(map(compute_inertia, values)) + 1e-9
    )


@pytest.mark.parametrize("style", ["semantic", "named"])
def test_extracts_exact_article_when_sections_are_labeled(style):
    for seed in range(200):
        html, article = make_synthetic_page(Random(seed), style)
        assert main_text(html, KERNEL) == article


@pytest.mark.parametrize("style", ["obscure", "bare", "table", "flat"])
def test_precision_and_recall_are_high_when_sections_are_unlabeled(style):
    n_matched = n_extracted = n_expected = 0
    for seed in range(200):
        html, article = make_synthetic_page(Random(seed), style)
        extracted = Counter(main_text(html, KERNEL).split())
        expected = Counter(article.split())
        n_matched += (extracted & expected).total()
        n_extracted = n_extracted + extracted.total()
        n_expected = n_expected + expected.total()
    assert n_matched / n_extracted > 0.99 and n_matched / n_expected > 0.99


@pytest.mark.parametrize(
    ("html", "article"),
    [
        ("just text", "just text"),
        (
            "<p>a&lt;b &amp;amp; &#233;&#x1F600;&nbsp;&copy c < d &",
            "a<b &amp; é😀 © c < d &",
        ),
        (
            "<p>un<b>bro</b>ken<!-- <p>no --></p><p>cut off <a href='x",
            "unbroken cut off",
        ),
        (
            "<p>one<![odd]> two<span hidden>no</span><i style='display: none'>no</i>",
            "one two",
        ),
        ("<nav><a>Home</a></nav><footer>All rights reserved</footer>", ""),
        (
            "<form><nav>Home</nav><h1>Title</h1><p>In a form.</p></form>",
            "Title In a form.",
        ),
        (
            "<div class='has-sidebar'><p>Stays here.</p><p class=adBox>Goes.</div>",
            "Stays here.",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>B</article>",
            "T B",
        ),
        (
            "<article><p>Sizes:<table><tr><td>1<td>2</table><ul><li>x<li>y</ul>",
            "Sizes: 1 2 x y",
        ),
        (
            "<article><p>See<p><a>this</a><p>now<ul><li><a>Next</a><li><a>Back</a>",
            "See this now",
        ),
        ("<a name=top><p>Not a link.", "Not a link."),
        (
            "<div class=sidebar-left><h2>T</h2><p>One.<p>Two.<aside>No.</aside>",
            "T One. Two.",
        ),
        ("<div class=cookies><p>We use cookies.</p></div>", ""),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<p>un<noscript><p>Turn scripts on.</p></noscript>broken<p>Next.",
            "unbroken Next.",
        ),
        (
            "<ul><li>Press <button><div>Buy</div><li>now</button>here.</ul>",
            "Press here.",
        ),
        ("<p hidden>Gone.<p>Shown.<datalist><option>Choice</datalist>", "Shown."),
        (
            "<article><a href=1>One, <a href=2>two</a><p>Plain.<p>Text.",
            "One, two Plain. Text.",
        ),
        ("<a id=top><p>No link.<p>Nor this.", "No link. Nor this."),
        ("<article><p>Story.<div itemprop=comment><p>First!</div>", "Story."),
        (
            "<article><p>Story.<section><h3>2 Comments</h3><p>First!<p>Me too.</section>",
            "Story.",
        ),
        (
            "<article><p>Code.<h2>Comments</h2><p>Use a hash.",
            "Code. Comments Use a hash.",
        ),
        ("<div><h1>Comments</h1><p>Use a hash.</div>", "Comments Use a hash."),
    ],
)
def test_extracts_expected_text_from_example_pages(html, article):
    assert main_text(html, KERNEL) == article


@pytest.mark.parametrize(
    "layout",
    [
        "<section><h2>{}</h2><p>{}</p></section>",
        "<div class=row><div class=text><h2>{}</h2><p>{}</p></div></div>",
        "<div>{}</div><div>{}</div>",
        "{}<br><br>{}<br><br>",
    ],
)
def test_multi_section_article_is_fully_extracted(layout):
    rng = Random(0)
    menu = "<div>" + "<div><a href=/>Elsewhere</a></div>" * 8 + "</div>"
    sections = [
        (generate_prose(rng, 3), generate_prose(rng, n_words))
        for n_words in (40, 900, 25, 60)
    ]
    article_html = "".join(layout.format(*section) for section in sections)
    html = f"<body>{menu}<div>{article_html}</div>{menu}<div>Made by us in 2020</div>"
    assert main_text(html, KERNEL) == " ".join(
        text for section in sections for text in section
    )


def test_merges_different_containers_under_one_headline():
    rng = Random(1)
    menu = "<ul>" + "<li><a href=/>Elsewhere</a>" * 8 + "</ul>"
    texts = [generate_prose(rng, n_words) for n_words in (5, 60, 70, 50, 40)]
    layout = "<h1>{}</h1><div class=a><p>{}<p>{}</div><div><a>Buy</a></div><div class=b><p>{}<p>{}"
    html = f"<body>{menu}<div>{layout.format(*texts)}</div></div>{menu}"
    assert main_text(html, KERNEL) == " ".join(texts)


def test_long_comment_section_is_removed_based_on_heading_alone():
    rng = Random(2)
    article_blocks = [generate_prose(rng, n_words) for n_words in (5, 30, 40)]
    comments = "".join(f"<p>{generate_prose(rng, 200)}" for _ in range(20))
    html = "<div><h2>{}</h2><p>{}<p>{}</div><div><h2>Kommentare (20)</h2>{}</div>"
    assert main_text(html.format(*article_blocks, comments), KERNEL) == " ".join(
        article_blocks
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=4), max_size=30))
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments), KERNEL)
    assert text == " ".join(text.split())


def test_extracts_full_text_from_edge_case_and_large_pages(spark):
    expected = {
        None: "",
        "": "",
        "<p>😀 é</p>": "😀 é",
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 20_000 + "deep": "deep",
        "<p>Fish &amp; chips.</p>" * 40_000: " ".join(["Fish & chips."] * 40_000),
    }
    rows = [(None, None, html) for html in [*expected, *expected]]
    pages_df = literal_table(spark, rows, SCHEMAS["pages"]).withColumn("text", F.lit(1))
    actual = rows_of(extract_main_text(pages_df))
    assert len(actual) == len(rows) and extract_main_text(pages_df.limit(0)).isEmpty()
    for row in actual:
        assert (row["text"], row["n_chars"]) == (
            expected[row["html"]],
            len(expected[row["html"]]),
        )


def test_query_returns_article_element_text_for_each_page(spark, medium_tables):
    actual = keyed(page_main_texts(spark, medium_tables), "page_id")
    pages = read_stored_rows(medium_tables, "pages", "page_id", "url", "html")
    assert len(actual) == len(pages)
    for page_id, url, html in pages:
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        assert list(actual[page_id].values()) == [page_id, url, text, len(text)]
