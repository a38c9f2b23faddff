"""Tests for main text extraction on synthetic sites with known article text."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetweave.llm.web.outline import Outline
from fleetweave.llm.web.templates import (
    extract_main_text,
    learn_templates,
    extract_page_text,
)
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.compare import assert_rows

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
FRAGMENTS = '<|>|</|<p|<div |<a |<h1>|<li>|<!--|<script>|="|&#|x'.split("|")


def pages(spark, rows):
    return table(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def page_without_semantic_markup(host, paragraphs):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div class='c{len(body)}'>{generate_text(host, 200)}</div>{body}"
        f"<div><p>{generate_text(f'{host} notice', 30)}</p></div><p>All rights kept by {host}</p>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><p>a<!-- <p>x --></p>",
            "a",
        ),
        (
            "<P> a\n\tb<br>c<p>d<b>e</b> &amp;&#233;&nbsp;&lt;p&gt; 1 < 2",
            "a b c de &é <p> 1 < 2",
        ),
        ("<p title='a > b' data-x=it's>kept</p><img alt=\">\">too", "kept too"),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            "<div>out</div><article><h1>T</h1><p>a</p><div class='inline-ad'>x</div>b",
            "T a b",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>a</article>",
            "T a",
        ),
        (
            "<article><div class=post-header><h1>T</h1></div><header class=ad>x</header>a",
            "T a",
        ),
        (
            "<article><h2 id=related-work>Related</h2>a<h2 class=related>x</h2>",
            "Related a",
        ),
        ("<header><h1>A site without an article</h1></header>", ""),
        (
            f"<div><div>{'<a>a long menu</a> ' * 20}</div><article>a</article></div>",
            "a",
        ),
        (
            "<article>a</article><div id=userComments><article>a longer reply</article></div>",
            "a",
        ),
        ("<form><div class='has-sidebar'><h1>T</h1><p>in a form</form>", "T in a form"),
        ("<p>a <span hidden><span>x</span>y</span> b<p style='display: none'>z", "a b"),
        (
            "<ul><li><a href=/>Home</a><li><a>Shop</a></ul><ul><li>a <a>b</a> c<li>d</ul>",
            "a b c d",
        ),
        (
            "<table><tr><td>left<td><h1>T</h1><p>the longer cell<td>x</table>",
            "T the longer cell",
        ),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_markup_rules(html, text):
    assert extract_page_text(Outline(html)) == text


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_normalizes_whitespace_in_malformed_html(html):
    text = extract_page_text(Outline(html))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "</b>", "<a b='", "<svg ", "<!--", "<", "&#" + "9" * 5000],
    ids=range(7),
)
def test_long_and_deeply_nested_pages_take_linear_time(unit):
    extract_page_text(Outline(unit * (300_000 // len(unit))))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_per_host_templates_and_preserves_articles(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows, expected = [], []
    for page_id in range(330):
        host = "big.example" if page_id < 300 else "small.example"
        # A third of the pages have the same article; a quarter of the articles share a sentence.
        seed = 1 if page_id % 3 == 0 else page_id
        paragraphs = [generate_text(seed, 40), generate_text(-seed - 1, 20)] + [
            "Often said."
        ] * (seed % 4 == 0)
        # Template text from one host must be preserved when it appears on another.
        paragraphs += [generate_text("big.example notice", 30)] * (page_id == 301)
        url = f"https://user@{host.upper() if page_id % 2 else host}:8080/{page_id}?a=b"
        rows.append((page_id, url, page_without_semantic_markup(host, paragraphs)))
        expected.append((page_id, url, " ".join(paragraphs), len(" ".join(paragraphs))))
    assert_rows(
        extract_main_text(with_conflicting_columns(pages(spark, rows))), expected
    )


@pytest.mark.parametrize("learned_before", [False, True])
def test_removes_low_frequency_section_templates_on_large_host(spark, learned_before):
    rows, expected = [], []
    for page_id in range(5000):
        # Each of 25 sections has 4% of the pages. Equally frequent article text must be preserved.
        paragraphs = [generate_text(page_id, 30)] + ["Often said."] * (page_id < 200)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = f"<article>{body}<div>More from section {page_id % 25}</div></article>"
        rows.append((page_id, f"http://large.example/{page_id}", html))
        expected.append((page_id, " ".join(paragraphs)))
    pages_df = pages(spark, rows)
    text_df = extract_main_text(
        pages_df, learn_templates(pages_df) if learned_before else None
    )
    assert_rows(text_df.select("page_id", "text"), expected)


def test_preserves_common_values_and_linked_cells_in_article_tables(spark):
    rows, expected = [], []
    for page_id in range(20):
        article = generate_text(page_id, 40)
        answer = ["Yes", "No"][page_id % 2]
        cells = (
            f"<td><a href=/item>Item {page_id}</a><td>{answer}<td>{page_id**3} grams"
        )
        html = f"<article><p>{article}<table><tr>{cells}</table><div>Visit us</div></article>"
        rows.append((page_id, "http://shop.example/", html))
        expected.append((f"{article} Item {page_id} {answer} {page_id**3} grams",))
    assert_rows(extract_main_text(pages(spark, rows)).select("text"), expected)


def test_drops_html_column_before_shuffle(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (
            n,
            "http://a.example/",
            page_without_semantic_markup("a", [generate_text(n, 40)]),
        )
        for n in range(10)
    ]
    extract_main_text(pages(spark, rows)).explain()
    after_shuffle, shuffle, _ = capsys.readouterr().out.partition("Exchange")
    assert shuffle and "html#" not in after_shuffle


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "é😀", "<nav>", "<article id=a>"])).map(
        "".join
    )
)
def test_outline_serialization_round_trip_preserves_text(html):
    page = Outline(html)
    template = {element.digest for element in page.elements[2::2]}
    assert extract_page_text(
        Outline.unpacked(page.packed()), template
    ) == extract_page_text(page, template)


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates = [(3, "http://a.example/", "<div>same 😀</div>")] * 20
    rows = [
        (1, "http://a.example/", None),
        (None, None, "<p>a"),
        (2, "::", ""),
        *duplicates,
    ]
    expected = [(1, "http://a.example/", "", 0), (None, None, "a", 1), (2, "::", "", 0)]
    expected += [(3, "http://a.example/", "same 😀", 6)] * 20
    assert_rows(extract_main_text(pages(spark, rows)), expected)
    assert extract_main_text(pages(spark, [])).count() == 0
