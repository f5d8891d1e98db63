import time
from collections import Counter

import pytest

from featureloom.llm.html_outline import Outline
from featureloom.llm.site_templates import extract_main_text, find_templates, main_text
from tests.llm.corpus import prose, table

PAGES_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, rows):
    pages = table(spark, rows, PAGES_SCHEMA)
    return extract_main_text(pages, find_templates(pages)).collect()


# Synthetic pages, some with deliberately malformed markup.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a \n\t b<p><b>H<sub>2</sub>O<br>c<p>d</b> e", ["a b", "H2O c", "d e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2",
            ["<p> &amp; é😀 &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y -->z',
            ["z"],
        ),
        ('<a href="x>y" title=\'>\'>link</a><img alt="a>b"> after', ["link after"]),
        (
            "<nav>n</nav><header>h</header>text<aside>a</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "one<div class='x cookie-notice'>no</div>two<div class=shadow>three",
            ["one", "two", "three"],
        ),
        (
            "out<article><header><h1>T</h1></header><p>a<div id=ad>b</div></article>out",
            ["T", "a"],
        ),
        (
            "<article>a</article><div id=comments><article>longer remark</article></div>",
            ["a"],
        ),
        (
            "<form><div>menu</div><article>the whole story</article></form>",
            ["the whole story"],
        ),
        ("<body class=has-sidebar>x<main><ul><li>a<li>b</ul></main>", ["a", "b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<!-- open", ["a", "b", "c", "d"]),
        ("<nav>only a menu</nav>", []),
        (
            "<form><nav>n</nav><h1>T</h1><p>story<div id=footer>f</div></form>",
            ["T", "story"],
        ),
        (
            "<div class=has-sidebar><h1>T</h1>story<div class=sidebar>s</div></div>",
            ["T", "story"],
        ),
        ("<h1>T</h1><div class=sidebar>most of the text of this page</div>", ["T"]),
        ("<div class=header><h1>The name of the site</h1></div>a", ["a"]),
        (
            "<pre>x <span class=comment># y</span></pre><span class=comment>z</span>",
            ["x # y"],
        ),
        (
            "<h2 id=market-share>Market share</h2><h2 class=share>Share</h2>",
            ["Market share"],
        ),
    ],
)
def test_extracts_main_text_from_single_page(page, blocks):
    assert main_text(Outline(page))[0] == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    [
        "<!--",
        "<script",
        "<a b='",
        "<div>x",
        "<nav>x",
        "<b>x</i>",
        "<",
        "&#1",
        "1",
        "<p><b>x",
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text(Outline("&#" + piece * 50_000))
    assert time.process_time() - start_time < 5


def test_removes_boilerplate_subtrees_per_host(spark, without_broadcasts):
    menu = '<div><a href="/?visit={}">Home</a> <a>News</a></div>'

    def make_page(n, extra=""):
        return f"{menu.format(n)}<div><p>{prose(n, 9)}</p>{extra}</div><p>Printed on pixels</p>"

    shared_paragraph = "<p>A sentence of half the articles.</p>"
    rows = [
        (n, f"http://Big.org/{n}", make_page(n, shared_paragraph * (n % 2)))
        for n in range(20)
    ]
    rows += [(20, "http://small.org/", make_page(20))]
    rows += [(n, "http://copies.org/", make_page(21)) for n in range(21, 40)]
    texts = {row.page_id: row.text.split("\n\n") for row in run_extraction(spark, rows)}
    for n in range(20):
        assert texts[n] == [
            prose(n, 9),
            *["A sentence of half the articles."] * (n % 2),
        ]
    for n in range(20, 40):
        assert texts[n] == ["Home News", prose(min(n, 21), 9), "Printed on pixels"]


def test_preserves_rows_for_edge_case_pages(spark):
    long_text = prose(0, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "<p>a"),
        *[(3, "http://a/", "b")] * 2,
    ]
    rows.append((4, "http://a/", f"<article>{long_text}"))
    expected_texts = ["", "", "a", "b", "b", long_text]
    actual = Counter(row[:3] for row in run_extraction(spark, rows))
    assert actual == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert run_extraction(spark, []) == []
