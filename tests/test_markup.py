import html
import html.entities
import random
import re
import time
from html.parser import HTMLParser

import pytest

from featureloom.functions.markup import (
    BLOCK_ELEMENTS,
    decode_entities,
    html_text,
    strip_html,
)
from featureloom.plans.posts.text import parse_html_text
from tests.support import assert_same_rows, evaluate, run_query


class VisibleTextParser(HTMLParser):
    """Reference parser that extracts visible text using the standard library."""

    def __init__(self, markup):
        super().__init__()
        self.pieces = []
        self.feed(markup)
        # Older Python versions emit unclosed trailing markup as text; the HTML standard drops it.
        if not re.match("<[!?/A-Za-z]", self.rawdata):
            self.close()
        self.text = re.sub(r"[ \t\n\r\f]+", " ", "".join(self.pieces)).strip(" ")

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.pieces.append(" " if tag in BLOCK_ELEMENTS else "")

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)


def assert_texts(spark, function, expected):
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


def test_strip_html_removes_markup_and_decodes_basic_entities(spark):
    expected = {
        "<p>The double\nhelix, of <b>DNA</b>.</p>\n": "The double helix, of DNA .",
        '<script>var t="</p>";</script><p>pH < 7</p><!-- x -->': "pH < 7",
        "<!-- <script> -->a</script>b<STYLE>c</style >": "a b",
        "<script>left open <b>x</b>": "left open x",
        "&lt;b&gt; &amp;lt; &mdash;&nbsp;": "<b> &lt; &mdash;",
        "a <b never closed": "a <b never closed",
        None: None,
    }
    assert_texts(spark, strip_html, expected)


def test_strip_html_handles_many_unclosed_tags(spark):
    unclosed = "<a " * 500_000 + "end"
    assert evaluate(spark, strip_html, [f"<p>{unclosed}"]) == [unclosed]


@pytest.mark.parametrize("before", ["", "--> </script></style> "])
@pytest.mark.parametrize("opener", ["<!--", "<script ", "<style "])
def test_strip_html_avoids_quadratic_scan_of_unclosed_markup(spark, before, opener):
    unclosed = opener * (10**6 // len(opener)) + "end"
    start_time = time.monotonic()
    assert evaluate(spark, strip_html, [before + unclosed]) == [before[:4] + unclosed]
    assert time.monotonic() - start_time < 15


def four_passes(text):
    whitespace = r"[ \t\n\r\f]"
    text = re.sub(
        rf"(?ais)<(script|style)\b.*?</\1{whitespace}*>|<!--.*?-->", " ", text
    )
    text = (
        re.sub(r"</?[A-Za-z!][^>]*>", " ", text)
        .replace("&lt;", "<")
        .replace("&amp;", "&")
    )
    return re.sub(f"{whitespace}+", " ", text).strip(" ")


def test_strip_html_matches_regex_reference_on_random_markup(spark):
    fragments = (
        "<!-- <script <STYLE <style <!-- <script --> </script> </Style </script".split()
    )
    fragments += [*"<>-x \n\ufdd0", "<\ufdd0", "script", "&lt;", "&amp;"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(5000)]
    assert evaluate(spark, strip_html, texts) == list(map(four_passes, texts))


def test_html_text_follows_browser_parsing_rules(spark):
    expected = {
        "H<sub>2</sub>O<br>un<b>bro</b>ken<P>p</p><i>p</i>": "H2O unbroken p p",
        """<a title="a > b" x='>'>link</a>""": "link",
        "1 < 2 <3 <<b>p> &am<b>p;": "1 < 2 <3 <p> &amp;",
        "a<!-- <p> -->b<!DOCTYPE html><?xml ?>c<!-->d": "abcd",
        "a<script type='>'>if (1<2) '</p>'</SCRIPT >b<scripted>c": "abc",
        "a<style>left open": "a",
        "a<!-- left open": "a",
        "a<b left='open": "a",
        "&lt;p&gt;&#10;x": "<p> x",
        "": "",
        None: None,
    }
    assert_texts(spark, html_text, expected)


def test_decode_entities_matches_html_unescape(spark):
    code_points = [0, 9, 39, *range(128, 161), 946, 0xD800, 0x1F9EA, 0x110000, 10**20]
    texts = [
        " ".join(f"&{name}x" for name in html.entities.html5),
        " ".join(f"&#{code};&#x{code:X};&#00{code}z" for code in code_points),
        "& &; &# &#x; &&amp;amp; &unknown; &notit; AT&T $1 &amp$1\\",
    ]
    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_parse_html_text_matches_reference_parser(spark, medium_warehouse):
    posts = run_query(medium_warehouse, "SELECT post_id, content_html FROM forum_posts")
    expected = [
        (post_id, markup and VisibleTextParser(markup).text)
        for post_id, markup in posts
    ]
    assert_same_rows(parse_html_text(spark, medium_warehouse).collect(), expected)
