import math
import re
from collections import Counter, defaultdict

import pytest

from featureloom.llm.jobs import URL_RULES
from featureloom.llm.url_filter import (
    Rule,
    calibrate_threshold,
    count_ngrams,
    classify_urls,
    score_urls,
)
from featureloom.operators.sizing import create_literal_df
from tests.llm.corpus import table, generate_words
from tests.support import get_executed_plan

PAGES_SCHEMA = "page_id long, url string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "https://Blog.EXAMPLE.com/en/1": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/\n1#x://com/": ("net", "/es/\n1", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "http://a.org/" + "long😀" * 20_000: ("a.org", "/" + "long😀" * 20_000, None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = [*enumerate(expected), (0, "http://a.com/x?y#z"), (0, ""), (None, None)]
    verdicts = classify_urls(table(spark, pages, PAGES_SCHEMA), URL_RULES)
    rows = verdicts.collect()
    assert Counter(row[:2] for row in rows) == Counter(pages)
    for row in rows:
        assert row[2 : 2 + len(expected[row.url])] == expected[row.url]
        assert row.verdict in ("allow", "block") and math.isfinite(row.score)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(verdicts))


def fit_witten_bell(urls, order):
    counts_by_context = defaultdict(Counter)

    def iter_ngrams(url):
        padded = "\x02" * order + url.lower() + "\x03"
        for end in range(order, len(padded)):
            yield [padded[end - n : end] for n in range(order + 1)], padded[end]

    for contexts, character in (ngram for url in urls for ngram in iter_ngrams(url)):
        for context in contexts:
            counts_by_context[context][character] += 1

    def mean_log_likelihood(url):
        total = 0
        for contexts, character in iter_ngrams(url):
            prob = 1 / 256
            for counts in filter(None, map(counts_by_context.get, contexts)):
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total / (len(url) + 1)

    return mean_log_likelihood


def test_scores_match_reference_witten_bell_models(spark, without_broadcasts):
    allowed_urls = [f"http://{word}.org/News/😀" for word in generate_words(1, 30)]
    blocked_urls = [
        f"https://{word}-77.biz/?p={n}" for n, word in enumerate(generate_words(2, 20))
    ]
    examples = [(url, "allow") for url in allowed_urls] + [
        (url, "block") for url in blocked_urls
    ]
    counts = count_ngrams(
        create_literal_df(spark, examples, "url string, label string"), 3
    )
    urls = [
        allowed_urls[0],
        blocked_urls[0],
        "",
        "ftp://未知/😀😀",
        "https://bade-77.org/news",
    ]
    pages = create_literal_df(spark, list(enumerate(urls)), PAGES_SCHEMA)
    scores = dict(score_urls(pages, ["page_id"], counts, 3).collect())
    allow_model = fit_witten_bell(allowed_urls, 3)
    block_model = fit_witten_bell(blocked_urls, 3)
    for n, url in enumerate(urls):
        assert scores[n] == pytest.approx(block_model(url) - allow_model(url), abs=1e-5)


def test_unmatched_urls_fall_back_to_ngram_classifier(spark):
    # Synthetic URLs for both classes. Rules cover each class's own domain, but not the "new" domain.
    url_patterns = {
        "allow": "http://{}.{}/library/essay",
        "block": "http://win-{}777.{}/bonus?spin=1",
    }
    pages = [
        (len(verdict) * n, pattern.format(word, domain))
        for verdict, pattern in url_patterns.items()
        for domain in (verdict, "new")
        for n, word in enumerate(generate_words(domain, 100))
    ]
    rules = [Rule(verdict, "/", verdict) for verdict in url_patterns]
    rows = (
        classify_urls(table(spark, pages, PAGES_SCHEMA), rules)
        .where("rule IS NULL")
        .collect()
    )
    assert len(rows) == 200
    assert all((row.verdict == "block") == ("bonus" in row.url) for row in rows)
    single_class_result = classify_urls(
        table(spark, pages, PAGES_SCHEMA), rules[1:]
    ).where("rule IS NULL")
    assert {row.verdict for row in single_class_result.collect()} == {"allow"}


def test_calibrated_threshold_separates_classes(spark):
    scored = [
        (1.0, "allow"),
        (2.0, "allow"),
        (2.0, "allow"),
        (3.0, "block"),
        (0.0, None),
    ]
    threshold = calibrate_threshold(
        create_literal_df(spark, scored, "score double, label string")
    )
    assert threshold == pytest.approx(2.5, abs=0.01)


def test_empty_table_has_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
