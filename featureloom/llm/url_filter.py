"""URL classification with rules and character language models, using only DataFrame operations.

One Markov model is trained on the URLs that the rules allow and another on those they block. Each
interpolates contexts of every length up to `order` with Witten-Bell smoothing. A URL's score is
its mean per-character log-likelihood under the block model minus that under the allow model.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from featureloom.functions import ColumnOrName, as_column
from featureloom.llm.steps import broadcast_if_small, stored

ALLOW, BLOCK = "allow", "block"
# One fold of the labelled URLs is held out from training to calibrate the threshold.
CALIBRATION_FOLDS = 5

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Log ratios are summed as integer multiples of this unit, so scores do not depend on row order.
_RATIO_UNIT = 1e-6
# Bin width of the calibration histogram, with scores clipped to [-_SCORE_LIMIT, _SCORE_LIMIT].
_BIN_WIDTH, _SCORE_LIMIT = 1e-3, 20.0


class Rule(NamedTuple):
    """An allow or block rule matching a path prefix on a host and its subdomains."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


def _url_part(url: ColumnOrName, group: int) -> Column:
    return regexp_extract(
        coalesce(as_column(url), lit("")), "://([^/?#]*)([^?#]*)", group
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase ASCII letters.

    Returns an empty string if the URL has no `://`.
    """
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL has no `://`."""
    return _url_part(url, 2)


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches.

    Ties go to the rule with the longer host.
    """

    def add_rule_case(fallback: Column, rule: Rule) -> Column:
        matches = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(matches, rule_struct).otherwise(fallback)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), len(rule.host))
    )
    return reduce(
        add_rule_case,
        sorted_rules,
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def classify_urls(pages: DataFrame, rules: Sequence[Rule], order: int = 4) -> DataFrame:
    """Classify each page by its matching rule, falling back to the model prediction.

    Returns page_id, url, host, path, rule, verdict, score and model_verdict. The models train on
    all URLs that match a rule, except the calibration holdout. If either class has no training
    examples, they allow everything. A null URL is scored as an empty string, and a score equal
    to the threshold is allowed. Duplicate rows and rows with null ids are preserved. Empty input
    produces empty output. Only `page_id` and `url` are read.
    """
    parsed = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    rule = match_longest_rule(rules, col("host"), col("path"))
    urls = parsed.withColumn("rule", rule).select(
        *parsed.columns,
        col("rule.name").alias("rule"),
        col("rule.verdict").alias("label"),
        xxhash64("url").alias("url_hash"),
    )
    urls = stored(urls, "urls")

    is_holdout = pmod("url_hash", lit(CALIBRATION_FOLDS)) == 0
    counts = count_ngrams(urls.filter(col("label").isNotNull() & ~is_holdout), order)
    scores = score_urls(urls, ["page_id", "url_hash"], counts, order)
    join_condition = urls["page_id"].eqNullSafe(scores["page_id"]) & (
        urls["url_hash"] == scores["url_hash"]
    )
    scored = urls.join(scores, join_condition).select(urls["*"], scores["score"])

    has_both_classes = all(counts.agg(F.sum(ALLOW), F.sum(BLOCK)).first())
    threshold = (
        calibrate_threshold(scored.filter(is_holdout)) if has_both_classes else math.inf
    )
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        *parsed.columns,
        "rule",
        coalesce("label", model_verdict).alias("verdict"),
        "score",
        model_verdict.alias("model_verdict"),
    )


def _explode_ngrams(order: int) -> Column:
    """Explode `url` into n-grams of length `order + 1`, one per character plus the end marker."""
    padded = concat(lit(_START * order), coalesce(F.lower("url"), lit("")), lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _explode_suffixes(order: int) -> Column:
    """Explode `gram` into its suffixes, from the last character to the full n-gram."""
    return explode(array(*[right(col("gram"), lit(n + 1)) for n in range(order + 1)]))


def count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Build both models by counting occurrences of each n-gram suffix (`ending`) per `label`."""
    ngrams = examples.select("label", _explode_ngrams(order).alias("gram")).groupBy(
        "gram"
    )
    ngrams = ngrams.agg(
        *[count_if(col("label") == label).alias(label) for label in (ALLOW, BLOCK)]
    )
    suffixes = ngrams.withColumn("ending", _explode_suffixes(order)).groupBy("ending")
    return stored(
        suffixes.agg(*[F.sum(label).alias(label) for label in (ALLOW, BLOCK)]),
        "url-models",
    )


def score_urls(
    urls: DataFrame, key_cols: Sequence[str], counts: DataFrame, order: int
) -> DataFrame:
    """Compute the `score` of each key's `url`, evaluating the models once per distinct n-gram."""
    ngrams = urls.select(*key_cols, _explode_ngrams(order).alias("gram"))
    context = left(col("ending"), length("ending") - 1).alias("context")
    context_stats = counts.groupBy(context).agg(
        *[F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)],
        *[count_if(col(label) > 0).alias(f"{label}_kinds") for label in (ALLOW, BLOCK)],
    )
    suffix_stats = (
        ngrams.select("gram")
        .distinct()
        .withColumn("ending", _explode_suffixes(order))
        .select("*", context)
        .join(broadcast_if_small(counts), "ending", "left")
        .join(
            broadcast_if_small(stored(context_stats, "url-contexts")), "context", "left"
        )
        .fillna(0)
    )
    level = struct(length("ending"), ALLOW, BLOCK, *context_stats.columns[1:])
    ngram_stats = suffix_stats.groupBy("gram").agg(
        sort_array(collect_list(level)).alias("levels")
    )
    log_ratio = F.round(
        log(_witten_bell_probability(BLOCK) / _witten_bell_probability(ALLOW))
        / _RATIO_UNIT
    ).cast("long")
    log_ratios = stored(
        ngram_stats.select("gram", log_ratio.alias("ratio")), "gram-ratios"
    )

    score = (F.sum("ratio") / count("*") * _RATIO_UNIT).alias("score")
    scores = (
        ngrams.join(broadcast_if_small(log_ratios), "gram")
        .groupBy(*key_cols)
        .agg(score)
    )
    return stored(scores, "url-scores")


def _witten_bell_probability(label: str) -> Column:
    """Return the Witten-Bell smoothed probability under the model for `label`.

    The lower-order estimate is weighted by the number of distinct characters seen after the
    context.
    """

    def interpolate(lower_order: Column, level: Column) -> Column:
        total = level[f"{label}_total"]
        n_distinct = level[f"{label}_kinds"]
        return coalesce(
            try_divide(level[label] + n_distinct * lower_order, total + n_distinct),
            lower_order,
        )

    return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the threshold that maximizes balanced accuracy on rows of `score` and `label`.

    Returns 0 if either class is missing or no threshold beats chance. Ties go to the threshold
    closest to 0.
    """
    clipped = least(greatest("score", lit(-_SCORE_LIMIT)), lit(_SCORE_LIMIT))
    histogram = (
        scored.filter(col("label").isNotNull())
        .groupBy(floor(clipped / _BIN_WIDTH).alias("bin"))
        .agg(
            *[count_if(col("label") == label).alias(label) for label in (ALLOW, BLOCK)]
        )
    )
    bins = sorted(histogram.collect())
    n_allowed, n_blocked = (sum(row[label] for row in bins) for label in (ALLOW, BLOCK))
    gain, candidates = 0, [(0, 0.0)]
    for lower, upper in pairwise(bins):
        gain += lower[ALLOW] * n_blocked - lower[BLOCK] * n_allowed
        candidates.append((gain, (lower.bin + 1 + upper.bin) / 2 * _BIN_WIDTH))
    return max(candidates, key=lambda candidate: (candidate[0], -abs(candidate[1])))[1]
