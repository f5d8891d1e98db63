import csv
import io
import math
import random
from bisect import bisect_right

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DoubleType, IntegerType

from featureloom.functions import fields, numeric, text
from featureloom.functions.custom import null_safe_udf
from featureloom.functions.english import english_tokens
from featureloom.plans.posts.text import parse_html_text, tokenize_english_grammar
from tests.support import evaluate, get_executed_plan


def test_bucketize_matches_bisect_beyond_double_precision(spark):
    splits = [-5, 0, 0, 7, 2**62, 2**62 + 1]
    values = [value + offset for value in splits for offset in (-1, 0, 1)]
    actual = evaluate(
        spark, lambda value: numeric.bucketize(value, splits), [*values, None], "long"
    )
    assert actual == [*[bisect_right(splits, value) for value in values], None]


def test_bucketize_rejects_unsorted_splits(spark):
    with pytest.raises(ValueError, match="ascend"):
        numeric.bucketize("value", [2, 1])


def test_mean_of_valid_rounds_half_up(spark):
    values = [(1.0,), (1.01,), (0.0,), (None,), (math.nan,)] * 7
    df = spark.createDataFrame(values, "fare double")
    assert df.agg(numeric.mean_of_valid("fare")).first()[0] == 1.01


def test_format_ratio_rounds_exact_ratio(spark):
    ratios = [[1, 8], [29, 200], [0, 3], [3, 3], [0, 0]]
    actual = evaluate(
        spark,
        lambda pair: numeric.format_ratio(col(pair)[0], col(pair)[1]),
        ratios,
        "array<int>",
    )
    assert actual == ["0.13", "0.15", "0.00", "1.00", None]


def test_chi_square_p_value_matches_closed_forms(spark):
    cases = [[2.7225, 1.0], [3.0, 2.0], [0.0, 4.0], [0.0, 0.0], [2e9, 2e9]]
    actual = evaluate(
        spark,
        lambda pair: numeric.chi_square_p_value(col(pair)[0], col(pair)[1]),
        cases,
        "array<double>",
    )
    assert actual[:4] == pytest.approx(
        [math.erfc(math.sqrt(2.7225 / 2)), math.exp(-1.5), 1, 1]
    )
    assert actual[4] == pytest.approx(0.5, abs=1e-4)


def test_csv_records_round_trip(spark):
    rng = random.Random(1)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "#",
        "\t",
        "a",
        "é",
        "🧪",
        '","',
        '"\n"',
    ]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(2000)
    ]
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        [actual] = evaluate(
            spark,
            lambda value: transform(
                fields.split_csv_records(value),
                lambda record: fields.parse_csv_record(record, "abc"),
            ),
            [buffer.getvalue()],
        )
        assert [[field or "" for field in record] for record in actual] == records


def test_parse_value_accepts_only_plain_decimal_notation(spark):
    texts = ["7", "-07", "7.5", " 7", "+7", "7e0", "7.", "NaN", "7\n", "2147483648", ""]
    integers = evaluate(
        spark, lambda value: fields.parse_value(value, IntegerType()), texts
    )
    doubles = evaluate(
        spark, lambda value: fields.parse_value(value, DoubleType()), texts
    )
    assert integers == [7, -7, *[None] * 9]
    assert doubles == [7.0, -7.0, 7.5, *[None] * 6, 2147483648.0, None]


@pytest.mark.parametrize("separator", ["\t", "|", ".*", '","', " "])
def test_split_fields_treats_separator_as_literal(spark, separator):
    record = separator.join(["", "a", "", "b", ""])
    actual = evaluate(
        spark, lambda value: fields.split_fields(value, separator), [record]
    )
    assert actual == [["", "a", "", "b", ""]]


def test_clean_text_removes_punctuation_before_stop_words(spark):
    texts = [
        "Cells don't divide",
        "RNA, RNA-seq and\nRNA",
        "What is it?",
        "ΟΔΟΣ a\xa0b",
        None,
    ]
    actual = evaluate(
        spark, lambda value: text.clean_text(value, text.english_stop_words()), texts
    )
    assert actual == ["cells dont divide", "rna rnaseq rna", "", "οδος a\xa0b", None]


def test_extract_title_stops_at_period_or_comma(spark):
    names = [
        "Elm, the Countess. of X",
        "Fir, Rev. Leo J. Max",
        "A,B,C.",
        "St. A, Mr",
        "A",
        None,
    ]
    assert evaluate(spark, text.extract_title, names) == [
        "the Countess",
        "Rev",
        "B",
        "Mr",
        "",
        "",
    ]


def test_map_codes_reports_unmapped_value_in_strict_mode(spark):
    assert evaluate(
        spark, lambda value: text.map_codes(value, {"Mr": 5}), ["Mr", "MR"]
    ) == [5, 0]
    with pytest.raises(Exception, match="No code is listed for 'MR'"):
        evaluate(
            spark,
            lambda value: text.map_codes(value, {"Mr": 5}, strict=True),
            ["Mr", "MR"],
        )


def test_nested_udfs_share_one_python_eval_node(spark):
    split_udf = null_safe_udf(str.split, "array<string>")
    len_udf = null_safe_udf(len, "int")
    assert evaluate(
        spark, lambda value: len_udf(split_udf(value)), ["a b", "", None]
    ) == [2, 0, None]
    plan = get_executed_plan(
        spark.range(3).select(len_udf(split_udf(col("id").cast("string"))))
    )
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("sentence", "tokens"),
    [
        ("Dr. Lee isn't 3.5 m tall.", "Dr. Lee is n't 3.5 m tall ."),
        (
            "I can't, won’t, cannot; they'll've",
            "I ca n't , wo n’t , can not ; they 'll 've",
        ),
        ('"The cells\' wall,"', '" The cells \' wall , "'),
        ("O'Neil's (e.g. RNA-seq)...", "O'Neil 's ( e.g. RNA-seq ) ..."),
        ("$1,000.50 at 10:30--or -2°C?!", "$ 1,000.50 at 10:30 -- or -2 ° C ? !"),
        ("See https://example.org/a?b=1, too", "See https://example.org/a?b=1 , too"),
        ("Ask ann@example.org.", "Ask ann@example.org ."),
        ("nai\u0308ve\xa0🧪 U.S. end", "nai\u0308ve 🧪 U.S. end"),
        (" ", ""),
    ],
)
def test_english_tokens(spark, sentence, tokens):
    assert evaluate(spark, english_tokens, [sentence, None]) == [tokens.split(), None]


def test_english_tokens_handles_very_long_words(spark):
    words = ["a" * 200_000, "a-" * 100_000 + "a", "a." * 100_000]
    assert evaluate(spark, english_tokens, words) == [[word] for word in words]


def test_english_tokens_drops_only_whitespace(spark, medium_warehouse):
    tokens_df = tokenize_english_grammar(spark, medium_warehouse).dropna(
        subset="content_tokens"
    )
    texts_df = parse_html_text(spark, medium_warehouse).dropna()
    assert sorted("".join(row.content_tokens) for row in tokens_df.collect()) == sorted(
        "".join(row.plain_text.split()) for row in texts_df.collect()
    )
