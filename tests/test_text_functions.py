"""Test text functions on synthetic filings, including malformed headings and headers."""

import random
import re
import sys
from datetime import date

from pyspark.sql.functions import col

from filingwake.functions.headers import filing_header
from filingwake.functions.sections import (
    MDA,
    SECTIONS,
    find_sections,
    extract_section_text,
)
from filingwake.functions.text import (
    WHITESPACE,
    count_words,
    one_line,
    slice_text,
    unix_line_ends,
    zero_pad,
)


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [
        value for _, value in sorted(df.select("id", column_fn(col("text"))).collect())
    ]


def assert_function_outputs(spark, column_fn, cases):
    assert apply(spark, column_fn, list(cases)) == list(cases.values())


def test_whitespace_constant_matches_str_isspace():
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_simple_string_functions(spark):
    assert_function_outputs(
        spark,
        one_line,
        {"\xa0\x1f a\n\nb\r\tc \u2028\n": "a  b\r\tc", " \n": "", None: None},
    )
    assert_function_outputs(spark, unix_line_ends, {"a\r\nb\rc\r\r\n": "a\nb\nc\n\n"})
    assert_function_outputs(
        spark, count_words, {"a\xa0b\x85c\u200bd ": 3, " ": 0, None: 0}
    )
    assert_function_outputs(
        spark,
        lambda text: zero_pad(text, 4),
        {"12": "0012", "": "0000", "123456": "123456", None: None},
    )
    assert_function_outputs(
        spark,
        lambda text: slice_text(text, 1, 3),
        {"\U0001d400\U0001d401bc": "\U0001d401b", "ab": "b", "a": ""},
    )


def test_find_sections_matches_reference_regex(spark):
    fragments = [
        "Item 7. Management\u2019s Discussion and\nAnalysis of Financial",
        "\u0131tem 2 management discu\u017f\u017fion analysis of of financial",
        "ITEM " + "\U0001f4c8" * 18 + " RIS\u212a FACTORS",
        "ITEM 3. Quantitative and Qualitative Disclosures About",
        "item\u20287a.\x85quantitative",
        "Item 4. Controls",
        "Item 1A. Risk Factors",
        "ITEM 2. Unregistered",
        "item ",
        " net\xa0sales\r rose ",
        "\n",
        "\xdf\ufb01",
    ]
    rng = random.Random(3)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]

    def reference_section(text, section):
        matches = re.findall(
            f"(?is){section.opening}(.*?){section.closing}",
            (text or "").replace("\n", " "),
        )
        return (
            (" ".join(matches), len(matches), len(" ".join(matches).split()))
            if matches
            else (None, 0, None)
        )

    actual = apply(spark, lambda text: find_sections(text, SECTIONS), texts)
    assert actual == [
        tuple(reference_section(text, section) for section in SECTIONS)
        for text in texts
    ]


def test_unclosed_sections_do_not_cause_repeated_scans(spark):
    heading = "Item 7. Management's Discussion and Analysis of Financial"
    text = f"{heading} body Item 7A. Quantitative " + heading * 100_000
    assert apply(spark, lambda content: extract_section_text(content, MDA), [text]) == [
        " body "
    ]


def test_filing_header_parsing(spark):
    type_label = "CONFORMED SUBMISSION TYPE:"
    filed_label = "FILED AS OF DATE:"
    period_label = "CONFORMED PERIOD OF REPORT:"
    assert_function_outputs(
        spark,
        filing_header,
        {
            f"{type_label}\t10-K\xa0\r\n{filed_label} 20240229\r{period_label}20231231": (
                "10-K",
                date(2024, 2, 29),
                date(2023, 12, 31),
            ),
            f"{type_label} 10-K\nbody\u2028{type_label} EX-1\x0cmore": (
                "EX-1",
                None,
                None,
            ),
            f"{filed_label} 20240101\n{filed_label} 20230229": (None, None, None),
            f"{filed_label} 2024011\x85{period_label} 2024-01-01": (None, None, None),
            f"{filed_label} 00000101\x1c{period_label} \u0662\u0660\u0662\u06640101": (
                None,
                None,
                None,
            ),
            f"{type_label}\x1f10-Q\x1f": ("10-Q", None, None),
            f"{filed_label} 20240101: amended": (None, date(2024, 1, 1), None),
            f"{filed_label} 20240101 {type_label} 8-K": (
                "20240101 CONFORMED SUBMISSION TYPE",
                None,
                None,
            ),
            f"{type_label}\n{period_label.lower()} 20240101": ("", None, None),
            "": (None, None, None),
            None: (None, None, None),
        },
    )
