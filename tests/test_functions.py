from __future__ import annotations

import random
import re
import string
from datetime import date, datetime

import pytest

from hustings.functions import parsing
from hustings.functions.dates import age_on, days_elapsed
from hustings.functions.text import keyword_matcher, matches_keyword, strip_punctuation
from hustings.operators.frames import create_local_df
from tests.support import evaluate, collect_sorted_rows, settings

PARSER_CASES = {
    parsing.parse_day: {
        "29/02/1980": date(1980, 2, 29),
        "01/01/0001": date(1, 1, 1),
        **dict.fromkeys(
            ["29/02/1981", "1969-07-23", "1/2/1970", "01/02/1970\n", "01/01/0000", ""]
        ),
    },
    parsing.parse_flag: {
        "1": True,
        "0": False,
        **dict.fromkeys(["true", "oui", " 1", "01", ""]),
    },
    parsing.parse_code: {
        "007": 7,
        **dict.fromkeys(["2A", "-1", "+1", "1234567890", "٣", "1 "]),
    },
    parsing.parse_id: {
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "7": 7,
        **dict.fromkeys(
            ["9223372036854775808", "3.1e+17", "None", "-5", " 7", "7\n", "7L"]
        ),
    },
    parsing.parse_instant: {
        "2022-03-27 02:30:00+00:00": datetime(2022, 3, 27, 2, 30),
        "2022-01-01 01:00:00+02:00": datetime(2021, 12, 31, 23),
        "2022-01-01 23:45:00-00:30": datetime(2022, 1, 2, 0, 15),
        "2022-01-01T00:00:00+00:00": None,
        "2022-01-01 00:00:00": None,
        "2022-02-30 00:00:00+00:00": None,
        "2022-01-01 24:00:00+00:00": None,
        "2022-01-01 23:59:60+00:00": None,
        "2022-01-01 00:00:00+00:60": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES)
def test_parsers_accept_only_strict_format(spark, parser, ansi):
    cases = PARSER_CASES[parser] | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser, list(cases), "string") == list(cases.values())


def test_format_instant_truncates_to_seconds_in_dst_gap(spark):
    timestamps = [datetime(2022, 3, 27, 2, 30, 59, 999_999), None]
    formatted = evaluate(spark, parsing.format_instant, timestamps, "timestamp_ntz")
    assert formatted == ["2022-03-27 02:30:59+00:00", None]


def test_parses_account_prefix_and_period_suffix_from_archive_name(spark):
    valid_names = ["12__a__b__2012__c d__2017.json", "012____0217.json"]
    invalid_names = [
        "12___2017.json",
        "12__a__2017.JSON",
        "12__a__2017 (1).json",
        f"{2**63}__a__2017.json",
    ]
    accounts = evaluate(
        spark, parsing.archive_account, valid_names + invalid_names, "string"
    )
    assert accounts == [12, 12, None, None, None, None]
    assert evaluate(spark, parsing.archive_period, valid_names, "string") == [
        "2017",
        "0217",
    ]


def test_only_ascii_punctuation_is_stripped(spark):
    texts = [f"a{string.punctuation}b", "l’été… «ici» 😀\n", None]
    assert evaluate(spark, strip_punctuation, texts, "string") == ["ab", *texts[1:]]


def test_age_counts_full_years(spark):
    birth_dates = [date(2000, 2, 28), date(2000, 2, 29), date(2000, 12, 1), None]
    ages = evaluate(
        spark,
        lambda birth_date: age_on(date(2023, 2, 28), birth_date),
        birth_dates,
        "date",
    )
    assert ages == [23, 22, 22, None]


def test_elapsed_days_are_never_negative_or_null(spark):
    start_dates = [date(2022, 1, 1), date(2023, 1, 1), None]
    days = evaluate(
        spark,
        lambda start: days_elapsed(start, "DATE '2022-01-11'"),
        start_dates,
        "date",
    )
    assert days == [10, 0, 0]


def _run_keyword_matches(spark, cases: list[tuple]) -> list[tuple]:
    cases_df = create_local_df(spark, cases, "text string, keyword string")
    matcher_df = cases_df.withColumn("matcher", keyword_matcher("keyword"))
    return collect_sorted_rows(
        matcher_df.select("text", "keyword", matches_keyword("upper(text)", "matcher"))
    )


def test_keyword_matching_agrees_with_reference_regex(spark):
    def reference_match(text: str, keyword: str) -> bool:
        tokens = re.findall(r"\\[%_\\]|.", keyword.upper(), re.DOTALL)
        pattern = "".join(
            {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
        )
        return bool(keyword and re.search(pattern, text.upper(), re.DOTALL))

    rng = random.Random(1)

    def random_string(length_bound: int) -> str:
        return "".join(rng.choices("aAésß%%__\\\n.(😀", k=rng.randrange(length_bound)))

    results = _run_keyword_matches(
        spark, [(random_string(12), random_string(5)) for _ in range(4000)]
    )
    assert [is_match for *_, is_match in results] == [
        reference_match(text, keyword) for text, keyword, _ in results
    ]
    assert 500 < sum(is_match for *_, is_match in results) < 3500


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    keyword = "a%" * 20 + "b"
    results = _run_keyword_matches(
        spark, [("a" * 20_000, keyword), ("a" * 20_000 + "b", keyword), (None, "%")]
    )
    assert [is_match for *_, is_match in results] == [False, True, False]
