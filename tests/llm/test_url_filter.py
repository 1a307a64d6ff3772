"""Tests for URL parsing, rule precedence and the token index used to find candidate rules."""

from __future__ import annotations

import random
import re

from hustings.llm.url_filter import (
    find_candidate_rules,
    default_rules,
    evaluate_urls,
    build_pattern_rules,
)
from hustings.operators.frames import create_local_df
from tests.llm.corpus import assert_passed_through, sort_rows, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

# Synthetic test cases: (url, host, path, rule, verdict, pattern).
CASES = [
    (
        "http://M.Example.NET/en/1?x#y",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block", None),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block", None),
    ("http://example.net?/en/", "example.net", "", None, "allow", None),
    ("http://example.net:80/", "example.net:80", "/", None, "allow", None),
    ("http://a.com/b.net/?u=http://c.net/", "a.com", "/b.net/", None, "allow", None),
    (
        "x://a.b.example.com/de/\n",
        "a.b.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
        None,
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow", None),
    ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow", None),
    ("http://big-CASINO.org/en/", "big-casino.org", "/en/", None, "block", "^casino^"),
    ("http://É.org/occasinos#casino", "É.org", "/occasinos", None, "allow", None),
    (
        "http://a.org/adult-learning",
        "a.org",
        "/adult-learning",
        None,
        "allow",
        "^adult^learning^",
    ),
    ("http://a.org/Setup.EXE", "a.org", "/Setup.EXE", None, "block", ".exe|"),
    ("http://a.org/x.ads/a.exe/b", "a.org", "/x.ads/a.exe/b", None, "allow", None),
    (f"://net/{'a.' * 50_000}", "net", f"/{'a.' * 50_000}", "net/", "block", None),
    ("casino.net/", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


def _make_block_rules(spark, patterns):
    rows = [("block", pattern) for pattern in patterns]
    return build_pattern_rules(
        create_local_df(spark, rows, "action string, pattern string")
    )


def test_default_rules_produce_expected_verdicts(spark, no_broadcast):
    pages_df = add_conflicting_columns(
        create_local_df(spark, [case[:1] for case in CASES * 2], "url string")
    )
    evaluated_df = evaluate_urls(pages_df, default_rules(spark))
    actual_df = evaluated_df.select("url", "host", "path", "rule", "verdict", "pattern")
    assert sort_rows(actual_df.collect()) == sort_rows(CASES * 2)
    assert_passed_through(evaluated_df, "host")
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(evaluated_df)
    )


def test_token_index_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_strings(alphabet: str, max_length: int, n: int) -> set[str]:
        return {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(n)
        }

    def to_regex(pattern: str) -> str:
        wildcard_regexes = {"*": ".*", "^": "(?:^|$|[^a-z0-9])"}
        return "".join(
            wildcard_regexes.get(symbol, re.escape(symbol)) for symbol in pattern
        )

    addresses = generate_strings("abB1./-\\(", 9, 300)
    patterns = generate_strings("ab1./*^\\(", 5, 300)
    addresses_df = create_local_df(spark, zip(addresses), "address string")
    candidates_df = find_candidate_rules(
        addresses_df, _make_block_rules(spark, [*patterns, None])
    )
    actual_df = candidates_df.filter("address RLIKE regex").select("address", "name")
    expected = [
        (a, p) for a in addresses for p in patterns if re.search(to_regex(p), a.lower())
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_rules_are_indexed_only_by_rarest_token(spark):
    addresses_df = create_local_df(
        spark, [(f"example.com/{n}/",) for n in range(100)], "address string"
    )
    rules_df = _make_block_rules(
        spark, [f"||example.com/{n}/" for n in range(90, 1_000)]
    )
    assert find_candidate_rules(addresses_df, rules_df).count() == 10
