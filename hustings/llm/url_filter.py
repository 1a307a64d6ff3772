"""URL allowlist and blocklist filtering, using only built-in SQL functions.

Each rule is compiled to a regular expression and a list of tokens that a matching URL must contain,
and is indexed by the token that is rarest among the URLs. A join on tokens then retrieves a few
candidate rules per URL. Only those expressions are evaluated, so this scales to long rule lists.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.documents import join_packed, read_table, unpack
from hustings.operators.frames import create_local_df
from hustings.operators.joins import skew_join
from hustings.sources.workspace import materialize

# Default site rules as (action, host, path).
DEFAULT_SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Default patterns: gambling, adult and pharma spam sites, trackers, login pages and downloads.
BLOCKED_PATTERNS = (
    *("^casino^", "^casinos^", "^poker^", "^bets^", "^betting^", "^jackpot^"),
    *("^adult^", "^porn^", "^xxx^", "^escorts^", "^pills^", "^viagra^"),
    *("||ads^", "||adserver^", "||tracking^", "/click?*^affiliate^"),
    *("/wp-login.php^", "/wp-admin/", ".exe|", ".apk|", ".torrent|"),
)
ALLOWED_PATTERNS = ("^adult^education^", "^adult^learning^", "||wikipedia.org/")

# Added to every URL's tokens, and used to index rules that have no complete token.
_CATCH_ALL_TOKEN = ""
_HOST_START = r"\A(?:[^/?]*?\.)??"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from the ``action``, ``host`` and ``path`` columns.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the
    URL's path.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_START), _escape_regex(host), F.lit("(?![^/?])"), _escape_regex(path)
    )
    return sites.select(
        F.concat(host, path).alias("name"),
        "action",
        F.lit(True).alias("is_site"),
        regex.alias("regex"),
        _complete_tokens(F.concat(F.lit("^"), host, F.lit("^"), path)).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``action`` and ``pattern``, matched against the host, path and query.

    ``*`` matches any sequence, and ``^`` matches the start, the end, or any character other than an
    ASCII letter or digit. A leading ``||`` anchors the pattern to the start of a host label, and a
    trailing ``|`` anchors it to the end. Matching is case-insensitive for ASCII letters.
    """
    regex = _escape_regex(F.col("pattern"))
    # Atomic groups commit each segment between wildcards to its first match to avoid backtracking.
    for symbol, replacement in (
        (r"\\\^", r"(?:\A|\z|[^a-z0-9])"),
        (r"\\\*", ")(?>.*?"),
        (r"\A\\\|\\\|", _HOST_START),
        (r"\\\|\z", r"\z"),
    ):
        regex = F.regexp_replace(regex, symbol, replacement.replace("\\", "\\\\"))
    return patterns.select(
        F.col("pattern").alias("name"),
        "action",
        F.lit(False).alias("is_site"),
        F.concat(F.lit(r"(?is)\A(?>.*?"), regex, F.lit(")")).alias("regex"),
        _complete_tokens(F.col("pattern")).alias("tokens"),
    )


def default_rules(spark: SparkSession) -> DataFrame:
    patterns = [("block", p) for p in BLOCKED_PATTERNS] + [
        ("allow", p) for p in ALLOWED_PATTERNS
    ]
    site_rules = build_site_rules(
        create_local_df(
            spark, DEFAULT_SITE_RULES, "action string, host string, path string"
        )
    )
    return site_rules.union(
        build_pattern_rules(
            create_local_df(spark, patterns, "action string, pattern string")
        )
    )


def evaluate_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` based on the ``url`` column.

    ``rules`` come from :func:`build_site_rules` and :func:`build_pattern_rules`. The longest
    matching site rule is reported as ``rule`` and sets the verdict, with block winning ties. If no
    site rule matches, a matching ``pattern`` sets the verdict, with allow patterns overriding block
    patterns. Unmatched URLs are allowed.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is
    null or has no ``://``. Each input row produces one output row. Rules with a null action, host
    or pattern are ignored.
    """
    host, path, query = _parts(F.col("url"))
    address = F.concat(host, path, query)
    addresses = pages.select(address.alias("address")).distinct()
    best_rules = _select_best_rules(find_candidate_rules(addresses, rules))

    host, path, _ = _parts(F.col("row.url"))
    return unpack(
        join_packed(pages, best_rules, {"address": address}),
        host=host,
        path=path,
        rule=F.when(F.col("is_site"), F.col("name")),
        verdict=F.coalesce("action", F.lit("allow")),
        pattern=F.when(~F.col("is_site"), F.col("name")),
    )


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed by any of its tokens."""
    token_array = F.array_union(
        F.split(_ascii_lower(F.col("address")), "[^a-z0-9]+"),
        F.array(F.lit(_CATCH_ALL_TOKEN)),
    )
    url_tokens = addresses.select("address", F.explode(token_array).alias("token"))

    rule_cols = ["name", "action", "is_site", "regex"]
    rule_tokens = rules.dropna().select(
        *rule_cols, F.explode_outer("tokens").alias("token")
    )
    rule_tokens = rule_tokens.fillna({"token": _CATCH_ALL_TOKEN})
    matched_tokens = skew_join(
        url_tokens, rule_tokens.select("token"), ["token"], "left_semi", ["address"]
    )
    token_counts = skew_join(
        rule_tokens,
        matched_tokens.groupBy("token").count(),
        ["token"],
        "left",
        ["name"],
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_index = materialize(
        token_counts.groupBy(rule_cols).agg(F.min_by("token", sort_key).alias("token"))
    )
    return skew_join(url_tokens, rule_index, ["token"], "inner", ["address"])


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under the default rules."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    return evaluate_urls(pages, default_rules(spark)).drop("url")


def _select_best_rules(candidates: DataFrame) -> DataFrame:
    priority = F.when(F.col("is_site"), F.length("name")).otherwise(
        (F.col("action") == "allow").cast("int")
    )
    best_rule = F.max(
        F.struct("is_site", priority.alias("strength"), "action", "name")
    ).alias("best")
    matches = candidates.filter(F.regexp_like("address", "regex"))
    return matches.groupBy("address").agg(best_rule).select("address", "best.*")


def _parts(url: Column) -> tuple[Column, Column, Column]:
    url_or_empty, url_regex = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)([^#]*)"
    host, path, query = (
        F.regexp_extract(url_or_empty, url_regex, group) for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _complete_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens that are not adjacent to a wildcard or an unanchored end."""
    return F.regexp_extract_all(
        _ascii_lower(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
