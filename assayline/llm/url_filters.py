"""URL filtering with pattern rules indexed by their rarest literal token.

Each rule is indexed by the token that occurs in the fewest URLs. An equi-join on a URL's tokens
selects its candidate rules, and only their regular expressions are evaluated, so the cost per URL
is nearly independent of the rule count. A rule with no complete token is checked against every URL.

Patterns use common blocklist syntax and match against the URL from its lowercased host to the end
of its query. Matching is case-sensitive except for the host.

=========  ==========================================================
``||``     at the start: the host, or any of its parent domains
``*``      any characters
``^``      the end, or anything but a letter, digit or one of ``_.%-``
``|``      at the end: the end of the URL
=========  ==========================================================

Every row gets one verdict, regardless of its id. A null URL, or one without ``://``, has an empty
host and path and matches no rule. Rules without a pattern or a verdict are ignored. Empty input
produces an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.llm.corpus import ascii_lower, checkpoint_to_table
from assayline.operators.joins import broadcast_if_small, lookup_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "rule STRING, pattern STRING, verdict STRING, priority INT"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_CHARACTERS = "A-Za-z0-9"
CATCH_ALL_TOKEN = ""


def build_site_rules(
    spark: SparkSession, sites: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build rules from (verdict, host, path) that match the host and subdomains by path prefix.

    The longest rule takes precedence, and all of them outrank rules from ``build_pattern_rules``.
    """
    rules = (
        (host + path, f"||{host.lower()}{path or '^'}", verdict, len(host + path))
        for verdict, host, path in sites
    )
    return _rules_to_dataframe(spark, rules)


def build_pattern_rules(
    spark: SparkSession, patterns: Iterable[str], verdict: str = BLOCK
) -> DataFrame:
    """Build rules with priority 0, using each pattern as its rule name."""
    return _rules_to_dataframe(
        spark, ((pattern, pattern, verdict, 0) for pattern in patterns)
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the host, path, best matching rule and verdict for each (``page_id``, ``url``) row.

    ``rules`` is a DataFrame of any size with the ``RULE_SCHEMA`` columns. The match with the
    highest priority applies; ties go to a block, then to the name that sorts last. If no rule
    matches, ``rule`` and ``priority`` are null and ``verdict`` is ``default``.
    """
    urls = _parse_urls(pages)
    precedence = F.struct("priority", F.col("verdict") == BLOCK, "rule", "verdict")
    best_matches = (
        _tokenize_urls(urls)
        .join(broadcast_if_small(build_rule_index(pages, rules)), "token")
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    return lookup_join(urls, best_matches, "address").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        "winner.priority",
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Drop the rows of ``pages`` whose ``url`` is blocked, preserving all columns."""
    urls = pages.select("url").distinct().withColumn("page_id", F.col("url"))
    verdicts = evaluate_url_rules(urls, rules, default)
    blocked = checkpoint_to_table(
        verdicts.filter(F.col("verdict") == BLOCK).select("page_id")
    )
    return pages.join(blocked, pages["url"].eqNullSafe(blocked["page_id"]), "left_anti")


def build_rule_index(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex``, keyed by its rarest ``token`` in ``pages``."""
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        F.struct("rule", "pattern", "verdict", "priority").alias("entry"),
        F.explode_outer(_extract_literal_tokens(F.col("pattern"))).alias("token"),
    )
    tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    counts = (
        _tokenize_urls(_parse_urls(pages))
        .join(tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return checkpoint_to_table(
        lookup_join(rule_tokens, counts, "token")
        .groupBy("entry")
        .agg(F.coalesce(rarest_token, F.lit(CATCH_ALL_TOKEN)).alias("token"))
        .select(
            "token", "entry.*", _pattern_to_regex(F.col("entry.pattern")).alias("regex")
        )
    )


def _rules_to_dataframe(spark: SparkSession, rules: Iterable[tuple]) -> DataFrame:
    field_names = StructType.fromDDL(RULE_SCHEMA).names
    rules_json = json.dumps(
        [dict(zip(field_names, rule, strict=True)) for rule in rules]
    )
    return spark.tvf.inline(
        F.from_json(F.lit(rules_json), f"ARRAY<STRUCT<{RULE_SCHEMA}>>")
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(pages["url"].cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    url_parts = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return url_parts.withColumn("address", F.concat("host", "path", "query"))


def _tokenize_urls(urls: DataFrame) -> DataFrame:
    tokens = F.array_union(
        F.split("address", f"[^{TOKEN_CHARACTERS}]+"), F.lit([CATCH_ALL_TOKEN])
    )
    return urls.select(
        "address", F.explode(F.when(F.col("address") != "", tokens)).alias("token")
    )


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract the complete tokens that every matching URL must contain.

    Tokens next to a wildcard or an unanchored end are excluded because they may be partial.
    """
    boundary = f"[^{TOKEN_CHARACTERS}*]"
    token_regex = f"(?<={boundary})[{TOKEN_CHARACTERS}]+(?={boundary})"
    return F.regexp_extract_all(pattern, F.lit(token_regex), 0)


def _pattern_to_regex(pattern: Column) -> Column:
    body = pattern
    for search_regex, replacement in (
        (r"^\|\||\|\z", ""),
        (r"[\\.\[\]{}()+?$|]", r"\\$0"),
        (r"\*+", ".*"),
        (r"\^", rf"(?:[^{TOKEN_CHARACTERS}_.%-]|\\z)"),
    ):
        body = F.regexp_replace(body, search_regex, replacement)
    host_anchor = F.when(pattern.startswith("||"), r"^(?:[^/?]*\.)?")
    return F.concat_ws(
        "", F.lit("(?s)"), host_anchor, body, F.when(pattern.endswith("|"), r"\z")
    )
