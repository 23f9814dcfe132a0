"""Test URL filters against brute-force rule matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from assayline.llm.queries import SITE_RULES
from assayline.llm.url_filters import (
    RULE_SCHEMA,
    drop_blocked,
    evaluate_url_rules,
    build_pattern_rules,
    build_rule_index,
    build_site_rules,
)
from tests.llm.corpora import count_row_occurrences

PAGES_SCHEMA = "page_id LONG, url STRING"

SITE_CASES = [
    ("http://Example.ORG/es/1", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "http://a.b.example.org/en/15?x#y",
        "a.b.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://bad-example.org/es/", "bad-example.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://x.net?to=.example.org/es/", "x.net", "", None, "allow"),
    ("http://x.net/a.com/de/", "x.net", "/a.com/de/", None, "allow"),
    ("http://x.net#.com/de/", "x.net", "", None, "allow"),
    ("ftp://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://É\n.com/de/\nx", "É\n.com", "/de/\nx", "com/de/", "block"),
    (
        "a/b://x.com/fr/http://y.com/de/",
        "x.com",
        "/fr/http://y.com/de/",
        "com/fr/",
        "allow",
    ),
    (
        "http://x.com/de/" + "a/" * 50_000,
        "x.com",
        "/de/" + "a/" * 50_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_site_rule_applies_to_each_row(spark, frame):
    cases = [*enumerate(SITE_CASES), (0, SITE_CASES[0]), (None, SITE_CASES[1])]
    pages_df = frame([(page_id, case[0]) for page_id, case in cases], PAGES_SCHEMA)
    conflicting_df = pages_df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("host", "rule", "token"))
    )
    verdicts_df = evaluate_url_rules(
        conflicting_df, build_site_rules(spark, SITE_RULES)
    ).drop("priority")
    assert count_row_occurrences(verdicts_df) == Counter(
        (page_id, *case[1:]) for page_id, case in cases
    )
    expected_allowed = Counter(
        (page_id, case[0], 0, 0, 0) for page_id, case in cases if case[-1] == "allow"
    )
    assert (
        count_row_occurrences(
            drop_blocked(conflicting_df, build_site_rules(spark, SITE_RULES))
        )
        == expected_allowed
    )


def matches_pattern(pattern, url):
    body = re.escape(pattern.removeprefix("||").removesuffix("|"))
    body = body.replace(r"\*", ".*").replace(r"\^", r"(?:[^\w.%-]|$)")
    prefix = r"^(?:[^/?]*\.)?" if pattern.startswith("||") else ""
    return re.search(prefix + body + "$" * pattern.endswith("|"), url)


@pytest.mark.parametrize("seed", [1, 2])
def test_indexed_lookup_matches_brute_force(frame, seed):
    rng = random.Random(seed)

    def generate_fragment(count, *extra_tokens):
        return "".join(
            rng.choices(["ad", "x1", "Img", *"//..?=-+(", *extra_tokens], k=count)
        )

    urls = [
        f"{rng.choice(['ad', 'x1.ad', 'adx1'])}.net/{generate_fragment(8)}"
        for _ in range(400)
    ]
    anchors = [
        (rng.choice(["", "", "||"]), rng.choice(["", "", "|"])) for _ in range(300)
    ]
    patterns = [
        start + generate_fragment(rng.randrange(4, 7), "*", "^") + end
        for start, end in anchors
    ]
    rules_df = frame(
        [
            (pattern, pattern, "block", priority)
            for priority, pattern in enumerate(patterns)
        ],
        RULE_SCHEMA,
    )
    verdicts_df = evaluate_url_rules(
        frame(enumerate(f"http://{url}" for url in urls), PAGES_SCHEMA), rules_df
    )
    expected = [
        next((p for p in reversed(patterns) if matches_pattern(p, url)), None)
        for url in urls
    ]
    assert dict(count_row_occurrences(verdicts_df, "page_id", "rule").keys()) == dict(
        enumerate(expected)
    )
    assert len(set(expected)) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark, frame):
    urls = [f"http://site.com/news/{i}" for i in range(5)] + [
        "http://site.com/promo/news/"
    ]
    patterns = ["||site.com/promo/news/", "/news/promo", "/news/*promo/", "promo"]
    rules_df = build_pattern_rules(spark, patterns)
    index_entries = count_row_occurrences(
        build_rule_index(frame(enumerate(urls), PAGES_SCHEMA), rules_df),
        "rule",
        "token",
    )
    assert dict(index_entries.keys()) == {
        "||site.com/promo/news/": "promo",
        "/news/promo": "news",
        "/news/*promo/": "news",
        "promo": "",
    }


def test_block_rule_wins_ties_and_incomplete_rules_are_ignored(frame):
    rules = [
        ("a", "/x/", "block", 1),
        ("b", "/x/", "allow", 1),
        ("c", None, "allow", 9),
    ]
    verdicts_df = evaluate_url_rules(
        frame([(1, "http://h/x/")], PAGES_SCHEMA), frame(rules, RULE_SCHEMA)
    )
    assert count_row_occurrences(verdicts_df, "rule", "verdict") == {("a", "block"): 1}


def test_empty_tables(spark, frame):
    assert (
        evaluate_url_rules(
            frame([], PAGES_SCHEMA), build_site_rules(spark, SITE_RULES)
        ).count()
        == 0
    )
    verdicts_df = evaluate_url_rules(
        frame([(1, "http://h/")], PAGES_SCHEMA),
        build_site_rules(spark, []),
        default="block",
    )
    assert count_row_occurrences(verdicts_df, "verdict") == {("block",): 1}
