"""Tests for URL filtering. All hosts and rules are synthetic."""

import random

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, rows
from wiredesk.llm.queries import URL_RULES
from wiredesk.llm.urls import filter_urls

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def get_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), PAGES_SCHEMA)
    )
    return [
        row[1:]
        for row in sorted(
            rows(filter_urls(pages_df, make_df(spark, rules, RULES_SCHEMA), **options))
        )
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/x?y=/z#w": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://É.net/fr/\nx://b.com/": ("É.net", "/fr/\nx://b.com/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_verdicts(spark, cases, URL_RULES) == list(cases.values())


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, either_join):
    rng = random.Random(1)

    def random_location() -> tuple[str, str]:
        labels = rng.choices("abc", k=rng.randint(2, 5))
        path = rng.choices("x/", k=rng.randrange(6))
        return ".".join(labels), "/" + "".join(path)

    rules = [(rng.choice(["allow", "block"]), *random_location()) for _ in range(500)]
    locations = [random_location() for _ in range(600)]
    expected = []
    for host, path in locations:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("unlisted", None))
        expected.append((host, path, rule, verdict))
    assert (
        get_verdicts(
            spark,
            [f"s://{h}{p}" for h, p in locations],
            rules,
            default="unlisted",
            prefix_bytes=1,
        )
        == expected
    )


def test_handles_ties_malformed_rules_and_very_long_url(spark):
    rules = [
        ("allow", "A.b", None),
        ("block", "b", "/x"),
        ("allow", "c", "/"),
        ("block", "c", "/"),
    ]
    rules += [("block", None, "/"), ("block", "", ""), (None, "d", "")]
    urls = [
        "s://a.b/x",
        "s://c/",
        "s://d/",
        "none",
        "s://" + "z." * 50_000 + "b" + "/x" * 50_000,
    ]
    expected = [
        ("a.b", "allow"),
        ("c/", "block"),
        (None, "allow"),
        (None, "allow"),
        ("b/x", "block"),
    ]
    assert [row[2:] for row in get_verdicts(spark, urls, rules)] == expected


def test_preserves_duplicate_rows(spark):
    pages_df = make_df(
        spark, [(1, "s://a.net/es/")] * 3 + [(None, None)] * 2, PAGES_SCHEMA
    )
    expected = [(1, "a.net", "/es/", "net/es/", "block")] * 3 + [
        (None, "", "", None, "allow")
    ] * 2
    assert_same_rows(
        filter_urls(pages_df, make_df(spark, URL_RULES, RULES_SCHEMA)), expected
    )


def test_handles_empty_inputs(spark):
    assert get_verdicts(spark, [], URL_RULES) == []
    assert get_verdicts(spark, ["s://a/b"], [], default="block") == [
        ("a", "/b", None, "block")
    ]
