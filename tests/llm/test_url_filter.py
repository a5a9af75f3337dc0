from __future__ import annotations

import re
from random import Random

import pytest

from loadswing.llm.queries import url_verdicts
from loadswing.llm.url_filter import (
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from tests.helpers import make_df
from tests.llm.corpus import get_physical_plan, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
SITE_SCHEMA = "host string, path string, verdict string"
PATTERN_SCHEMA = "pattern string, verdict string"

# Synthetic URLs mapped to the expected (host, path, site rule, verdict, pattern).
CASES = {
    None: ("", "", None, "allow", None),
    "example.net/de/": ("", "", None, "allow", None),
    "http://A.Example.NET/en/x?y#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", None),
    "http://net/\n": ("net", "/\n", "net/", "block", None),
    "http://example.net?to=/": ("example.net", "", None, "allow", None),
    "http://internet/": ("internet", "/", None, "allow", None),
    "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow", None),
    "http://a.com/b://example.com/de/": (
        "a.com",
        "/b://example.com/de/",
        None,
        "allow",
        None,
    ),
    "http://casino.example.net/en/": (
        "casino.example.net",
        "/en/",
        "example.net/en/",
        "allow",
        None,
    ),
    "http://m.Casino-win.com/": ("m.casino-win.com", "/", None, "block", "^casino^"),
    "http://a.com/alphabets#casino": ("a.com", "/alphabets", None, "allow", None),
    "http://a.com/setup.EXE": ("a.com", "/setup.EXE", None, "block", ".exe|"),
    f"http://a.com/{'a/' * 50_000}xxx": (
        "a.com",
        f"/{'a/' * 50_000}xxx",
        None,
        "block",
        "^xxx^",
    ),
}


def test_example_urls_get_expected_verdicts(spark, tmp_path):
    make_df(spark, enumerate(CASES), PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in verdicts.orderBy("page_id").collect()] == list(
        CASES.values()
    )
    assert not re.search("Python|Join|Cartesian|Exchange", get_physical_plan(verdicts))


def matches_pattern(pattern: str, host: str, path_and_query: str) -> bool:
    metachars = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
    body = "".join(metachars.get(char, re.escape(char)) for char in pattern.strip("|"))
    regex = re.compile(body + "$" * pattern.endswith("|"))
    url = (host + path_and_query).lower()
    label_starts = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
    starts = label_starts if pattern.startswith("||") else range(len(url) + 1)
    return any(regex.match(url, start) for start in starts)


@pytest.mark.parametrize(
    "session_name, inlined", [("spark", 100), ("spark", 0), ("strained", 0)]
)
def test_indexed_lookup_matches_brute_force(request, session_name, inlined):
    rng = Random(1)
    session = request.getfixturevalue(session_name)

    def generate_string(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    def generate_verdict() -> str:
        return rng.choice(["allow", "block"])

    urls = [
        (generate_string("ab cd e . . -", 4), "/" + generate_string("ab cd E / . ?", 5))
        for _ in range(600)
    ]
    sites = [
        (
            generate_string("ab cd e .", 2),
            "/" + generate_string("ab c E /", 2),
            generate_verdict(),
        )
        for _ in range(25)
    ]
    bodies = (
        generate_string("ab cd e", 1)
        + generate_string("ab d e / . * ^", 3)
        + generate_string("a e ^", 1)
        for _ in range(60)
    )
    patterns = [
        (rng.choice(["", "||", "^"]) + body + rng.choice(["", "|"]), generate_verdict())
        for body in bodies
    ]
    rules = build_site_rules(
        make_df(session, [*sites, (None, None, "block")], SITE_SCHEMA)
    ).union(
        build_pattern_rules(
            make_df(
                session, [*patterns, (None, "block"), ("", "block")], PATTERN_SCHEMA
            )
        )
    )
    rows = [
        (page_id, f"x://{host}{path_and_query}")
        for page_id, (host, path_and_query) in enumerate(urls)
    ]
    pages = with_conflicting_columns(make_df(session, rows * 2, PAGE_SCHEMA))
    actual = apply_url_rules(pages, rules, inlined_rules=inlined).collect()
    assert len(actual) == 1200 and {row.rule_kind for row in actual} == {
        "site",
        "pattern",
        None,
    }

    for row in actual:
        host, path_and_query = urls[row.page_id]
        matching_rules = [
            (domain + path, verdict)
            for domain, path, verdict in sites
            if f".{host}".endswith(f".{domain}") and path_and_query.startswith(path)
        ] or [
            rule for rule in patterns if matches_pattern(rule[0], host, path_and_query)
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0]), *rule[::-1]),
            default=(None, "allow"),
        )
        assert (row.rule, row.verdict, row.token) == (*best_match, "extra")


def test_rules_are_indexed_by_rarest_token_with_fragment_fallback(spark):
    expected = {"||shop.com/rare": "shop", "casino": "*asin", "a*.b": "*.b", "*": "*"}
    rules = build_pattern_rules(
        make_df(spark, [(pattern, "block") for pattern in expected], PATTERN_SCHEMA)
    )
    tokens = make_df(
        spark, zip(["com", "com", "shop", "*casi", "*sino"]), "token string"
    )
    actual = dict(index_rules(rules, tokens).select("rule", "token").collect())
    assert actual == expected


def test_empty_tables(spark):
    rules = build_site_rules(make_df(spark, [], SITE_SCHEMA))
    assert apply_url_rules(make_df(spark, [], PAGE_SCHEMA), rules).count() == 0
    page = make_df(spark, [(1, "x://a/")], PAGE_SCHEMA)
    assert apply_url_rules(page, rules, "block").first().verdict == "block"
