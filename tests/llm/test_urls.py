from __future__ import annotations

import itertools
import random
from collections import Counter

from tests.comparing import rows_of
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tillstream.llm.prefix_sweep import find_matching_prefixes
from tillstream.llm.queries import URL_RULES
from tillstream.llm.urls import RULES_SCHEMA, classify_urls
from tillstream.session import create_literal_df

# Synthetic URLs, each with its expected host, path, rule and verdict under URL_RULES.
CASES = [
    (
        "https://example.com/en/a?x=/y#z",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://A.B.Example.COM/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://www.example.com/de/1", "www.example.com", "/de/1", "com/", "allow"),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:8080/en/", "example.com:8080", "/en/", None, "allow"),
    (
        "ftp://Ä.net/es/é\n" + "x" * 9000,
        "Ä.net",
        "/es/é\n" + "x" * 9000,
        "net/es/",
        "block",
    ),
    (
        "http://a.org/go/http://b.net/fr/",
        "a.org",
        "/go/http://b.net/fr/",
        None,
        "allow",
    ),
    ("http://internet/fr/", "internet", "/fr/", None, "allow"),
    ("file:///fr/", "", "/fr/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_url_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string").repartition(
        3
    )


def test_finds_all_matching_prefixes_for_each_key(spark):
    rng = random.Random(0)
    keys = [
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("aé\U0010ffff", repeat=size)
    ]
    prefixes = sorted({"", *rng.sample(keys, 120)}, key=len)
    matches_df = find_matching_prefixes(
        create_literal_df(
            spark, [(key, key) for key in keys], "key string, point string"
        ),
        create_literal_df(
            spark, [(prefix, prefix) for prefix in prefixes], "key string, value string"
        ),
    )
    assert sorted(matches_df.collect()) == sorted(
        (key, list(filter(key.startswith, prefixes))) for key in keys
    )
    assert not uses_python_udf(matches_df)


def test_classifies_urls_and_preserves_duplicates_and_extra_columns(spark):
    urls_df = with_conflicting_columns(
        make_url_df(spark, [case[0] for case in CASES * 2]),
        "host",
        "rule",
        "address",
        "page",
    )
    classified_df = classify_urls(
        urls_df, create_literal_df(spark, URL_RULES, RULES_SCHEMA)
    )
    assert rows_of(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == Counter(CASES * 2)
    assert set(rows_of(classified_df.select("address", "page", "`odd.name`"))) == {
        ("mine",) * 3
    }


def test_nested_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def random_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    def find_longest_match(host: str, path: str) -> tuple[str | None, str]:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (rule[0] + rule[1], rule[2]) if rule else (None, "block")

    rules = [(*random_address(), rng.choice(["allow", "block"])) for _ in range(300)]
    addresses = (
        [random_address() for _ in range(2000)]
        + [("a.a", "/x")] * 1000
        + [("elsewhere", "/")]
    )
    urls_df = make_url_df(spark, [f"http://{host}{path}" for host, path in addresses])
    classified_df = classify_urls(
        urls_df, create_literal_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert rows_of(classified_df.drop("url")) == Counter(
        (*address, *find_longest_match(*address)) for address in addresses
    )


def test_handles_incomplete_rules_and_empty_input(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("org", "/", None),
        ("org", "/#a", "block"),
    ]
    rules = [*invalid_rules, ("NET", None, "block")]
    urls_df = make_url_df(spark, ["http://a.org/", "http://a.net", "file:///"])
    classified_df = classify_urls(
        urls_df, create_literal_df(spark, rules, RULES_SCHEMA)
    )
    assert rows_of(classified_df.select("rule", "verdict")) == {
        (None, "allow"): 2,
        ("net", "block"): 1,
    }
    assert rows_of(
        classify_urls(urls_df, create_literal_df(spark, [], RULES_SCHEMA)).select(
            "verdict"
        )
    ) == {("allow",): 3}
    assert (
        classify_urls(
            make_url_df(spark, []), create_literal_df(spark, [], RULES_SCHEMA)
        ).collect()
        == []
    )
