import random

import pytest

from sheafcast.llm.queries import URL_RULES, page_url_verdicts
from sheafcast.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.sessions import get_executed_plan, sorted_rows, without_broadcasts

PAGES_SCHEMA = "page_id long, url string"


def test_verdicts_match_hand_computed_values(spark):
    deep_host = "a." * 20_000 + "net"
    deep_path = "/es/" + "x/" * 100_000
    expected = {
        "https://Example.COM/en/a?b=/c#d": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/a": ("notexample.com", "/en/a", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "a#://b.net/fr/http://c\nd": ("b.net", "/fr/http://c\nd", "net/fr/", "block"),
        f"http://{deep_host}{deep_path}": (deep_host, deep_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), *enumerate(expected), (None, "http://example.com/en")]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    verdicts_df = apply_url_rules(with_conflicting_columns(pages_df), rules_df)
    assert sorted_rows(verdicts_df) == sorted_rows(
        [(page_id, url, *expected[url]) for page_id, url in rows]
    )


def test_matches_brute_force_with_hash_prefix_collisions_and_large_rule_lists(spark):
    rng = random.Random(4)

    def random_host_and_path(min_depth):
        host = ".".join(rng.choices("abcd", k=rng.randint(min_depth, 5)))
        return host, ("/" + "".join(rng.choices("xy/", k=6)))[: rng.randint(0, 7)]

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    urls = [random_host_and_path(1) for _ in range(600)]

    def find_best_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    pages_df = spark.createDataFrame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGES_SCHEMA,
    )
    rule_rows = [
        (host.upper(), path or None, verdict) for host, path, verdict in rules
    ] + [(None, "/", "allow")]
    with without_broadcasts(spark):
        verdicts_df = apply_url_rules(
            pages_df,
            spark.createDataFrame(rule_rows, RULE_SCHEMA),
            default="block",
            prefix_bytes=1,
        )
        assert verdicts_df.orderBy("page_id").select("rule", "verdict").collect() == [
            find_best_match(*url) for url in urls
        ]


def test_handles_empty_pages_or_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.net/es/")], PAGES_SCHEMA)
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    assert apply_url_rules(pages_df, rules_df.limit(0)).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


@pytest.mark.parametrize(
    "rule",
    [("a", "/", "maybe"), ("a", "/", None), ("a", "x", "block"), ("a/b", "/", "block")],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="needs a verdict"):
        apply_url_rules(
            spark.createDataFrame([], PAGES_SCHEMA),
            spark.createDataFrame([rule], RULE_SCHEMA),
        )


def test_plan_has_no_python_udfs_and_prunes_html_column(spark, small_sample):
    plan = get_executed_plan(page_url_verdicts(spark, small_sample))
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "RDD", "html", "Cartesian", "NestedLoop")
    )
