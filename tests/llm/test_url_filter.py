"""Test URL filter rules against a brute-force reference. All hosts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallymart.llm import url_filter
from tallymart.llm.queries import URL_RULES
from tallymart.sources.tables import literal_table
from tests.comparing import collect_rows
from tests.llm.made_up import with_conflicting_columns

COLLIDING = {"digest_bits": 3}
JOINED = {"max_bytes": 0}


def build_rule_index(spark, rules, **options):
    rules_df = literal_table(spark, rules, "host string, path string, verdict string")
    return url_filter.index_rules(rules_df, **options)


def apply_url_rules(spark, urls, index, **options):
    pages_df = with_conflicting_columns(literal_table(spark, zip(urls), "url string"))
    return url_filter.apply_rules(
        pages_df.withColumn("rule", F.lit(1)), index, **options
    )


@pytest.mark.parametrize("options", [{}, JOINED])
def test_parses_urls_and_applies_longest_matching_rule(spark, options):
    long_host = "a." * 50_000 + "net"
    cases = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://\xc9.net:80/fr/": ("\xc9.net:80", "/fr/", None),
        "a?b=x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/"),
        f"x://{long_host}/fr/": (long_host, "/fr/", "net/fr/"),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    verdict_by_rule = {host + path: verdict for host, path, verdict in URL_RULES}
    result_df = apply_url_rules(
        spark, [*cases] * 2, build_rule_index(spark, URL_RULES, **options)
    )
    expected = [
        (*parts, verdict_by_rule.get(parts[2], "allow")) for parts in cases.values()
    ]
    assert collect_rows(result_df["host", "path", "rule", "verdict"]) == expected * 2


@pytest.mark.parametrize("options", [{}, COLLIDING, JOINED])
def test_large_rule_set_matches_brute_force_despite_digest_collisions(
    spark, monkeypatch, options
):
    monkeypatch.setattr("tallymart.llm.digest_index._BYTES_PER_RUN", 2000)
    rng = random.Random(1)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "\xe9"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/\xfc"], k=rng.randint(0, 3)))

    rules = {generate_host_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    host_paths = [generate_host_path() for _ in range(1500)]

    def match_rule(host: str, path: str) -> tuple:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )

    index = build_rule_index(spark, [(*key, v) for key, v in rules.items()], **options)
    result_df = apply_url_rules(
        spark,
        [f"x://{host}{path}" for host, path in host_paths],
        index,
        default="block",
    )
    assert collect_rows(result_df["rule", "verdict"]) == [
        match_rule(*parts) for parts in host_paths
    ]


def test_handles_duplicate_incomplete_and_missing_rules(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "tallymart.sources.scratch._shared_root", lambda _: f"{tmp_path}/a folder"
    )
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "/", None),
    ]
    urls = ["x://a", "x://b/"]
    result_df = apply_url_rules(spark, urls, build_rule_index(spark, rules))
    assert collect_rows(result_df["rule", "verdict"]) == [
        ("a", "block"),
        (None, "allow"),
    ]
    assert (
        collect_rows(
            apply_url_rules(spark, urls, build_rule_index(spark, []))[["verdict"]]
        )
        == [("allow",)] * 2
    )
