"""Tests for URL verdicts against brute-force matching of every rule to every URL."""

import random
import re

from ebbwatch.llm.url_rules import apply_url_rules, create_rule_table
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import with_colliding_columns

EDGE_CASE_URLS = [
    None,
    "",
    "a.org/x",
    "://",
    "http://a.org",
    "http://A.ORG?q=/x",
    "http://a.org#/x",
    "http://É.org/É",
    "x://a.org:80/",
    "http://a.org./",
    "http://ba.org/x",
    "go?to=http://a.org/x://b",
    "http://a.org/x\ny",
    "http://a.org/" + "x" * 50_000,
    "http://a.org/x\U0010ffff",
]


def expected_verdict(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def pages(spark, urls):
    return local_table(spark, enumerate(urls), "page_id long, url string")


def test_deeply_nested_rules_match_brute_force_across_many_ranges(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_length):
        host = ".".join(
            [
                *rng.choices(["a", "b", "a-b"], k=rng.randrange(max_labels)),
                rng.choice(["org", "or"]),
            ]
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 5))
        for _ in range(300)
    ] + [("block", "a.org", "")]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path(5, 7)) for _ in range(2_000)),
        *["http://a.org/x"] * 1_000,
    ]
    verdicts_df = apply_url_rules(
        pages(spark, urls),
        local_table(spark, rules, "verdict string, host string, path string"),
    )
    assert [row[2:] for row in verdicts_df.orderBy("page_id").collect()] == [
        expected_verdict(url, rules) for url in urls
    ]


def test_handles_null_rule_fields_duplicate_rows_and_column_name_collisions(spark):
    rules_df = create_rule_table(
        spark, [("allow", "A.org", None), ("allow", None, "/"), (None, "b.org", "/")]
    )
    pages_df = with_colliding_columns(
        pages(spark, ["http://a.org/x", "http://b.org/"]), "verdict", "host"
    )
    verdicts_df = apply_url_rules(pages_df.union(pages_df), rules_df, default="block")
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule"]
    assert [
        (row.host, row.rule, row.verdict, row.row)
        for row in verdicts_df.orderBy("page_id").collect()
    ] == [
        *[("a.org", "a.org", "allow", "extra")] * 2,
        *[("b.org", None, "block", "extra")] * 2,
    ]


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, ["http://a.org/"]), create_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(pages(spark, []), create_rule_table(spark, [])).collect() == []
    )
