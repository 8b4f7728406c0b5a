"""All hosts and URLs in this module are synthetic test data."""

import random

import pytest

from habitmap.llm import queries, queries_sql
from habitmap.llm.url_filter import (
    build_bloom_filter,
    apply_url_rules,
    probe_bloom_filter,
)
from tests.llm.support import assert_extra_columns_preserved, to_multiset, frame
from tests.support import assert_same_rows, collect_rows, run_sql

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "HTTP://A.ÉXAMPLE.Com/EN/": ("a.Éxample.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "://example.com/en/#a?b": ("example.com", "/en/", "example.com/en/", "block"),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://net/es/a://b.com/": ("net", "/es/a://b.com/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    f"x://{'a.' * 9000}net/fr/\n": (f"{'a.' * 9000}net", "/fr/\n", "net/fr/", "block"),
}


def test_url_verdicts_match_sql_on_sample_pages(spark, sample_tables, assert_no_python):
    verdicts = queries.url_verdicts(spark, sample_tables)
    assert_same_rows(verdicts, run_sql(sample_tables, queries_sql.URL_VERDICTS))
    assert_no_python(verdicts)


def test_edge_case_and_duplicate_urls_each_get_a_verdict(spark, tmp_path):
    rows = [(page_id, url) for url in EDGE_CASE_URLS for page_id in (None, 7, 7)]
    frame(spark, rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = queries.url_verdicts(spark, str(tmp_path)).toArrow()
    assert_same_rows(verdicts, run_sql(str(tmp_path), queries_sql.URL_VERDICTS))
    assert set(
        to_multiset(collect_rows(verdicts), "host", "path", "rule", "verdict")
    ) == set(EDGE_CASE_URLS.values())


@pytest.mark.usefixtures("as_if_large")
def test_verdicts_are_exact_with_saturated_bloom_filter(spark):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ] * 2
    url_parts = [random_host_and_path() for _ in range(400)]
    pages = frame(
        spark,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(url_parts)],
        PAGE_SCHEMA,
    )
    verdicts = apply_url_rules(
        pages.withColumn("rule", pages.url),
        frame(spark, rules, RULE_SCHEMA),
        "block",
        1,
    )
    rows = collect_rows(verdicts)
    assert verdicts.columns.count("rule") == 1 and len(rows) == len(url_parts)
    assert_extra_columns_preserved(rows)
    for row in rows:
        host, path = url_parts[row["page_id"]]
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, 0, None, "block")
        )[2:]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries = spark.range(40_000).selectExpr(
        "id", "string(id) AS rule_host", "'/' AS rule_path"
    )
    bloom = build_bloom_filter(entries.filter("id < 3200"), blocks=100)
    matched_ids = [
        row.id for row in probe_bloom_filter(entries, bloom, blocks=100).collect()
    ]
    assert set(matched_ids) >= set(range(3200)) and len(matched_ids) < 3200 + 150


def test_handles_incomplete_rules_and_empty_tables(spark):
    pages = frame(
        spark, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)], PAGE_SCHEMA
    )
    rules = [
        ("block", "A.org", None),
        (None, "b.org", "/"),
        ("block", None, ""),
        ("block", "", ""),
    ]
    rows = collect_rows(apply_url_rules(pages, frame(spark, rules, RULE_SCHEMA)))
    assert {row["page_id"]: row["rule"] for row in rows} == {
        1: "a.org",
        2: None,
        3: None,
    }
    assert to_multiset(
        collect_rows(apply_url_rules(pages, frame(spark, [], RULE_SCHEMA))), "verdict"
    ) == {("allow",): 3}
    assert apply_url_rules(
        frame(spark, [], PAGE_SCHEMA), frame(spark, rules, RULE_SCHEMA)
    ).isEmpty()
