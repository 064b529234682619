"""Test URL filtering against a brute-force reference that evaluates every rule."""

import random
import re
from collections import Counter

import pytest

from lakewright.llm import queries, sql
from lakewright.llm.url_filter import classify_urls, create_rule_table
from lakewright.session import setting
from tests.llm.support import run_corpus_sql, uses_python_workers, with_extra_columns
from tests.support import to_multiset, make_df

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/É#/",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://example.org/en/19",
    "http://example.org/en/2",
    "http://example.org:80/es/",
    "http://.com/de/",
    "x://É.com/de/\n?u=http://b.org/",
    "http://" + "a." * 20_000 + "com/de/" + "b" * 100_000,
]


def reference_filter_result(url: str | None, rules) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(suffix + prefix),
            len(suffix),
            verdict == "block",
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_edge_case_urls_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, "http://a.com/de/")] * 2,
        *[(99, None)] * 2,
    ]
    pages = with_extra_columns(make_df(spark, PAGES, rows), "host", "verdict", "digest")
    expected = Counter(
        (page_id, *reference_filter_result(url, queries.URL_RULES))
        for page_id, url in rows
    )
    assert (
        to_multiset(classify_urls(pages, create_rule_table(spark, queries.URL_RULES)))
        == expected
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_large_rule_set_with_prefix_collisions_and_host_skew(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(500)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(600)] + [
        "http://a.b/x"
    ] * 300
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = to_multiset(
            classify_urls(
                make_df(spark, PAGES, enumerate(urls)),
                make_df(spark, RULES, rules),
                prefix_bytes=1,
            )
        )
    assert result == Counter(
        (page_id, *reference_filter_result(url, rules))
        for page_id, url in enumerate(urls)
    )


def test_incomplete_rules_and_empty_tables(spark):
    pages = make_df(
        spark, PAGES, [(1, "http://a.example/x"), (2, "http://b.example"), (3, None)]
    )
    rules = [
        ("allow", None, None),
        (None, "a.example", "/"),
        ("allow", "a.exampl", "e/"),
        ("allow", "B.example", None),
    ]
    result = classify_urls(pages, make_df(spark, RULES, rules), default="block")
    assert to_multiset(result, "rule", "verdict") == {
        (None, "block"): 2,
        ("b.example", "allow"): 1,
    }
    assert to_multiset(
        classify_urls(pages, create_rule_table(spark, [])), "verdict"
    ) == {("allow",): 3}
    assert not to_multiset(
        classify_urls(
            make_df(spark, PAGES, []), create_rule_table(spark, queries.URL_RULES)
        )
    )


def test_query_matches_sql_without_python_workers(spark, sample):
    result = queries.url_verdicts(spark, sample)
    assert not uses_python_workers(result)
    assert to_multiset(result) == Counter(run_corpus_sql(sample, sql.URL_VERDICTS))
