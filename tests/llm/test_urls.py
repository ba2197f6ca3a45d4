"""Compare URL rule matching with a brute-force search. All URLs are synthetic."""

import random

import pytest

from seatlens.llm import queries, urls
from seatlens.llm.urls import apply_url_rules
from seatlens.operators import skew
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import assert_native_plan_with_equi_joins, add_extra_columns

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def judge(spark, pages, rules=queries.URL_RULES, **options):
    pages_df = add_extra_columns(
        spark.createDataFrame(pages, PAGES), "host", "path", "rule", "page", "asked"
    )
    return apply_url_rules(pages_df, spark.createDataFrame(rules, RULES), **options)


def test_example_urls_get_expected_verdicts(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/x" * 50_000
    cases = {
        "https://WWW.Example.NET/en/1?q=/de/#x": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.org/fr/://b.net/\n": ("É.org", "/fr/://b.net/\n", "org/fr/", "allow"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = judge(spark, list(enumerate(cases)))
    assert_same_rows(
        verdicts_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("broadcast_bytes", [0, urls.BROADCAST_BYTES])
def test_prefix_collisions_and_ties_match_brute_force(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    rng = random.Random(1)

    def generate_host_and_path(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(domain + prefix),
                verdict == "block",
                len(domain),
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    pages = [
        (page_id, f"http://{host}{path}")
        for page_id, (host, path) in enumerate(url_parts)
    ]
    assert_same_rows(
        judge(spark, pages, rules, default="block", prefix_bytes=1), expected
    )


def test_handles_duplicates_nulls_and_empty_tables(spark):
    pages = [(1, "http://a.net/x")] * 2 + [(None, "http://a.org")]
    rules = [("block", "ORG", None), ("block", None, "/"), (None, "net", "/")]
    assert_same_rows(
        judge(spark, pages, rules),
        [(1, "a.net", "/x", None, "allow"), (None, "a.org", "", "org", "block")],
    )
    assert {row.verdict for row in judge(spark, pages, []).collect()} == {"allow"}
    assert judge(spark, []).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_native_plan_with_equi_joins(verdicts_df)
    assert_matches_sql(verdicts_df, sample_dir, queries.URL_VERDICTS_SQL)
