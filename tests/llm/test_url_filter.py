"""The Bloom filter cascade is exact, and URL verdicts match a reference implementation."""

import re
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.llm.bloom_cascade import build_cascade
from orderlens.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from orderlens.llm.url_filter import classify_urls, create_literal_table
from tests.llm import corpus
from tests.support import assert_same_table
from tests.test_plan_shapes import explain_plan

RULES = [
    *URL_RULES,
    ("allow", "a.net", ""),
    ("block", "net", "/e"),
    ("allow", "tie.com", "/"),
    ("block", "tie.com", "/"),
]
BLOCKED_HOSTS = ["bad.example.com", "worse.net"]


def plain_verdict(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    if matching_rules:
        return host, path, max(matching_rules)[3], max(matching_rules)[2]
    normalized_host = host.split("@")[-1].split(":")[0].removesuffix(".")
    is_blocklisted = any(
        f".{normalized_host}".endswith(f".{domain}") for domain in BLOCKED_HOSTS
    )
    return host, path, None, "block" if is_blocklisted else "allow"


def apply_url_rules(spark, urls, rules=RULES, blocked_hosts=BLOCKED_HOSTS):
    return classify_urls(
        corpus.with_conflicting_columns(
            create_local_dataframe(spark, zip(urls), "url string").coalesce(2)
        ),
        create_literal_table(spark, rules, "verdict", "host", "path"),
        create_literal_table(spark, zip(blocked_hosts), "domain"),
    )


def test_cascade_has_no_false_positives_or_negatives_in_its_universe(spark):
    universe = spark.range(60_000, numPartitions=2).selectExpr(
        "id", "string(id) AS key"
    )
    cascade = build_cascade(universe.filter("id % 9 = 0"), universe)
    assert len(cascade.levels) >= 3
    assert sum(len(level.bits) for level in cascade.levels) < 2 * 60_000 / 9
    assert universe.filter(
        cascade.holds(F.col("key")) != F.expr("id % 9 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe, universe, max_bytes=100)


def test_verdicts_match_reference_without_join_shuffle_or_python_udf(spark):
    hosts = """example.org WWW.Example.ORG notexample.org org É.com bad.example.com .com a.net
        m.bad.example.com notbad.example.com u:p@worse.net:80 worse.net. example.org:80 tie.com"""
    paths = ["", *"/ /es/ /ES/ /en/1 /en/12?x /en/2 /fr/a#b /de/ ?/de/ /de".split()]
    urls = [f"https://{host}{path}" for host, path in product(hosts.split(), paths)]
    urls += [None, "", "example.org/es/", "://", "a://b://org/", "x://org/\n", urls[0]]
    urls += [f"http://{'a.' * 50_000}example.org/es/{'b' * 100_000}"]
    invalid_rules = [
        ("allow", None, "/"),
        ("maybe", "org", "/es/"),
        ("allow", "worse.ne", "t/"),
    ]
    result_df = apply_url_rules(
        spark, urls, RULES + invalid_rules, [*BLOCKED_HOSTS, None, ""]
    )
    assert [row.url_verdict for row in result_df.collect()] == [
        *map(plain_verdict, urls)
    ]
    assert not re.search("Join|Exchange|Python", explain_plan(result_df))


def test_query_matches_sql_on_sample_and_edge_case_pages(
    spark, typical_market, tmp_path
):
    hosts = "Example.ORG a.com org u@Free-Bets.example.net.:80 nofree-bets.example.net".split()
    paths = ["", *"/ /es/ /en/12?x /fr/#a /de/ ?/de/".split()]
    urls = [
        None,
        "",
        "org/",
        *(f"http://{host}{path}" for host, path in product(hosts, paths)),
    ]
    urls += pq.read_table(f"{typical_market}/pages.parquet")["url"].to_pylist()
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        expected = (
            connection.register("pages", pages).sql(URL_VERDICTS_SQL).to_arrow_table()
        )
    assert_same_table(url_verdicts(spark, str(tmp_path)), expected)


def test_empty_tables(spark):
    assert apply_url_rules(spark, []).collect() == []
    (row,) = apply_url_rules(spark, ["http://a.org/"], [], []).collect()
    assert row.url_verdict == ("a.org", "/", None, "allow")
