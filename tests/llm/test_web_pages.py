"""Test URL filtering rules and aliases. All pages and sites are synthetic."""

import random

import duckdb

from rollbook.llm import queries
from rollbook.llm.url_filters import RULE_SCHEMA, extract_declared_links, filter_urls
from tests.comparing import assert_rows
from tests.llm.samples import make_df, write_tables

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS_SCHEMA = "source string, target string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://b.org/fr/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("ftp://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(
        spark, [(n, case[0], None) for n, case in enumerate(cases)] * 2, PAGES_SCHEMA
    )
    actual = queries.url_verdicts(spark, write_tables(tmp_path, pages=pages_df))
    assert_rows(actual, [(n, *case[1:], None) for n, case in enumerate(cases)] * 2)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def make_canonical_tag(target):
        return f"<LINK href='{target}' rel=Canonical>"

    rows = [
        (
            1,
            "http://a.io/1",
            '<meta content="0; URL=../two?x=1&amp;y=2#top" http-equiv="Refresh">',
        ),
        (2, "https://A.io/two?x=1&y=2", make_canonical_tag("//ok.bad.io/3")),
        (3, "http://ok.bad.io/3", make_canonical_tag("http://bad.io/never-crawled")),
        (4, "http://bad.io/4", '<base href="http://b.io/">' + make_canonical_tag("5")),
        (5, "http://b.io/5", ""),
        (
            6,
            "http://a.io/two",
            f"<!-- {make_canonical_tag('http://bad.io/')} -->"
            + make_canonical_tag("http://["),
        ),
        (7, "http://a.io/7", make_canonical_tag("/two")),
        (8, None, make_canonical_tag("nowhere")),
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "'own' AS address", "'own' AS verdict"
    )
    rules = [
        ("block", "Bad.io", None),
        ("allow", "ok.bad.io", "/"),
        ("block", "ok.bad.io", "/"),
        ("block", None, "/"),
    ]
    actual = filter_urls(
        pages_df, make_df(spark, rules, RULE_SCHEMA), extract_declared_links(pages_df)
    )
    blocked = {
        1: "bad.io/never-crawled",
        2: "bad.io/never-crawled",
        4: None,
        5: "bad.io/4",
    }
    expected = [
        (n, "own", "block" if n in blocked else "allow", blocked.get(n))
        for n in range(1, 9)
    ]
    assert_rows(
        actual.select("page_id", "address", "verdict", "blocked_alias"), expected
    )


def test_block_propagates_through_long_redirect_chain(spark):
    urls = [
        f"http://{'bad' if n == 39 else 'fine'}.io/{n * 17 % 40}" for n in range(40)
    ]
    pages_df = make_df(spark, list(zip(urls)), "url string")
    links_df = make_df(spark, list(zip(urls, urls[1:])), LINKS_SCHEMA)
    actual = filter_urls(
        pages_df, make_df(spark, [("block", "bad.io", "/")], RULE_SCHEMA), links_df
    )
    assert_rows(actual.select("verdict"), [("block",)] * 40)


def test_rules_on_sample_pages_match_reference_sql(spark, medium):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.URL_RULINGS_SQL).to_arrow_table()
    assert_rows(
        queries.url_verdicts(spark, medium).select(expected.column_names), expected
    )


def test_root_url_links_match_with_or_without_trailing_slash(spark):
    long_url = "http://a.io/" + "x" * 500_000
    rows = [
        (1, "http://a.io", None),
        (2, "http://a.io/", None),
        (3, "http://b.io/?q", None),
    ]
    rows += [(4, "http://bad.io", None), (5, "http://b.io", None)]
    rows += [
        (6, long_url, "<p>filler</p>" * 50_000 + "<link rel=canonical href=//b.io?q>")
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA)
    links_df = make_df(
        spark,
        [("http://a.io/", "http://bad.io/1"), (long_url, "http://bad.io/2")],
        LINKS_SCHEMA,
    )
    actual = filter_urls(
        pages_df,
        make_df(spark, [("block", "bad.io", "/")], RULE_SCHEMA),
        links_df.union(extract_declared_links(pages_df)),
    )
    aliases = ["bad.io/1", "bad.io/1", "bad.io/2", None, None, "bad.io/2"]
    expected = zip(
        range(1, 7), ["", "/", "/", "", "", long_url[11:]], [None] * 6, aliases
    )
    assert_rows(actual.select("page_id", "path", "rule", "blocked_alias"), expected)


def test_block_propagation_on_random_links_matches_union_find(spark):
    rng = random.Random(0)
    hosts = rng.choices(["fine.io", "bad.io", "ok.bad.io"], [30, 1, 2], k=600)
    urls = [f"http://{host}/{n}" for n, host in enumerate(hosts)]
    links = [
        (rng.randrange(600), rng.choice([0, *rng.sample(range(600), 2)]))
        for _ in range(300)
    ]
    parents = list(range(600))

    def find_root(node: int) -> int:
        return node if parents[node] == node else find_root(parents[node])

    for source, target in links:
        parents[find_root(source)] = find_root(target)
    blocked_roots = {find_root(n) for n, host in enumerate(hosts) if host == "bad.io"}
    rules_df = make_df(
        spark, [("block", "bad.io", "/"), ("allow", "ok.bad.io", "/")], RULE_SCHEMA
    )
    crawled_df = make_df(spark, list(zip(urls[:500])), "url string")
    actual = filter_urls(
        crawled_df,
        rules_df,
        make_df(spark, [(urls[a], urls[b]) for a, b in links], LINKS_SCHEMA),
    )
    expected = [
        (urls[n], find_root(n) in blocked_roots and hosts[n] != "ok.bad.io")
        for n in range(500)
    ]
    assert_rows(actual.selectExpr("url", "verdict = 'block'"), expected)


def test_empty_table(spark, tmp_path):
    input_dir = write_tables(tmp_path, pages=make_df(spark, [], PAGES_SCHEMA))
    assert (
        queries.page_texts(spark, input_dir).count()
        == queries.url_verdicts(spark, input_dir).count()
        == 0
    )
