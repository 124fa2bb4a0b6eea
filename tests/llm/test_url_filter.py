"""Tests for the URL filter, using brute-force rule matching and breadth-first search as references.

All pages and URLs are synthetic.
"""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm.url_filter import (
    PAGE_RULE_MATCHES_SQL,
    SITE_RULES,
    add_url_verdicts,
    extract_page_links,
    page_verdicts,
    site_rules,
)
from tests.llm.corpus import query_duckdb, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
LINKS_SCHEMA = "url string, target string"


def reference_rule_match(url: str | None, rules) -> tuple:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, None))


def test_longest_matching_rule_applies_to_edge_case_urls(table, any_size):
    rules = [*SITE_RULES, ("block", "a.org", "/xy"), ("allow", "org", "/xyz/")]
    rules += [("block", "b.org", ""), ("block", "c.org", "/"), ("allow", "c.org", "/")]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "x.www.example.com",
        "myexample.com",
        ".net",
    ]
    hosts += [
        "É.net",
        "internet",
        "net.org",
        "a.org",
        "m.b.org",
        "c.org",
        "",
        "a." * 9000 + "net",
    ]
    suffixes = ["", "/en/1", "/EN/2", "/es/?x=/fr/", "?/en/", "/3#/fr/", "/xyz/4\n"]
    suffixes += ["/fr/http://a.com/"]
    urls = [f"https://{host}{suffix}" for host in hosts for suffix in suffixes]
    urls += [None, "", "example.com/en/5", "://net/es/6", *["http://hot.net/es/7"] * 60]
    rows = [(i % 50 or None, url) for i, url in enumerate(urls)]
    pages_df = with_conflicting_columns(table("page_id long, url string", *rows))
    ignored_rules = [("block", None, "/"), (None, "org", "/"), ("block", "", "")]
    verdicts_df = add_url_verdicts(
        pages_df,
        table(RULES_SCHEMA, *rules, *rules, *ignored_rules),
        table(LINKS_SCHEMA),
    )
    assert verdicts_df.columns[: len(pages_df.columns)] == pages_df.columns

    expected = Counter()
    for page_id, url in rows:
        *match_fields, verdict = reference_rule_match(url, rules)
        expected[page_id, url, *match_fields, verdict or "allow"] += 1
    actual = verdicts_df.select(
        "page_id", "url", "host", "path", "rule", "verdict"
    ).collect()
    assert Counter(actual) == expected


def test_extracts_and_resolves_links_across_markup_variants(table):
    target_by_html = {
        '<link rel="canonical" href="http://b.org/1?x=1&amp;copy=2">': "http://b.org/1?x=1&copy=2",
        "<LINK HREF='../up' REL='alternate Canonical'/>": "https://a.org/up",
        "<link\nrel=canonical href=//c.org/2>": "https://c.org/2",
        '<base href="http://d.org/in/"><link rel="canonical" href="3">': "http://d.org/in/3",
        """<meta content="0; URL='/moved'" http-equiv="Refresh">""": "https://a.org/moved",
        "<p>a</p>" * 100_000
        + '<meta http-equiv=refresh content="5,/?2">': "https://a.org/?2",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css"><link rel="canonical">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        """<script>write('<link rel="canonical" href="/js">')</script>""": None,
        '<link rel="canonical" href="http://[broken">': None,
        "": None,
        None: None,
    }
    pages = [
        (i, f"https://a.org/dir/page#{i}", html)
        for i, html in enumerate(target_by_html)
    ]
    links_df = extract_page_links(
        with_conflicting_columns(table(PAGES_SCHEMA, *pages, (99, None, pages[0][2])))
    )
    expected = [
        (url, target_by_html[html]) for _, url, html in pages if target_by_html[html]
    ]
    assert sorted(links_df.dropna().collect()) == expected


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(
    spark, table, tmp_path
):
    def make_canonical_tag(url: str) -> str:
        return f'<link rel="canonical" href="{url}">'

    blocked_url = "https://a.net/es/1"
    uncrawled_url = "https://b.net/fr/2"
    refresh_tag = f'<meta http-equiv="refresh" content="0;url={uncrawled_url}">'
    cases = [
        (blocked_url, None, "block", None),
        ("https://mirror.org/1", make_canonical_tag(blocked_url), "block", blocked_url),
        ("http://MIRROR.org:80/1/?utm_source=feed#top", None, "block", blocked_url),
        (
            "https://short.org/x",
            make_canonical_tag("//mirror.org/1"),
            "block",
            blocked_url,
        ),
        ("https://partner.com/1", make_canonical_tag(blocked_url), "allow", None),
        ("https://mirror.org/1?page=2", None, "allow", None),
        ("https://old.org/2", refresh_tag, "block", uncrawled_url),
        ("https://guest@c.net.:443/es/3", None, "block", "http://c.net/es/3"),
        (
            "https://clean.org/4",
            make_canonical_tag("https://clean.com/4"),
            "allow",
            None,
        ),
        (None, make_canonical_tag(blocked_url), "allow", None),
    ]
    pages_df = table(
        PAGES_SCHEMA, *[(i, url, html) for i, (url, html, *_) in enumerate(cases)]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(row.verdict, row.blocked_by) for row in actual] == [
        case[2:] for case in cases
    ]
    assert {row.alias_class for row in actual[:5]} == {"a.net/es/1"}


def test_resolves_chains_cycles_and_hot_key_across_multiple_blocks(spark, table, large):
    rng = random.Random(0)
    sites = rng.choices(["a.org/en", "b.net/es", "c.com/en"], [30, 1, 3], k=900)
    urls = [f"https://{site}/{rng.random()}" for site in sites]
    links = [
        *zip(urls[:100], urls[1:100]),
        *((url, urls[100]) for url in urls[100:400]),
    ]
    links += [tuple(rng.choices(urls[400:], k=2)) for _ in range(230)]
    neighbours = defaultdict(set)
    for url, target in links:
        neighbours[url].add(target)
        neighbours[target].add(url)

    expected = []
    rule_verdicts = {url: reference_rule_match(url, SITE_RULES)[3] for url in urls}
    for url in urls:
        aliases, frontier = set(), {url}
        while frontier:
            aliases |= frontier
            frontier = set().union(*(neighbours[alias] for alias in frontier)) - aliases
        inherited_verdict = (
            "block" if "block" in map(rule_verdicts.get, aliases) else "allow"
        )
        expected.append(
            (
                url,
                rule_verdicts[url] or inherited_verdict,
                min(aliases).removeprefix("https://"),
            )
        )

    links_df = table(
        LINKS_SCHEMA,
        *links,
        *links[:9],
        (None, urls[0]),
        (urls[1], None),
        (urls[2], "mailto:x"),
    )
    verdicts_df = add_url_verdicts(
        table("url string", *zip(urls)), site_rules(spark), links_df, block_links=80
    )
    assert sorted(
        verdicts_df.select("url", "verdict", "alias_class").collect()
    ) == sorted(expected)


def test_sample_page_verdicts_match_reference_sql(spark, medium_data):
    actual = page_verdicts(spark, medium_data).collect()
    assert len(actual) == spark.read.parquet(f"{medium_data}/pages.parquet").count()
    expected = query_duckdb(PAGE_RULE_MATCHES_SQL, medium_data, "pages")
    assert sorted(row[:5] for row in actual if row.rule) == sorted(expected)
    assert {row.verdict for row in actual if not row.rule} == {"allow"}


def test_handles_empty_tables_and_rejects_invalid_verdict(spark, table):
    assert (
        add_url_verdicts(
            table(PAGES_SCHEMA),
            site_rules(spark),
            extract_page_links(table(PAGES_SCHEMA)),
        ).collect()
        == []
    )
    pages_df = table(PAGES_SCHEMA, (1, "https://a.net/es/1"))
    assert (
        add_url_verdicts(pages_df, table(RULES_SCHEMA), table(LINKS_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="not 'deny'"):
        add_url_verdicts(
            pages_df, table(RULES_SCHEMA, ("deny", "net", "/")), table(LINKS_SCHEMA)
        )
