"""Filter pages by URL rules, propagating blocks to each page's aliases.

A rule allows or blocks a path prefix on a host and all its subdomains. The longest matching rule
applies, and allow takes precedence on a tie. Blocked pages are often also reachable through link
shorteners, mirrors or old domains, so redirects and canonical links are treated as the edges of a
graph whose connected components are alias classes. A URL with no matching rule is blocked if any
alias is blocked, even one that was never crawled. An explicitly allowed URL is never blocked.

The graph's nodes are normalized URLs, which ignore the scheme, userinfo, default port, fragment,
trailing slash, tracking parameters and the order of the remaining query parameters.

A URL that is null or lacks `://` has an empty host and path, has no aliases and is allowed. Null or
empty HTML has no links; long HTML is scanned in full. Links with a null endpoint and rules without
a host or verdict are ignored, and a null rule path is treated as empty. Every input row, including
duplicates, produces one output row. Empty input produces an empty result.
"""

import html
import re
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.llm.columns import unpack_row
from tablewright.llm.components import connected_components
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large

ALLOW, BLOCK = "allow", "block"

SITE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

# Approximate number of links that a task merges at a time.
LINKS_PER_BLOCK = 2**14

TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|ref|fbclid|gclid|msclkid)(=|\z)"
# Comments and scripts are matched only to skip them; group 1 captures link, meta and base tags.
LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^>]*))"
)

# DuckDB reference query for the output of `page_verdicts` on pages that match a rule.
PAGE_RULE_MATCHES_SQL = r"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id,
           translate(regexp_extract(url, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM places JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY length(rule) = max(length(rule)) OVER (PARTITION BY page_id)
"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _normalize_host(url: Column) -> Column:
    """Return the host with any userinfo, trailing dot and default port removed."""
    return F.regexp_replace(
        F.substring_index(url_host(url), "@", -1), r"\.?(:80|:443)?\z", ""
    )


def _normalize_query(url: Column) -> Column:
    params = F.split(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    return F.rtrim(
        F.concat(F.lit("?"), F.array_join(F.sort_array(filtered_params), "&")),
        F.lit("?"),
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Return null if it has no host."""
    normalized = F.concat(
        _normalize_host(url), F.rtrim(url_path(url), F.lit("/")), _normalize_query(url)
    )
    return F.when(url_host(url) != "", normalized)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return F.btrim(raw_value, F.lit("\"' \t\r\n"))


def _resolve_url(url: str, base: str | None, reference: str) -> str | None:
    # Decode only semicolon-terminated entities: in an attribute, `&copy=1` is a query parameter.
    base, reference = (
        re.sub(r"&#?\w{1,32};", lambda entity: html.unescape(entity[0]), text)
        for text in (base or "", reference)
    )
    try:
        return urljoin(urljoin(url, base), reference)
    except ValueError:
        return None


@F.arrow_udf(StringType())
def _resolve_urls(urls: pa.Array, bases: pa.Array, references: pa.Array) -> pa.Array:
    columns = (column.to_pylist() for column in (urls, bases, references))
    return pa.array(map(_resolve_url, *columns), pa.string())


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `html` as (`url`, `target`) rows."""

    def extract_reference(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|\z)"
        )
        is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url_pattern = r"""(?is)^[\d.]+[\s;,]+(?:url\s*=\s*)?['"]?(.*)"""
        return F.when(
            tag.ilike("link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            tag.ilike("meta%") & is_refresh,
            F.regexp_extract(
                _extract_attribute(tag, "content"), refresh_url_pattern, 1
            ),
        )

    base_tag = F.get(F.filter("tags", lambda tag: tag.ilike("base%href%")), 0)
    references = F.filter(F.transform("tags", extract_reference), lambda ref: ref != "")
    return (
        pages.filter(F.col("url").isNotNull())
        .select(
            "url",
            F.regexp_extract_all("html", F.lit(LINK_TAG_PATTERN), 1).alias("tags"),
        )
        .select(
            "url",
            _extract_attribute(base_tag, "href").alias("base"),
            references.alias("references"),
        )
        .withColumn("reference", F.explode_outer("references"))
        .filter(F.col("reference").isNotNull())
        .select("url", _resolve_urls("url", "base", "reference").alias("target"))
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its longest matching `rule` and `ruling`, null if unmatched.

    `rules` has the columns `verdict`, `host` and `path`, and may be arbitrarily large. Each URL is
    joined on its host's domain suffixes, using only the path prefix lengths in that domain's rules.
    """
    rules = rules.dropna(subset=["verdict", "host"]).filter(F.col("host") != "")
    is_invalid = ~F.col("verdict").isin(ALLOW, BLOCK)
    max_labels, invalid_verdict = rules.agg(
        F.max(F.size(F.split("host", r"\."))),
        F.min(F.when(is_invalid, F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"A rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}."
        )
    rules = rules.groupBy(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    ).agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    url = F.col("url")
    rule = F.concat("domain", "prefix")
    host_suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    ]
    domains = urls.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    ).withColumn("domain", F.explode(F.array_distinct(F.array(*host_suffixes))))
    domains, prefix_lengths = salt_hot_keys(domains, prefix_lengths, ["domain"])
    prefixes = (
        domains.join(prefix_lengths, ["domain", "salt"])
        .withColumn(
            "length", F.explode(F.filter("lengths", lambda n: n <= F.length("path")))
        )
        .select("url", "domain", F.left("path", "length").alias("prefix"))
    )
    prefixes, rules = salt_hot_keys(prefixes, rules, ["domain", "prefix"])
    matches = prefixes.join(rules, ["domain", "prefix", "salt"]).select(
        "url", F.struct(F.length(rule), "allows", rule.alias("rule")).alias("fit")
    )
    rule_verdict = F.when(F.col("fit.allows"), ALLOW).when(~F.col("fit.allows"), BLOCK)
    return (
        matches.unionByName(urls.select("url"), allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("fit").alias("fit"))
        .select("url", "fit.rule", rule_verdict.alias("ruling"))
    )


def compute_url_verdicts(
    urls: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    block_links: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute a verdict for each distinct URL with a host in `urls` or `links` (`url`, `target`).

    Returns `url`, `rule`, `verdict`, `alias_class` (the minimum normalized URL among its aliases)
    and `blocked_by` (the minimum blocked alias, set only when the block is inherited).
    """
    url = F.col("url")
    links = stage_if_large(links.select("url", "target"))
    edges = links.select(
        normalize_url(url).alias("node"), normalize_url(F.col("target")).alias("hub")
    )
    components = connected_components(
        edges.filter(F.col("node") != F.col("hub")), block_links
    )

    # Userinfo or a port prevents a host from matching the rules, so also check the URL without them.
    bare_url = F.concat(
        F.lit("http://"), _normalize_host(url), url_path(url), _normalize_query(url)
    )
    url_variants = F.array(url, F.when(_normalize_host(url) != url_host(url), bare_url))
    all_urls = (
        urls.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .select(F.explode(url_variants).alias("url"))
        .filter(url_host(url) != "")
    )
    matches = stage_if_large(
        match_rules(all_urls, rules).withColumn("node", normalize_url(url))
    )
    matches, components = salt_hot_keys(matches, stage_if_large(components), ["node"])
    members = matches.join(components, ["node", "salt"], "left").select(
        "url", "rule", "ruling", F.coalesce("hub", "node").alias("alias_class")
    )
    members = stage_if_large(members)

    blocked_classes = members.filter(F.col("ruling") == BLOCK).groupBy("alias_class")
    blocked_classes = stage_if_large(
        blocked_classes.agg(F.min("url").alias("blocked_by"))
    )
    members, blocked_classes = salt_hot_keys(members, blocked_classes, ["alias_class"])
    inherited_verdict = F.when(F.col("blocked_by").isNull(), ALLOW).otherwise(BLOCK)
    return members.join(blocked_classes, ["alias_class", "salt"], "left").select(
        "url",
        "rule",
        F.coalesce("ruling", inherited_verdict).alias("verdict"),
        "alias_class",
        F.when(F.col("ruling").isNull(), F.col("blocked_by")).alias("blocked_by"),
    )


def add_url_verdicts(
    df: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    block_links: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Add `host`, `path` and the `compute_url_verdicts` columns to a DataFrame with a `url` column.

    Existing columns with those names are replaced, and all others are preserved. `links` may come
    from `extract_page_links`, the crawler's HTTP redirect log, or the union of both.
    """
    url = F.col("url")
    verdicts = stage_if_large(compute_url_verdicts(df, rules, links, block_links))
    packed = df.select(F.struct("*").alias("row"), url)
    packed, verdicts = salt_hot_keys(packed, verdicts, ["url"])
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col("rule"),
        "verdict": F.coalesce("verdict", F.lit(ALLOW)),
        "alias_class": F.col("alias_class"),
        "blocked_by": F.col("blocked_by"),
    }
    return unpack_row(packed.join(verdicts, ["url", "salt"], "left"), new_columns)


def site_rules(spark: SparkSession) -> DataFrame:
    """Return `SITE_RULES` as a DataFrame."""
    return spark.createDataFrame(
        pa.table(list(zip(*SITE_RULES)), ["verdict", "host", "path"])
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the site rules and the aliases declared in page HTML."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    verdicts = add_url_verdicts(
        pages.select("page_id", "url"), site_rules(spark), extract_page_links(pages)
    )
    return verdicts.drop("url")
