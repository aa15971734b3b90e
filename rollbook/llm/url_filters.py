"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Two URLs are aliases if they are connected by a chain of redirects and canonical links, in either direction. Link
matching ignores the scheme, host case and fragment, and a link to a host's root path matches both with and
without the trailing slash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from rollbook.llm.corpus import lower_ascii, text_or_empty
from rollbook.llm.dom import TolerantParser
from rollbook.llm.tasks import with_computed_columns
from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
ROOT_PATH_PATTERN = r"^([^/?]*)/?(?=\?|\z)"
REFRESH_TARGET_PATTERN = r"""(?is)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)"""


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``blocked_alias`` and ``verdict`` for each ``url``.

    A rule (action, host, path) matches URLs on its host or any subdomain by path prefix. The longest rule takes
    precedence, and allow rules win ties. An unmatched URL is blocked if ``links`` (source, target) make it an alias
    of a URL blocked by a rule, crawled or not; ``blocked_alias`` is the first such alias in sort order. An explicit
    allow is never overridden but does not propagate to aliases. All other URLs are allowed.

    Returns one row per input row. A URL that is null or lacks ``://`` gets an empty host and path and is allowed.
    Rules with no host or an unknown action are ignored, as are links missing a host at either end; a null rule path
    matches all paths. Other columns pass through unless they share a name with an output column, in which case they
    are overwritten. Empty input returns no rows.
    """
    rules = _normalize_rules(rules)
    edges = links.select(
        _address(text_or_empty("source")).alias("node"),
        _address(text_or_empty("target")).alias("neighbour"),
    )
    edges = materialize(edges.dropna())
    linked_addresses = edges.select(
        explode(array("node", "neighbour")).alias("address")
    )
    homepages = linked_addresses.filter(col("address").rlike(ROOT_PATH_PATTERN))
    trailing_slash_edges = homepages.select(
        *(regexp_replace("address", ROOT_PATH_PATTERN, repl) for repl in ("$1", "$1/"))
    )
    roots = connected_components(edges.union(trailing_slash_edges), scope=[])
    members = materialize(
        roots.union(roots.select("root", "root").distinct()).toDF("address", "root")
    )

    addresses = pages.select(_address(text_or_empty("url")).alias("address")).union(
        members.select("address")
    )
    rule_matches = materialize(_match_rules(addresses.dropna().distinct(), rules))
    blocked = members.join(
        rule_matches.filter(col("action") == BLOCK).hint("merge"), "address"
    )
    aliases = lookup_join(
        members,
        blocked.groupBy("root").agg(F.min("address").alias("blocked_alias")),
        ["root"],
    )
    all_matches = rule_matches.join(aliases, "address", "full").hint("merge")

    # The redundant hash key forces a separate shuffle for this join, which lets Spark split skewed addresses.
    address = _address(text_or_empty("url"))
    join_condition = (address == col("found.address")) & (
        xxhash64(address) == xxhash64("found.address")
    )
    blocked_alias = when(col("found.rule").isNull(), col("found.blocked_alias"))
    output_columns = {
        "host": _host(text_or_empty("url")),
        "path": regexp_extract(text_or_empty("url"), URL_PARTS_PATTERN, 2),
        "rule": col("found.rule"),
        "verdict": coalesce(
            "found.action", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
        ),
        "blocked_alias": blocked_alias,
    }
    joined = (
        pages.drop(*output_columns)
        .alias("pages")
        .join(all_matches.alias("found"), join_condition, "left")
    )
    return joined.select(
        "pages.*", *(column.alias(name) for name, column in output_columns.items())
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` of each canonical link and meta refresh redirect in the pages' ``html``.

    HTTP redirects recorded by a crawler can be unioned with the result.
    """

    def extract_targets(batches: Iterator[pa.StructArray]) -> Iterator[list]:
        for batch in batches:
            yield [
                list(
                    map(
                        _extract_link_targets,
                        *(column.to_pylist() for column in batch.flatten()),
                    )
                )
            ]

    texts = pages.select(
        text_or_empty("url").alias("url"), text_or_empty("html").alias("html")
    )
    candidates = texts.filter(col("html").rlike("(?i)canonical|refresh"))
    parsed = with_computed_columns(
        candidates,
        struct("url", "html"),
        extract_targets,
        pa.schema({"targets": pa.list_(pa.string())}),
    )
    return parsed.select(col("url").alias("source"), explode("targets").alias("target"))


class _DeclaredLinkParser(TolerantParser):
    def __init__(self):
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if target_match := re.match(
                REFRESH_TARGET_PATTERN, attributes.get("content", "")
            ):
                self.targets.append(target_match[1])


def _extract_link_targets(url: str, html: str) -> list[str]:
    parser = _DeclaredLinkParser()
    parser.read(html)
    resolved = []
    for target in parser.targets:
        try:
            resolved.append(urljoin(urljoin(url, parser.base), target.strip()))
        except ValueError:
            continue
    return resolved


def _host(url: Column) -> Column:
    return lower_ascii(regexp_extract(url, URL_PARTS_PATTERN, 1))


def _address(url: Column) -> Column:
    """Normalize a URL to its host, path and query, or null if it has no host."""
    path_and_query = (regexp_extract(url, URL_PARTS_PATTERN, group) for group in (2, 3))
    return concat(nullif(_host(url), lit("")), *path_and_query)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        "action",
        lower_ascii(text_or_empty("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    return materialize(
        normalized.filter(
            col("action").isin(ALLOW, BLOCK) & (col("domain") != "")
        ).distinct()
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best matching rule for each address.

    Equi-joins the rules with each host's domain suffixes, up to the largest number of labels in any rule.
    """
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = concat(lit("://"), "address")
    parsed = addresses.select(
        "address",
        _host(url).alias("host"),
        regexp_extract(url, URL_PARTS_PATTERN, 2).alias("path"),
    )
    domain_suffixes = array_distinct(
        array([substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    matches = lookup_join(
        parsed.withColumn("domain", explode(domain_suffixes)), rules, ["domain"]
    ).filter(col("path").startswith(col("prefix")))
    rule = concat("domain", "prefix").alias("rule")
    priority = struct(length(rule), col("action") == ALLOW, rule, "action")
    return (
        matches.groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.action")
    )
