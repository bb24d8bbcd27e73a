"""Filter pages by URL allow/block rules, propagating blocks to URL aliases.

Redirects and canonical links indicate that two URLs serve the same page. Each connected component of that link graph
is an alias group. Blocking any URL in a group blocks the whole group, except for URLs that a rule explicitly allows.
"""

import re
from collections.abc import Iterable
from contextlib import suppress
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import (
    ascii_lower,
    elementwise_udf,
    unpack_columns,
    pack_columns,
    sanitize_text,
)
from tillhouse.llm.markup import TolerantParser
from tillhouse.operators.frames import labels
from tillhouse.operators.graph import find_component_representatives
from tillhouse.operators.lookup import join_dimensions
from tillhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)=|^$"

# DNS names have at most this many labels, so longer host suffixes need not be checked against the rules.
MAX_HOST_LABELS = 127

_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`filter_urls` from a small list of ``(verdict, host, path)`` tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return labels(spark, rows, "verdict string, host string, path string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    url: str = "url",
    page_id: str = "page_id",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_via`` columns to each page.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest match wins,
    and allow rules win ties. A URL with no matching rule is blocked if a rule blocks any of its aliases, in which case
    ``blocked_via`` is the lexicographically smallest such alias; otherwise it is allowed. Allow rules apply only to
    the URLs they match and do not propagate to aliases.

    A URL that is null or has no ``://`` gets an empty host and path, has no rule or aliases, and is allowed.

    Args:
        rules: DataFrame of any size with ``verdict``, ``host`` and ``path`` columns. A null path matches all paths.
            Rules with no host, or with a verdict other than "allow" or "block", are ignored.
        aliases: DataFrame with ``url`` and ``target`` columns: the output of :func:`extract_url_aliases`, a crawler's
            redirect log, or both. Chains and cycles are resolved transitively, including through URLs not in ``pages``.
        page_id: Column used only to salt the join on skewed URLs. It may contain duplicates or nulls.
    """
    packed_df = pack_columns(pages, url=coalesce(url, lit("")), page=col(page_id))
    links_df = materialize(
        aliases.select("url", "target").where(
            (_extract_host("url") != "") & (_extract_host("target") != "")
        )
    )
    urls_df = packed_df.select("url").union(
        links_df.select(explode(array("url", "target")))
    )
    edges_df = links_df.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    ).where("a <> b")

    matched_df = materialize(
        _match_best_rules(urls_df, rules).withColumn("node", _normalize_url("url"))
    )
    components_df = join_dimensions(
        matched_df,
        {"node": find_component_representatives(edges_df)},
        spread_by="url",
        how="left",
    )
    components_df = materialize(
        components_df.withColumn("leader", coalesce("leader", "node")).drop("node")
    )
    blocked_df = (
        components_df.where(col("verdict") == BLOCK)
        .groupBy("leader")
        .agg(F.min("url").alias("blocked_via"))
    )
    verdicts_df = join_dimensions(
        components_df, {"leader": blocked_df}, spread_by="url", how="left"
    ).select(
        "url",
        "rule",
        "verdict",
        when(col("rule").isNull(), col("blocked_via")).alias("blocked_via"),
    )

    joined_df = join_dimensions(
        packed_df, {"url": verdicts_df}, spread_by="page", how="left"
    )
    fallback_verdict = when(col("blocked_via").isNull(), ALLOW).otherwise(BLOCK)
    output_columns = {
        "host": _extract_host("url"),
        "path": _path("url"),
        "verdict": coalesce("verdict", fallback_verdict),
    }
    return unpack_columns(
        joined_df.withColumns(output_columns),
        "host",
        "path",
        "rule",
        "verdict",
        "blocked_via",
    )


def extract_url_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the ``url`` and absolute ``target`` of every canonical link and meta refresh redirect in the pages.

    Only pages that contain "canonical" or "refresh" are parsed. Targets that are not valid URLs are dropped.
    """
    parse_targets_udf = elementwise_udf(
        lambda: lambda page: _parse_alias_targets(**page), "array<string>"
    )
    page_struct = struct(
        sanitize_text(url).alias("url"), sanitize_text(html).alias("html")
    )
    candidates_df = pages.where(col(html).rlike("(?i)canonical|refresh"))
    targets_df = candidates_df.select(
        col(url).alias("url"), parse_targets_udf(page_struct).alias("targets")
    )
    return targets_df.select("url", explode("targets").alias("target"))


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that has a host, with its best ``rule`` and ``verdict`` (null if none matches)."""
    valid_rules_df = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    host_labels_df = (
        urls.distinct()
        .where(_extract_host("url") != "")
        .select("url", split(_extract_host("url"), r"\.").alias("labels"))
    )
    depths = sequence(lit(1), least(size("labels"), lit(MAX_HOST_LABELS)))
    host_suffixes = transform(
        depths, lambda depth: array_join(F.slice("labels", -depth, depth), ".")
    )
    candidates_df = join_dimensions(
        host_labels_df.select(
            "url", _path("url").alias("path"), explode(host_suffixes).alias("domain")
        ),
        {"domain": valid_rules_df},
        spread_by="url",
        how="left",
        condition="startswith(path, prefix)",
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    )
    return (
        candidates_df.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_host(url: str) -> Column:
    return ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def _path(url: str) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _normalize_url(url: str) -> Column:
    """Normalize a URL by stripping its scheme, user info, default port, tracking parameters and fragment."""
    host = regexp_replace(_extract_host(url), r"^.*@|\.?(:80|:443)?$", "")
    query_params = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        host,
        regexp_replace(_path(url), "^$", "/"),
        lit("?"),
        array_join(query_params, "&"),
    )


def _parse_alias_targets(url: str, html: str) -> list[str]:
    parser = _AliasParser(url)
    parser.read(html)
    return sorted(parser.targets)


class _AliasParser(TolerantParser):
    def __init__(self, url: str):
        super().__init__()
        self._base = url
        self.targets: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attr_values = {name: (value or "").strip() for name, value in attrs}
        with suppress(ValueError):
            if tag == "base" and attr_values.get("href"):
                self._base = urljoin(self._base, attr_values["href"])
            elif (
                tag == "link"
                and "canonical" in attr_values.get("rel", "").lower().split()
                and attr_values.get("href")
            ):
                self.targets.add(urljoin(self._base, attr_values["href"]))
            elif (
                tag == "meta" and attr_values.get("http-equiv", "").lower() == "refresh"
            ):
                if refresh_match := _META_REFRESH_PATTERN.match(
                    attr_values.get("content", "")
                ):
                    self.targets.add(urljoin(self._base, refresh_match[1].strip()))
