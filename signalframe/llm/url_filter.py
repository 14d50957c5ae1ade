"""Apply URL allow and block rules, propagating blocks to aliases found through redirects and canonical links."""

import html
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.components import connected_components
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import lookup_join, salted_join
from signalframe.sources.workspace import materialize

_ALIAS_TAG_PATTERN = r"""(?i)<link\s[^<>]*?\brel\s*=\s*["']?canonical\b[^<>]*>|<meta\s[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_TARGET_URL_PATTERN = r"""(?i)(?:\shref|[;,]\s*url)\s*=\s*["']?\s*([^"'\s>]+)"""
_INERT_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?:^|&)(?:utm_\w+|gclid|fbclid|msclkid)=[^&]*"


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` URLs from the canonical links and meta refresh redirects in ``html``.

    Relative targets are resolved against ``url``. Invalid targets and tags inside comments or scripts are ignored.
    """
    cleaned_html = F.regexp_replace("html", _INERT_MARKUP_PATTERN, "")
    tags = pages.filter(
        F.col("html").rlike(_ALIAS_TAG_PATTERN) & F.col("url").contains("://")
    ).select(
        "url",
        F.explode(
            F.regexp_extract_all(cleaned_html, F.lit(_ALIAS_TAG_PATTERN), 0)
        ).alias("tag"),
    )
    raw_links = tags.select(
        F.make_valid_utf8("url").alias("source"),
        F.regexp_extract("tag", _TARGET_URL_PATTERN, 1).alias("target"),
    )
    return raw_links.filter("target != ''").mapInArrow(
        _resolve_link_targets, "source STRING, target STRING"
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Assign an allow or block verdict to every page.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_of`` and ``inherited_rule``.

    ``rules`` has a case-insensitive ``host``, a ``path`` and a ``verdict`` (allow or block). A rule matches URLs on its
    host and all subdomains by path prefix. The longest matching rule takes precedence, and ties resolve to allow.
    A rule with no path matches every path. Rules with no host or no verdict are ignored.

    ``links`` has the ``source`` and ``target`` URLs of redirects and canonical links, e.g. from ``extract_alias_links``
    or crawler logs. URLs in the same connected component of the undirected link graph are aliases, and ``alias_of`` is
    their smallest normalized URL. A page with no matching rule is blocked if a rule blocks any of its aliases, even one
    that was never fetched. That rule is reported as ``inherited_rule``. An explicitly allowed page is never blocked.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Duplicate pages
    each get the same verdict, and other columns are not read. Empty input produces empty output.
    """
    links = materialize(links.select("source", "target"))
    urls = (
        pages.select("url")
        .union(links.selectExpr("explode(array(source, target))"))
        .distinct()
    )
    parsed = materialize(
        urls.withColumns(
            {"host": _host(), "path": _extract_path(), "address": _normalize_url("url")}
        )
    )

    components = connected_components(
        links.select(_normalize_url("source"), _normalize_url("target"))
    ).toDF("address", "alias_of")
    with_components = lookup_join(parsed, components, ["address"], "url", "left")
    with_rules = with_components.join(_match_rules(parsed, rules), "url", "left")
    direct_verdicts = materialize(
        with_columns(with_rules, {"alias_of": "coalesce(alias_of, address)"})
    )
    blocked_components = materialize(
        aggregate(
            direct_verdicts.filter("verdict = 'block'"),
            ["alias_of"],
            {"class_rule": "min(rule)"},
        )
    )

    url_verdicts = lookup_join(
        direct_verdicts, blocked_components, ["alias_of"], "url", "left"
    )
    return (
        salted_join(
            pages.select("page_id", "url"), url_verdicts, ["url"], "page_id", "left"
        )
        .fillna("", ["host", "path"])
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            "coalesce(verdict, IF(class_rule IS NULL, 'allow', 'block')) AS verdict",
            "alias_of",
            "IF(rule IS NULL, class_rule, NULL) AS inherited_rule",
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``verdict`` for each ``url`` that has a match.

    Each URL is expanded to its host and parent domains, and its path is truncated to each prefix length used by their
    rules. An equi-join on domain and prefix then yields only matching rules, however many rules a domain has.
    """
    normalized_rules = rules.select(
        _lower_ascii("host"), F.coalesce("path", F.lit("")), "verdict"
    )
    valid_rules = materialize(
        normalized_rules.toDF("domain", "prefix", "verdict").dropna().distinct()
    )
    prefix_lengths = materialize(
        valid_rules.selectExpr("domain", "length(prefix) AS reach").distinct()
    )
    host_labels = urls.selectExpr("url", "path", "split(host, '[.]') AS labels")
    domains_expr = "transform(labels, (label, place) -> array_join(slice(labels, place + 1, size(labels)), '.'))"
    domain_matches = lookup_join(
        host_labels.selectExpr("url", "path", f"explode({domains_expr}) AS domain"),
        prefix_lengths,
        ["domain"],
        "url",
    )
    url_prefixes = domain_matches.filter("reach <= length(path)").selectExpr(
        "url", "domain", "left(path, reach) AS prefix"
    )
    rule_matches = lookup_join(
        url_prefixes, valid_rules, ["domain", "prefix"], "url"
    ).selectExpr("*", "domain || prefix AS rule")
    best_matches = aggregate(
        rule_matches, ["url"], {"best": "min(struct(-length(rule), verdict, rule))"}
    )
    return best_matches.select("url", "best.rule", "best.verdict")


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _host(url: str = "url") -> Column:
    return _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def _extract_path(url: str = "url") -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _normalize_url(url: str) -> Column:
    """Normalize a URL so that common redirect variants compare equal. Return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, index page, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    path = F.regexp_replace(_extract_path(url), r"/(?:index\.html?)?$", "")
    query = F.ltrim(
        F.regexp_replace(
            F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
        ),
        F.lit("&"),
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )


def _resolve_link_targets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = [_to_absolute_url(**link) for link in batch.to_pylist()]
        yield pa.record_batch(
            {"source": batch["source"], "target": pa.array(targets, pa.string())}
        ).drop_null()


def _to_absolute_url(source: str, target: str) -> str | None:
    try:
        return urljoin(source, html.unescape(target))
    except ValueError:
        return None
