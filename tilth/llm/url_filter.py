"""URL filtering that follows redirects and canonical links, so aliases cannot bypass a block."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tilth.llm.columns import expand_struct, let
from tilth.llm.components import connected_components
from tilth.llm.frames import join_summary
from tilth.operators.lookups import Lookup
from tilth.workspace import pin

_HOST = r"://([^/?#]*)"
_PATH = r"://[^/?#]*([^?#]*)"
_QUERY = r"://[^?#]*\?([^#]*)"

# URL components that do not affect page identity and are stripped during normalisation.
_MIRROR_PREFIX = r"^(?:www|m|amp)\."
_DEFAULT_PORT = r":(?:80|443)$"
_INDEX_PAGE = r"/(?:index\.(?:html?|php))?$"
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|fbclid|gclid|ref)=|^$"

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,\s]url\s*=\s*["']?\s*([^"'\s>]+)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment."""
    host = coalesce(regexp_extract(url, _HOST, 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return coalesce(regexp_extract(url, _PATH, 1), lit(""))


def _extract_address(url: Column) -> Column:
    """Strip the scheme and fragment to form a graph node ID. Return null if there is no host."""
    address = concat(
        extract_host(url), extract_path(url), lit("?"), regexp_extract(url, _QUERY, 1)
    )
    return when(extract_host(url) != "", address)


def _normalise_address(url: Column) -> Column:
    """Strip mirror prefixes, default ports, index pages and tracking parameters; sort the query."""
    host = regexp_replace(extract_host(url), f"{_MIRROR_PREFIX}|{_DEFAULT_PORT}", "")
    parameters = split(regexp_extract(url, _QUERY, 1), "&")
    query = sort_array(
        F.filter(parameters, lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    path = regexp_replace(extract_path(url), _INDEX_PAGE, "")
    return concat(host, path, lit("?"), concat_ws("&", query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_cases = when(segment == ".", acc).when(segment == "..", parent)
        return dot_cases.otherwise(array_append(acc, segment))

    return concat_ws(
        "/", aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    )


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url``. Return null for an empty or fragment-only link."""
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*+$", "")
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    suffix = regexp_extract(link, r"[?#].*", 0)
    resolved_url = concat(
        lit("http://"), extract_host(base_url), _remove_dot_segments(path), suffix
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("http:"), link))
        .when(link.rlike("^[^#]"), resolved_url)
    )


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh URLs, ignoring comments and scripts."""

    def extract_targets(markup: Column) -> Column:
        links = [
            regexp_extract(
                regexp_extract(markup, _CANONICAL_TAG, 0), _CANONICAL_TARGET, 1
            ),
            regexp_extract(regexp_extract(markup, _REFRESH_TAG, 0), _REFRESH_TARGET, 1),
        ]
        decoded = array(*(replace(link, lit("&amp;"), lit("&")) for link in links))
        return array_compact(transform(decoded, lambda link: _resolve_link(link, url)))

    return let(regexp_replace(html, _INERT_MARKUP, ""), extract_targets)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (verdict, host, path)."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its verdict (``ruled``) per matched ``address``."""
    rule_index = rules.selectExpr(
        "lower(host) AS domain", "nvl(path, '') AS prefix", "verdict"
    )

    def build_domain_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: concat_ws(".", F.slice(labels, -i - 1, i + 1))
        )

    url = col("url")
    candidates = urls.where(extract_host(url) != "").select(
        _extract_address(url).alias("address"),
        extract_path(url).alias("path"),
        explode(let(split(extract_host(url), r"\."), build_domain_suffixes)).alias(
            "domain"
        ),
    )
    matches = (
        Lookup(rule_index, ["domain"])
        .attach(candidates)
        .where("startswith(path, prefix)")
    )
    precedence = "length(domain || prefix), verdict = 'allow'"
    best_rule = expr(
        f"max(struct({precedence}, domain || prefix AS rule, verdict AS ruled))"
    )
    best_matches = matches.groupBy("address").agg(best_rule.alias("best"))
    return best_matches.select("address", "best.rule", "best.ruled")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, ``html``).

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain
    by path prefix. The longest match takes precedence, and allow rules win ties.

    Canonical links, meta refresh tags, the crawler's ``redirects`` (``url``, ``target``) and URL
    normalisation group addresses into connected components of aliases, including through pages
    that were not crawled. A page with no matching rule is blocked if one of its aliases is, unless
    another alias is explicitly allowed.

    The result has ``page_id``, ``host``, ``path``, the page's own ``rule`` or null, ``verdict``,
    ``alias_class``, and the ``inherited_rule`` that blocked an alias. A null URL or one without
    ``://`` has an empty host and path and is allowed. Null HTML contributes no links. Duplicate
    rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    url = col("url")
    targets_struct = struct(extract_declared_targets(url, col("html")).alias("targets"))
    pages = pin(pages.select("page_id", "url", expand_struct(targets_struct)))
    links = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    urls = pages.select("url").union(links.selectExpr("explode(array(url, target))"))

    declared_edges = links.select(
        _extract_address(url), _extract_address(col("target"))
    )
    normalisation_edges = urls.select(_extract_address(url), _normalise_address(url))
    components = connected_components(declared_edges.union(normalisation_edges)).toDF(
        "address", "alias_class"
    )
    rule_matches = pin(_match_rules(urls, rules))
    inherited_rule = expr(
        "if(bool_or(ruled = 'allow'), NULL, min(rule)) AS inherited_rule"
    )
    component_rules = (
        rule_matches.join(components, "address")
        .groupBy("alias_class")
        .agg(inherited_rule)
    )
    aliases = join_summary(components, component_rules.dropna(), "alias_class", "left")

    url_cols = [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _extract_address(url).alias("address"),
    ]
    pages_with_rules = pages.select("page_id", *url_cols).join(
        aliases.join(rule_matches, "address", "full"), "address", "left"
    )
    return pages_with_rules.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(ruled, nvl2(inherited_rule, 'block', 'allow')) AS verdict",
        "coalesce(alias_class, address) AS alias_class",
        "if(rule IS NULL, inherited_rule, NULL) AS inherited_rule",
    )
