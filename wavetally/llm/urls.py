"""URL classification by explicit rules, falling back to a per-host tree of path templates.

Numbers and IDs in a path are replaced with wildcards. The tree is then built one segment at a time,
merging branches (and their subtrees) whose labels do not differ significantly. A template's purity
is its bad-label rate, smoothed towards its parent's. Uses only native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    translate,
    try_divide,
    when,
)

from wavetally.llm.documents import broadcast_if_small
from wavetally.operators.joins import join_lookup
from wavetally.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Match hexadecimal IDs (at least one digit and one letter) first, then any remaining numbers.
_WILDCARD_PATTERNS = {
    r"(?i)(?<![\w-])(?=[a-f-]*+\d)(?=[\d-]*+[a-f])[\da-f-]{8,}+(?!\w)": "{id}",
    r"\d+": "{n}",
}
_MERGED_BAND = -1
_NODE_KEY = ["host", "template"]

# Rows containing a path are wider than `broadcast_if_small` assumes by default.
_MAX_BROADCAST_SHAPES = 20_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Template tree hyperparameters. Templates with purity >= `reject_from` are blocked.

    The parent's purity is a prior weighted as `smoothing` labels. A branch is split from its
    siblings if it has at least `min_labels` labels and their bad-label rates differ by more than
    `z_score` standard errors. Split branches are bucketed by rate into `bands` bands and merged
    within each. The tree has at most `max_depth` levels; the last treats the remaining path as one
    segment.
    """

    reject_from: float = 0.7
    smoothing: float = 3.0
    min_labels: int = 5
    z_score: float = 2.58
    bands: int = 5
    max_depth: int = 6


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first "://" to "/", "?" or "#"; empty if none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path between the host and "?" or "#"; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest matching rule applies, with ties broken by rule order. Otherwise the verdict comes
    from a tree fitted on the boolean `bad` column of `labelled_urls`. Null labels are ignored and
    duplicates are all counted. A host without labels gets the global purity, but is never blocked
    on that basis alone. A null or malformed URL has an empty host and path.
    """
    unlabelled_urls = pages.select("url", lit(None).cast("boolean").alias("bad"))
    shapes = fit_url_templates(
        labelled_urls.select("url", "bad").union(unlabelled_urls), settings
    )
    url = col("url")
    parsed = pages.drop("host", "path", "rule", "verdict", "template", "purity").select(
        struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    with_templates = join_lookup(
        parsed.withColumn("shape", _normalize_path(col("path"), settings)),
        broadcast_if_small(
            shapes.select("host", "shape", "template", "purity"), _MAX_BROADCAST_SHAPES
        ),
        ["host", "shape"],
        "left",
    )
    rule = _match_longest_rule(rules)
    tree_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
    return with_templates.select(
        "page.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], tree_verdict).alias("verdict"),
        "template",
        "purity",
    )


def fit_url_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a `template` and `purity` for each `host` and path `shape` from optionally labelled URLs.

    URLs are pre-aggregated by shape, so a host's cost scales with its number of distinct shapes.
    """
    host = url_host(col("url"))
    shape = _normalize_path(url_path(col("url")), settings)
    by_shape = urls.groupBy(host.alias("host"), shape.alias("shape"))
    shapes = materialize(
        by_shape.agg(count("bad").alias("labels"), count_if("bad").alias("bad")),
        "url-shapes",
    )
    label_count, bad_count, depth = (
        value or 0
        for value in shapes.agg(*_sum_label_counts(), F.max(size("shape"))).first()
    )
    global_prior = lit(min(bad_count / max(label_count, 1), settings.reject_from / 2))
    roots = shapes.groupBy("host").agg(
        _smoothed_purity(global_prior, settings).alias("purity")
    )
    shapes = join_lookup(shapes, roots, ["host"]).withColumn("template", lit("/"))
    for level in range(depth):
        shapes = materialize(_grow_tree_level(shapes, level, settings), "url-shapes")
    return shapes


def _normalize_path(path: Column, settings: TreeSettings) -> Column:
    """Replace IDs and numbers with wildcards and split into segments, keeping trailing slashes."""
    for pattern, wildcard in _WILDCARD_PATTERNS.items():
        path = regexp_replace(path, pattern, wildcard)
    return split(substr(path, lit(2)), "(?<=/)", settings.max_depth)


def _sum_label_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("labels", "bad")]


def _smoothed_purity(prior: Column, settings: TreeSettings) -> Column:
    return (F.sum("bad") + settings.smoothing * prior) / (
        F.sum("labels") + settings.smoothing
    )


def _grow_tree_level(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Assign each shape that has a segment at `level` to a merged branch of its current node."""
    with_segment = shapes.withColumn("segment", get("shape", level))
    active = with_segment.filter(col("segment").isNotNull())
    branches = active.groupBy(*_NODE_KEY, "segment").agg(
        *_sum_label_counts(), F.max("purity").alias("purity")
    )
    with_totals = join_lookup(
        branches, active.groupBy(*_NODE_KEY).agg(*_sum_label_counts("node_")), _NODE_KEY
    )
    trailing_slash = when(col("segment").endswith("/"), "/").otherwise("")
    banded = with_totals.withColumns(
        {"band": _assign_purity_band(settings), "slash": trailing_slash}
    )

    group_keys = [*_NODE_KEY, "band", "slash"]
    branch_name = (
        when(count("*") == 1, F.min("segment"))
        .when(col("band") == _MERGED_BAND, concat(lit("*"), "slash"))
        .otherwise(format_string("{%s..%s}", F.min("segment"), F.max("segment")))
    )
    merged = banded.groupBy(*group_keys).agg(
        branch_name.alias("branch"),
        _smoothed_purity(F.max("purity"), settings).alias("branch_purity"),
    )
    branch_lookup = join_lookup(
        banded.select(*group_keys, "segment"), merged, group_keys
    ).drop("band", "slash")
    updated = join_lookup(
        with_segment, branch_lookup, [*_NODE_KEY, "segment"], "left"
    ).withColumns(
        {
            "template": concat_ws("", "template", "branch"),
            "purity": coalesce("branch_purity", "purity"),
        }
    )
    return updated.select(*shapes.columns)


def _assign_purity_band(settings: TreeSettings) -> Column:
    """Bucket a branch by bad-label rate if a z-test shows that it differs from its siblings."""
    branch_labels = col("labels")
    sibling_labels = col("node_labels") - col("labels")
    branch_rate = try_divide("bad", branch_labels)
    sibling_rate = try_divide(col("node_bad") - col("bad"), sibling_labels)
    pooled_rate = try_divide("node_bad", "node_labels")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide("node_labels", 1.0 * branch_labels * sibling_labels)
    )
    is_significant = F.abs(branch_rate - sibling_rate) > settings.z_score * sqrt(
        variance
    )
    should_split = (branch_labels >= settings.min_labels) & (
        is_significant | (sibling_labels == 0)
    )
    band = least(floor(branch_rate * settings.bands), lit(settings.bands - 1))
    return when(should_split, band).otherwise(_MERGED_BAND)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
