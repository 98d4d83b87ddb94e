"""Filter URLs using explicit rules and path templates learned from labeled URLs.

Everything here is a DataFrame operation. A host's path tree is a table with one row per segment of
each distinct normalised path, so no host is collected in one place and path depth is unlimited.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    md5,
    posexplode,
    regexp_replace,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from receiptlens.llm.frames import join_summary, sanitize_text, with_group_sums
from receiptlens.llm.urls import url_host, url_path
from receiptlens.scratch import materialize_as_parquet

WILDCARD = "*"

_LONG_HEX_ID_PATTERN = r"(?i)(?<![^/])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![^/.])"


class Rule(NamedTuple):
    """An allow or block rule matching the prefix ``path`` on ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for inferring and rejecting path templates.

    ``min_paths``: a segment seen in fewer distinct paths for its host and depth becomes a wildcard.
    ``min_labels``: minimum label count for both a branch and its siblings before they are compared.
    ``chi_square``: branches merge if the statistic of their block rates does not exceed this value.
    ``smoothing``: weight of the prior, in labels. A template's block rate is smoothed towards its
    host's, and a host's towards ``base_rate``.
    ``min_purity``: a template is rejected at or above this smoothed block rate.
    """

    min_paths: int = 3
    min_labels: int = 5
    chi_square: float = 3.84
    smoothing: float = 4.0
    base_rate: float = 0.1
    min_purity: float = 0.9


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, with ties broken by rule order. Unmatched pages use their
    path template, which is blocked if nearly all of its labeled pages are bad. A page's label is
    ``is_bad``, an expression over ``pages``, falling back to its rule's verdict when null.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict``, ``template`` and its ``purity``. A URL that is null or has no ``://`` has an empty
    host and path. A template without labeled pages is never blocked. Duplicate rows get the same
    verdict and each count as a label. Paths are never truncated. Rows with a null ID and extra
    columns are ignored; empty input gives empty output.
    """
    url = sanitize_text("url")
    parsed = pages.where(col("page_id").isNotNull()).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    )
    with_rules = parsed.withColumns(
        {"fit": _match_longest_rule(rules), "shape": _normalize_path(col("path"))}
    )
    labeled = with_rules.withColumns(
        {
            "is_bad": coalesce("is_bad", col("fit.verdict") == "block"),
            "route": unhex(md5(concat("host", lit("#"), "shape"))),
        }
    )
    labeled = materialize_as_parquet(labeled, "urls")
    templates = _score_templates(
        _infer_templates(_build_path_tree(labeled, settings), settings), settings
    )
    template_verdict = when(col("is_rejected"), "block").otherwise("allow")
    return join_summary(labeled, templates, ["route"], ["page_id"]).select(
        "page_id",
        "host",
        "path",
        col("fit.rule").alias("rule"),
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _normalize_path(path: Column) -> Column:
    """Replace long hex IDs and numbers in the path with placeholders."""
    return regexp_replace(
        regexp_replace(path, _LONG_HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _build_path_tree(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per segment of each route, where a route is a host and a normalised path.

    Rare segments become wildcards. ``node`` hashes the path prefix including this segment, and
    ``parent`` hashes the prefix before it.
    """
    routes = pages.groupBy("route", "host", "shape").agg(
        count_distinct("path").alias("paths"),
        count("is_bad").alias("labels"),
        count_if("is_bad").alias("bad"),
    )
    segment_array = split(btrim("shape", lit("/")), "/+")
    segments = routes.select(
        "*", posexplode(segment_array).alias("depth", "segment")
    ).drop("shape")
    segments = with_group_sums(
        materialize_as_parquet(segments, "steps"),
        ["host", "depth", "segment"],
        {"support": "paths"},
        ["route"],
    )
    is_fixed = (col("support") >= settings.min_paths) | col("segment").rlike(
        r"^(\{(n|id)}|$)"
    )
    segments = segments.withColumn(
        "segment", when(is_fixed, col("segment")).otherwise(WILDCARD)
    )
    segment_hash = xxhash64("host", "depth", "segment")
    node_hash = bit_xor(segment_hash).over(Window.partitionBy("route").orderBy("depth"))
    segments = segments.withColumn("node", node_hash).withColumn(
        "parent", col("node").bitwiseXOR(segment_hash)
    )
    return materialize_as_parquet(segments.drop("paths", "support"), "tree")


def _infer_templates(tree: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer each route's template, merging siblings with similar block rates into a wildcard."""
    branch_keys = ["host", "parent", "node"]
    branches = tree.groupBy(*branch_keys).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    branches = with_group_sums(
        branches,
        ["host", "parent"],
        {"all_labels": "labels", "all_bad": "bad"},
        ["node"],
    )
    labels = col("labels")
    sibling_labels = col("all_labels") - col("labels")
    pooled_rate = col("all_bad") / col("all_labels")
    rate_diff = col("bad") / labels - (col("all_bad") - col("bad")) / sibling_labels
    variance = pooled_rate * (1 - pooled_rate) * (1 / labels + 1 / sibling_labels)
    is_similar = when(
        least(labels, sibling_labels) >= max(settings.min_labels, 1),
        rate_diff * rate_diff <= settings.chi_square * variance,
    )
    merged = branches.where(is_similar).select(
        *branch_keys, lit(WILDCARD).alias("merged")
    )

    indexed_segment = struct("depth", coalesce("merged", "segment").alias("segment"))
    path = array_join(
        array_sort(collect_list(indexed_segment)).getField("segment"), "/"
    )
    routes = join_summary(tree, merged, branch_keys, ["route"]).groupBy(
        "route", "host", "labels", "bad"
    )
    return materialize_as_parquet(
        routes.agg(concat(lit("/"), path).alias("template")), "templates"
    )


def _score_templates(routes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each route's ``template``, its smoothed block rate ``purity`` and ``is_rejected``."""

    def smooth_rate(bad_col: str, labels_col: str, prior: Column | float) -> Column:
        return (col(bad_col) + settings.smoothing * prior) / (
            col(labels_col) + settings.smoothing
        )

    templates = routes.groupBy("host", "template").agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    templates = with_group_sums(
        templates, ["host"], {"host_labels": "labels", "host_bad": "bad"}, ["template"]
    )
    purity = smooth_rate(
        "bad", "labels", smooth_rate("host_bad", "host_labels", settings.base_rate)
    )
    is_rejected = (purity >= settings.min_purity) & (col("labels") > 0)
    scored = templates.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("is_rejected")
    )
    by_route = join_summary(routes, scored, ["host", "template"], ["route"])
    return by_route.select("route", "template", "purity", "is_rejected")
