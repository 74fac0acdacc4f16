"""Filter URLs using explicit rules and a per-host tree of path templates learned from labels.

Only DataFrame functions are used. The tree is built level by level from counts aggregated per path shape,
so a host's pages are never collected into a single task, however many there are.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    lag,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from ledgersieve.sources.storage import ScratchSpace, stage
from ledgersieve.validation import require_choice, require_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"\b(?=[0-9-]*+[a-f])(?=[a-f-]*+[0-9])[0-9a-f][0-9a-f-]{7,}+\b"
_NUM_RATE_BINS = 10


class Rule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


class TreeSettings(NamedTuple):
    """Settings for building the template tree and classifying its templates."""

    levels: int = 8
    """Maximum tree depth. The last level treats the remainder of a longer path as one segment."""
    least_urls: int = 5
    """Segments with fewer URLs than this are considered rare."""
    least_variants: int = 3
    """Minimum number of rare segments under one parent to treat them as a variable and replace them with ``*``."""
    least_labels: int = 10
    """Minimum number of labels for a branch's bad-page rate to be reliable enough for merging."""
    significance: float = 2.0
    """Branches are not merged if their bad-page rates differ by more than this many standard errors."""
    smoothing: float = 4.0
    """Weight of the parent's purity as a prior, expressed as a pseudo-count of labels."""
    purity: float = 0.7
    """Templates with a smoothed bad-page rate at or above this threshold are blocked."""


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns. Both are empty for a URL without ``://``."""
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match on ``host`` and ``path``. Block rules win ties."""
    case_expr = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        require_choice(rule.verdict, (ALLOW, BLOCK), "a rule's verdict")
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(
            host_matches & col("path").startswith(rule.path), rule_struct
        )
    return case_expr


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page as allowed or blocked, given ``page_id``, ``url`` and the nullable label ``bad``.

    A matching rule sets the verdict and also supplies the label for an unlabelled page. Other pages are blocked
    if their template's purity (the smoothed rate of bad labels) is high. Hosts without labels are allowed.
    Null and malformed URLs have an empty host and path, share no template with each other, and are allowed.
    Every row is classified and counted, including duplicates and rows with a null id. Other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    """
    require_columns(pages, ["page_id", "url", "bad"], "the pages table")
    parsed = with_host_and_path(pages.select("page_id", "url", "bad")).withColumn(
        "ruling", longest_matching_rule(rules)
    )
    label = expr(
        f"if(host = '', NULL, coalesce(boolean(bad), ruling.verdict = '{BLOCK}')) AS bad"
    )
    with ScratchSpace(pages.sparkSession, "url-filter") as scratch:
        urls = parsed.select(
            "page_id",
            "host",
            "path",
            "ruling.*",
            label,
            _normalize_path(settings.levels).alias("shape"),
        )
        urls = scratch.stage(urls, "urls")
        templates = scratch.stage(
            _build_template_trees(urls, settings, scratch), "templates"
        )
        verdict = coalesce(
            "verdict", when(col("purity") >= settings.purity, BLOCK).otherwise(ALLOW)
        )
        classified = urls.join(templates, ["host", "shape"]).withColumn(
            "verdict", verdict
        )
        return stage(
            classified.select(
                "page_id", "host", "path", "rule", "verdict", "template", "purity"
            )
        )


def _normalize_path(max_depth: int) -> Column:
    """Split the path into segments, replacing hex identifiers and numbers with placeholders."""
    masked_path = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(
        split(btrim(regexp_replace(masked_path, "//+", "/"), lit("/")), "/", max_depth),
        "",
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("urls", "labels", "bad")]


def _build_template_trees(
    urls: DataFrame, settings: TreeSettings, scratch: ScratchSpace
) -> DataFrame:
    """Compute the ``template`` and ``purity`` per ``host`` and ``shape``. Merged branches share their subtrees."""
    counts = [
        count("*").alias("urls"),
        count("bad").alias("labels"),
        count_if("bad").alias("bad"),
    ]
    shapes = scratch.stage(urls.groupBy("host", "shape").agg(*counts), "shapes")
    hosts = shapes.groupBy("host").agg(
        (F.sum("bad") / (F.sum("labels") + settings.smoothing)).alias("purity")
    )
    frontier = shapes.join(scratch.stage(hosts, "hosts"), "host").withColumn(
        "template", lit("")
    )
    finished = []
    for level in range(shapes.agg(F.max(size("shape"))).first()[0] or 0):
        frontier = scratch.stage(frontier, "level")
        finished.append(frontier.filter(size("shape") == level))
        deeper_shapes = frontier.filter(size("shape") > level).withColumn(
            "segment", get("shape", level)
        )
        children = scratch.stage(
            _build_child_nodes(deeper_shapes, settings, scratch), "children"
        )
        frontier = deeper_shapes.drop("purity").join(
            children, ["host", "template", "segment"]
        )
        frontier = frontier.withColumn(
            "template", concat_ws("/", "template", "child")
        ).drop("segment", "child")
    templates = reduce(DataFrame.unionByName, finished, frontier)
    return templates.selectExpr(
        "host", "shape", "if(template = '', '/', template) AS template", "purity"
    )


def _build_child_nodes(
    shapes: DataFrame, settings: TreeSettings, scratch: ScratchSpace
) -> DataFrame:
    """Map each ``segment`` under each node to its ``child`` node and that child's ``purity``."""
    keys = ["host", "template"]
    segments = shapes.groupBy(*keys, "segment").agg(
        *_count_aggregates(), F.max("purity").alias("prior")
    )
    segments = scratch.stage(
        segments.withColumn("rare", col("urls") < settings.least_urls), "segments"
    )
    wildcards = (
        segments.filter("rare")
        .groupBy(*keys, "rare")
        .count()
        .filter(col("count") >= settings.least_variants)
    )
    segments = segments.join(
        scratch.stage(wildcards, "variables"), [*keys, "rare"], "left"
    )
    segments = scratch.stage(
        segments.withColumn("branch", expr("if(count IS NULL, segment, '*')")),
        "generalised",
    )

    rate_bin = when(
        col("labels") >= settings.least_labels,
        F.round(_NUM_RATE_BINS * try_divide("bad", "labels")),
    )
    branches = segments.groupBy(*keys, "branch").agg(
        *_count_aggregates(), F.max("prior").alias("prior")
    )
    branches = scratch.stage(
        branches.withColumn("band", rate_bin.cast("int")), "branches"
    )
    merged = scratch.stage(
        _merge_similar_branches(
            branches.filter("band IS NOT NULL"), settings.significance
        ),
        "merged",
    )
    n_bad = coalesce("merged_bad", "bad")
    n_labels = coalesce("merged_labels", "labels")
    purity = (n_bad + settings.smoothing * col("prior")) / (
        n_labels + settings.smoothing
    )
    children = branches.join(merged, [*keys, "band"], "left").select(
        *keys,
        "branch",
        coalesce("child", "branch").alias("child"),
        purity.alias("purity"),
    )
    return (
        segments.select(*keys, "segment", "branch")
        .join(children, [*keys, "branch"])
        .drop("branch")
    )


def _merge_similar_branches(branches: DataFrame, z_threshold: float) -> DataFrame:
    """Bin each node's branches by bad-page rate, then merge adjacent bins that a z-test cannot distinguish.

    A node has at most eleven bins, so window partitions stay small regardless of the number of branches.
    """
    keys = ["host", "template"]
    name_bounds = [F.min("branch").alias("first"), F.max("branch").alias("last")]
    bins = branches.groupBy(*keys, "band").agg(*_count_aggregates(), *name_bounds)
    rate_window = Window.partitionBy(*keys).orderBy("band")
    n_bad, n_labels = col("bad"), col("labels")
    prev_bad = lag("bad").over(rate_window)
    prev_labels = lag("labels").over(rate_window)
    pooled_rate = (n_bad + prev_bad) / (n_labels + prev_labels)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_labels + 1 / prev_labels))
    bins = bins.withColumn(
        "differs", n_bad / n_labels - prev_bad / prev_labels > z_threshold * std_error
    )
    cluster_window = Window.partitionBy(*keys, "cluster")
    first = F.min("first").over(cluster_window)
    last = F.max("last").over(cluster_window)
    return bins.withColumn("cluster", count_if("differs").over(rate_window)).select(
        *keys,
        "band",
        when(first == last, first)
        .otherwise(format_string("{%s..%s}", first, last))
        .alias("child"),
        F.sum("bad").over(cluster_window).alias("merged_bad"),
        F.sum("labels").over(cluster_window).alias("merged_labels"),
    )
