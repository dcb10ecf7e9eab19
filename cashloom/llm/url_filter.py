"""Classify URLs using explicit rules and path templates learned from labelled URLs.

A path tree is built for each host, one level at a time:

1. Variable segments become wildcards: ids and numbers are matched by pattern, and segments that
   are rare under their parent become ``*``.
2. Sibling branches with the same majority label and no significant difference in bad rate are
   merged, so that their subtrees pool their counts.
3. A template is rejected if its rate of bad URLs, smoothed towards a prior, is high.

All steps are aggregations and joins on distinct normalised paths (shapes), so even a very large
host is distributed across partitions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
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

from cashloom.operators.joins import skew_aware_join
from cashloom.session import LoopState, as_scratch_table

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A UUID or a long hexadecimal string.
_OPAQUE_ID_PATTERN = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_WILDCARD = "*"
_NODE_KEY = ["host", "template"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on ``host`` or its subdomains with the ``path`` prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeConfig:
    """Parameters for building and scoring path templates.

    ``min_urls``: segments with fewer URLs than this under their parent become wildcards.
    ``max_z``: the maximum absolute z-score of a branch's bad rate for it to merge with siblings.
    ``prior``, ``prior_weight``: a template's prior bad rate, and its weight as a pseudo-count.
    ``reject_at``: the smoothed bad rate at or above which a template is rejected.
    ``levels``: the maximum tree depth. The remainder of a deeper path forms its last segment.
    """

    min_urls: int = 5
    max_z: float = 1.96
    prior: float = 0.25
    prior_weight: float = 2.0
    reject_at: float = 0.8
    levels: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """The fitted path template trees for all hosts.

    ``edges`` has one table of (host, template, segment, child) per level. ``templates`` has the
    counts for each (host, template), its smoothed ``bad_share`` and whether it is ``rejected``.
    """

    edges: Sequence[DataFrame]
    templates: DataFrame
    settings: TreeConfig


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the (name, verdict) of the longest matching rule, or null. Ties go to the first."""
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Check whether any whole word (a maximal run of letters) is in ``words``, ignoring case."""
    word_pattern = "|".join(map(re.escape, words))
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?=\p{{L}})(?:{word_pattern})(?!\p{{L}})")


def _normalise_path(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, _OPAQUE_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _init_tree_traversal(shapes: DataFrame, max_depth: int) -> DataFrame:
    segments = array_remove(split(btrim("shape", lit("/")), "/+", max_depth), "")
    return shapes.withColumns({"segments": segments, "template": lit("")})


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def fit_templates(urls: DataFrame, config: TreeConfig = TreeConfig()) -> TemplateTree:
    """Build the template trees from (url, bad) rows, where ``bad`` is null for unlabelled URLs.

    Unlabelled rows help distinguish variable segments from fixed ones. Every row is counted,
    including duplicates. A null URL, or one without ``://``, has an empty host and path.
    """
    url = col("url")
    is_bad = col("bad").cast("boolean")
    shape_counts = urls.groupBy(
        extract_host(url).alias("host"),
        _normalise_path(extract_path(url)).alias("shape"),
    ).agg(
        count("*").alias("urls"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    loop_state, edges = LoopState(), []
    shapes = loop_state.replace(_init_tree_traversal(shape_counts, config.levels))
    for level in range(shapes.select(F.max(size("segments"))).first()[0] or 0):
        edges.append(as_scratch_table(_build_edges(shapes, level, config)))
        shapes = loop_state.replace(_descend_one_level(shapes, edges[-1], level))

    prior_weight = config.prior_weight
    bad_rate = (col("bad") + prior_weight * config.prior) / (
        col("labelled") + prior_weight
    )
    templates = (
        shapes.groupBy(*_NODE_KEY)
        .agg(*_sum_counts())
        .withColumns({"bad_share": bad_rate, "rejected": bad_rate >= config.reject_at})
    )
    return TemplateTree(edges, templates, config)


def _build_edges(shapes: DataFrame, level: int, config: TreeConfig) -> DataFrame:
    """Build the outgoing (host, template, segment, child) edges for the nodes at one level."""
    segment_counts = (
        shapes.filter(size("segments") > level)
        .groupBy(*_NODE_KEY, col("segments")[level].alias("segment"))
        .agg(*_sum_counts())
    )
    segment = when(col("urls") >= config.min_urls, col("segment")).otherwise(_WILDCARD)
    branches = as_scratch_table(
        segment_counts.groupBy(*_NODE_KEY, segment.alias("segment")).agg(*_sum_counts())
        # Null for unlabelled branches, which have no evidence to justify a merge.
        .withColumn("leans_bad", try_divide("bad", "labelled") > 0.5)
    )
    sibling_keys = [*_NODE_KEY, "leans_bad"]
    pooled_counts = branches.groupBy(*sibling_keys).agg(
        *_sum_counts("pool_"),
        count("*").alias("members"),
        F.min("segment").alias("first"),
    )
    pooled_rate = try_divide("pool_bad", "pool_labelled")
    expected_bad = col("labelled") * pooled_rate
    is_similar = F.abs(col("bad") - expected_bad) <= config.max_z * sqrt(
        expected_bad * (1 - pooled_rate)
    )
    merged_segment = when(
        is_similar & (col("members") > 1), format_string("{like %s}", "first")
    )
    child = concat_ws("/", "template", coalesce(merged_segment, "segment"))
    return skew_aware_join(branches, pooled_counts, sibling_keys).select(
        *_NODE_KEY, "segment", child.alias("child")
    )


def _descend_one_level(shapes: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Advance each shape along its segment's edge, falling back to the wildcard edge.

    If neither edge exists, ``template`` becomes null.
    """
    wildcard_edges = edges.filter(col("segment") == _WILDCARD).select(
        *_NODE_KEY, col("child").alias("other")
    )
    with_segment = shapes.withColumn("segment", get("segments", level))
    joined = skew_aware_join(
        skew_aware_join(with_segment, edges, [*_NODE_KEY, "segment"]),
        wildcard_edges,
        _NODE_KEY,
    )
    next_template = expr("IF(segment IS NULL, template, coalesce(child, other))")
    return joined.withColumn("template", next_template).select(*shapes.columns)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    key: str = "page_id",
) -> DataFrame:
    """Return (key, host, path, rule, verdict, template, bad_share) for each row's ``url``.

    The longest matching rule determines the verdict. If no rule matches, the verdict is ``block``
    for a rejected template and ``allow`` otherwise, including for URLs not in the tree. A null URL,
    or one without ``://``, has an empty host and path. Keys may be null or duplicated.
    """
    url = col("url")
    parsed_urls = pages.select(
        col(key).alias("key"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    ).withColumn("shape", _normalise_path(col("path")))
    shapes = _init_tree_traversal(
        parsed_urls.select("host", "shape").distinct(), tree.settings.levels
    )
    shapes = shapes.filter(size("segments") <= len(tree.edges))
    for level, edges in enumerate(tree.edges):
        shapes = _descend_one_level(shapes, edges, level)
    scored_shapes = skew_aware_join(shapes, tree.templates, _NODE_KEY, "inner")

    matched_rule = match_longest_rule(col("host"), col("path"), rules)
    template_verdict = when(col("rejected"), "block").otherwise("allow")
    return skew_aware_join(parsed_urls, scored_shapes, ["host", "shape"]).select(
        col("key").alias(key),
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )
