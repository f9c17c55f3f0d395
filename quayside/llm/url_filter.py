"""URL filtering with explicit allow/block rules and a learned tree of path templates per host."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import with_derived_columns, with_lookup_columns
from quayside.llm.scratch import Scratch
from quayside.operators.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"

# Patterns for the variable parts of a path segment (UUIDs, hex ids, numbers) and the wildcards that replace them.
_VARIABLE_PARTS = (
    (r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}", "{id}"),
    (r"\p{XDigit}{16,}", "{id}"),
    (r"[0-9]+", "{n}"),
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring each host's template tree.

    Attributes:
        min_urls: A segment with fewer URLs under its parent is treated as a variable and replaced with ``*``.
        min_labelled: Minimum number of labels needed to compare a branch with its siblings or to reject a template.
        critical_z: A branch is similar to its siblings if its bad URL rate is within this many standard errors.
        smoothing: Weight of the parent's purity in a node's purity, as a pseudo-count of labels.
        reject_purity: Smoothed bad URL rate at or above which a template is rejected.
        levels: Maximum tree depth. Deeper segments are collapsed into a single ``**`` segment.
    """

    min_urls: int = 5
    min_labelled: int = 5
    critical_z: float = 2.58
    smoothing: float = 2.0
    reject_purity: float = 0.8
    levels: int = 6


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked. ``is_bad`` is the label, or null for unlabelled rows.

    Adds ``host`` (after the first ``://``, with A-Z lowercased), ``path`` (without query and fragment), ``rule`` (the
    longest match, or null), ``template`` and ``purity`` from ``learn_templates``, and ``verdict``. A matching rule
    sets the verdict; otherwise it is ``block`` if the template is rejected. Block rules take precedence over allow
    rules of the same length. A URL that is null or lacks ``://`` has an empty host and path. Rows are not
    deduplicated before counting.
    """
    templates = learn_templates(pages, is_bad, settings)

    def build_columns(template: Column) -> dict[str, Column]:
        verdict = F.when(template["rejected"], BLOCK).otherwise(ALLOW)
        return {
            "template": template["template"],
            "purity": template["purity"],
            "verdict": verdict,
        }

    parsed = pages.withColumns({"host": _host(), "path": _path()})
    classified = with_lookup_columns(
        parsed,
        templates,
        {"host": F.col("host"), "shape": _path_shape(settings.levels)},
        build_columns,
    )
    return with_derived_columns(
        classified,
        match_longest_rule(rules),
        lambda rule: {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], F.col("verdict")),
        },
    )


def match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a (``name``, ``verdict``) struct for the longest rule matching the ``url`` column, or null."""
    matches = [
        F.when(
            F.concat(F.lit("."), _host()).endswith(f".{rule.host.lower()}")
            & _path().startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Build each host's template tree from all URLs and map every ``host`` and path ``shape`` to its template.

    A shape is a path with numbers and ids replaced by wildcards. URLs are pre-aggregated by shape before any shuffle,
    and the tree is built level by level with aggregations and joins, so no task processes an entire host. Returns
    each shape with its ``template`` and the template's ``urls``, ``labelled``, ``bad``, smoothed ``purity`` and
    ``rejected``.
    """
    label = is_bad.cast("boolean").cast("long")
    shapes = pages.groupBy(
        _host().alias("host"), _path_shape(settings.levels).alias("shape")
    ).agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.coalesce(F.sum(label), F.lit(0)).alias("bad"),
    )
    with Scratch(pages.sparkSession, "url-templates") as scratch:
        shapes = scratch.step(
            shapes.withColumn("depth", F.regexp_count("shape", F.lit("/")))
        )
        max_depth, global_bad_rate = shapes.agg(
            F.max("depth"), F.try_divide(F.sum("bad"), F.sum("labelled"))
        ).first()
        frontier = shapes.withColumns(
            {"template": F.lit(""), "prior": F.lit(global_bad_rate or 0.0)}
        )
        resolved = frontier.filter("depth = 0")
        for level in range(1, (max_depth or 0) + 1):
            frontier = scratch.step(
                _descend_one_level(
                    frontier.filter(F.col("depth") >= level), level, settings
                )
            )
            resolved = resolved.unionByName(frontier.filter(F.col("depth") == level))

        leaves = resolved.groupBy("host", "template").agg(
            *_sum_counts(), _purity(settings).alias("purity")
        )
        is_rejected = (F.col("purity") >= settings.reject_purity) & (
            F.col("labelled") >= settings.min_labelled
        )
        leaves = leaves.withColumn("rejected", is_rejected)
        return scratch.result(
            skew_aware_join(
                resolved.select("host", "shape", "template"),
                leaves,
                ["host", "template"],
            )
        )


def _descend_one_level(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Advance each shape to the child node for its next segment, setting ``prior`` to the parent's purity."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn(
        "segment", F.split_part("shape", F.lit("/"), F.lit(level + 1))
    )
    branches = shapes.groupBy(*node_keys, "segment").agg(
        *_sum_counts(), F.max("prior").alias("prior")
    )
    parents = branches.groupBy(*node_keys).agg(
        *_sum_counts("all_"), _purity(settings).alias("purity")
    )
    branches = skew_aware_join(branches, parents, node_keys)

    # Two-proportion z-test of each branch against its combined siblings, rearranged to avoid division.
    n_branch = F.col("labelled").cast("double")
    n_siblings = (F.col("all_labelled") - F.col("labelled")).cast("double")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    residual = F.col("bad") - n_branch * pooled_rate
    has_similar_rate = (
        residual * residual * (n_branch + n_siblings)
        <= settings.critical_z**2
        * pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * n_siblings
    )
    is_variable = F.col("urls") < settings.min_urls
    branches = branches.withColumn(
        "similar", ~is_variable & (n_branch >= settings.min_labelled) & has_similar_rate
    )

    merged = (
        branches.filter("similar")
        .groupBy(*node_keys)
        .agg(F.min("segment").alias("first"), F.count("*").alias("count"))
    )
    merged_name = F.format_string("{%s,+%d}", "first", F.col("count") - 1)
    merged = merged.filter("count > 1").select(*node_keys, merged_name.alias("name"))
    child = F.coalesce(
        F.when(is_variable, "*").when(F.col("similar"), F.col("name")), F.col("segment")
    )
    children = skew_aware_join(branches, merged, node_keys).select(
        *node_keys, "segment", child.alias("child"), "purity"
    )
    return (
        skew_aware_join(shapes, children, [*node_keys, "segment"])
        .withColumns(
            {
                "template": F.concat("template", F.lit("/"), "child"),
                "prior": F.col("purity"),
            }
        )
        .drop("segment", "child", "purity")
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS]


def _purity(settings: TreeSettings) -> Column:
    """Return an aggregate expression for the fraction of bad labels, smoothed towards the prior."""
    return (F.sum("bad") + settings.smoothing * F.max("prior")) / (
        F.sum("labelled") + settings.smoothing
    )


def _url_part(group_idx: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url"), F.lit("")), "://([^/?#]*)([^?#]*)", group_idx
    )


def _host() -> Column:
    return F.translate(_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _path() -> Column:
    return _url_part(2)


def _path_shape(levels: int) -> Column:
    shape = F.regexp_replace(_path(), rf"(?s)^((?:/[^/]*+){{{levels}}})/.*", "$1/**")
    for pattern, wildcard in _VARIABLE_PARTS:
        shape = F.regexp_replace(shape, pattern, wildcard)
    return shape
