"""Sample a weighted data mixture over a hierarchy of domains, languages and sources.

Uses only built-in DataFrame operations. Budgets are computed on one row per node, and sampling cutoffs on lightweight
per-document metadata. Full documents are only joined to a table with one row per leaf, which Spark broadcasts if it is
small enough. Otherwise, skewed leaf keys are salted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from tradeloom.llm.columns import wrap_rows, unwrap_rows, word_count
from tradeloom.operators.joins import join_salted
from tradeloom.session import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
WILDCARD = "*"

# Weights are stored as integer millionths and budgets as whole tokens to keep all arithmetic exact.
_WEIGHT_UNIT = 1_000_000
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    ``domains`` maps each source to its domain. The three weight mappings set a node's weight relative to its siblings,
    looked up by path (``"web/de"``) and then by name (``"de"``). In all four mappings ``"*"`` sets the default; without
    it, weights default to 1 and the domain to ``unknown``. A weight of 0 excludes the node.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the available tokens. Each document is
    sampled at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        all_weights = [
            weight for mapping in self.weights for weight in mapping.values()
        ]
        if (
            self.max_epochs < 1
            or min(*all_weights, self.total_tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "weights and the budget must not be negative, and max_epochs must be at least 1"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings in ``LEVELS`` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def _lookup_with_default(
    mapping: Mapping[str, object], default: object, *keys: Column
) -> Column:
    map_col = create_map(
        *(
            lit(item)
            for entry in {WILDCARD: default, **mapping}.items()
            for item in entry
        )
    )
    return coalesce(*(try_element_at(map_col, key) for key in (*keys, lit(WILDCARD))))


def _build_leaf_columns(config: MixtureConfig) -> dict[str, Column]:
    lang, source = (coalesce(name, lit(UNKNOWN)) for name in ("lang", "source"))
    return {
        "domain": _lookup_with_default(config.domains, UNKNOWN, source),
        "lang": lang,
        "source": source,
    }


def _get_node_weight(config: MixtureConfig, depth: int) -> Column:
    scaled_weights = {
        name: max(round(weight * _WEIGHT_UNIT), int(weight > 0))
        for name, weight in config.weights[depth].items()
    }
    return _lookup_with_default(
        scaled_weights,
        _WEIGHT_UNIT,
        concat_ws("/", *LEVELS[: depth + 1]),
        col(LEVELS[depth]),
    ).cast(_EXACT_DECIMAL_TYPE)


def _allocate_sibling_budgets(nodes: DataFrame, depth: int) -> DataFrame:
    """Split each parent's ``offered`` tokens among its children by ``weight``, redistributing any over ``capacity``.

    Children saturate in ascending order of capacity / weight. A child is exhausted if its share of the remaining
    budget reaches its capacity. The other budgets come from floored cumulative shares, so rounding loses no tokens.
    """
    sibling_window = Window.partitionBy(*(LEVELS[:depth] or ["offered"]))
    ordered_window = sibling_window.orderBy(
        expr("double(capacity) / double(weight)"), LEVELS[depth]
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        col("offered") - F.sum("capacity").over(running_window) + col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    uncapped_weight = F.sum(expr("if(exhausted, 0, weight)"))
    share_expr = "div(spare * weight_so_far, all_weight) - div(spare * (weight_so_far - weight), all_weight)"
    return (
        nodes.withColumn(
            "exhausted",
            col("capacity") * remaining_weight <= remaining_budget * col("weight"),
        )
        .withColumns(
            {
                "spare": col("offered")
                - F.sum(expr("if(exhausted, capacity, 0)")).over(sibling_window),
                "weight_so_far": uncapped_weight.over(running_window),
                "all_weight": uncapped_weight.over(sibling_window),
            }
        )
        .selectExpr(
            *LEVELS[: depth + 1], f"if(exhausted, capacity, {share_expr}) AS budget"
        )
    )


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``LEVELS`` columns and ``available`` token count.

    A node retains its full share as long as its subtree can supply it. A leaf's shortfall is therefore redistributed
    to its siblings first, and only the remainder to its parent's siblings. Budgets sum to the configured total, capped
    at what ``max_epochs`` epochs can supply.
    """
    is_included = (
        least(*(_get_node_weight(config, depth) for depth in range(len(LEVELS)))) > 0
    )
    capacity = F.sum(when(is_included, col("available") * config.max_epochs)).alias(
        "capacity"
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            (leaves.agg(F.sum("available")).first()[0] or 0) * config.corpus_share
        )
    budgets = None
    for depth in range(len(LEVELS)):
        nodes = (
            leaves.groupBy(*LEVELS[: depth + 1]).agg(capacity).filter("capacity > 0")
        )
        if budgets is None:
            nodes = nodes.withColumn("offered", lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(
                budgets.withColumnRenamed("budget", "offered"), list(LEVELS[:depth])
            )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", _get_node_weight(config, depth)), depth
        )
    return leaves.join(budgets, list(LEVELS), "left").fillna(0, "budget")


def _sampling_key(seed: int, epoch_col: str) -> Column:
    """Return a seeded, non-negative hash that orders documents within an epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), col(epoch_col).cast("long"), "identity"), 1
    )


def _find_cutoff_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's group where cumulative ``tokens`` reach ``needed``, with the tokens still needed from it."""
    running_window = (
        Window.partitionBy(*LEVELS)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_tokens = (
        col("needed") - F.sum("tokens").over(running_window) + col("tokens")
    )
    return (
        groups.withColumn("needed", remaining_tokens)
        .filter("needed BETWEEN 1 AND tokens")
        .drop("tokens")
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Return the sampling key of the last document to include for each leaf with a partial epoch.

    A leaf's n keys are bucketed into about sqrt(n) ranges. One cumulative sum finds the range containing the cutoff
    and a second finds the document within it, so no task sorts more than about sqrt(n) rows per leaf.
    """
    partial_leaves = leaves.filter("needed > 0").selectExpr(
        *LEVELS,
        "epochs",
        "needed",
        f"div({2**63 - 1}L, ceil(sqrt(documents))) AS width",
    )
    keyed_docs = join_salted(doc_sizes, partial_leaves, LEVELS).withColumn(
        "draw", _sampling_key(seed, "epochs")
    )
    keyed_docs = keyed_docs.withColumn("range", expr("div(draw, width)"))
    token_sum = F.sum("tokens").alias("tokens")
    cutoff_ranges = materialize(
        _find_cutoff_groups(
            keyed_docs.groupBy(*LEVELS, "needed", "range").agg(token_sum), "range"
        )
    )
    cutoff_candidates = keyed_docs.drop("needed").join(
        cutoff_ranges, [*LEVELS, "range"]
    )
    cutoffs = _find_cutoff_groups(
        cutoff_candidates.groupBy(*LEVELS, "needed", "draw").agg(token_sum), "draw"
    )
    return cutoffs.select(*LEVELS, col("draw").alias("last_draw"))


def mix_sources(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, 0-based ``epoch`` and sampling key ``draw``.

    Each leaf contributes as many full epochs as fit its budget, then the shortest prefix of the next epoch's seeded
    order that meets it, so it overshoots by less than one document. Sort by ``epoch`` and ``draw`` to get that order.

    ``token_count`` is the document size and defaults to the word count. Null and negative sizes are treated as 0, and
    leaves of size 0 are skipped. A null language or source is treated as ``unknown``. Rows with the same id, or with a
    null id and the same size, share a sampling key and are sampled together. The added columns overwrite existing
    columns of the same name. The result is independent of partitioning, and empty input produces empty output.
    """
    size = greatest(
        (word_count("text") if token_count is None else token_count).cast("long"),
        lit(0),
    )
    identity = when(isnull("doc_id"), xxhash64(size)).otherwise(xxhash64("doc_id"))
    wrapped_docs = wrap_rows(
        documents, **_build_leaf_columns(config), identity=identity, tokens=size
    )
    doc_sizes = materialize(wrapped_docs.drop("row"))
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.sum("tokens").alias("available"), count("*").alias("documents")
    )
    leaf_budgets = allocate_budgets(materialize(leaves), config).filter("budget > 0")
    leaf_budgets = materialize(
        leaf_budgets.selectExpr(
            "*", "div(budget, available) AS epochs", "budget % available AS needed"
        )
    )
    sampling_plan = leaf_budgets.join(
        _find_sampling_cutoffs(doc_sizes, leaf_budgets, config.seed),
        list(LEVELS),
        "left",
    )
    sampling_plan = materialize(sampling_plan.select(*LEVELS, "epochs", "last_draw"))

    num_repeats = col("epochs") + when(
        _sampling_key(config.seed, "epochs") <= col("last_draw"), 1
    ).otherwise(0)
    repeated_docs = join_salted(
        wrapped_docs, sampling_plan, LEVELS, sampled=doc_sizes, dealt_by=["identity"]
    ).select(
        "row",
        "domain",
        "identity",
        posexplode(array_repeat(lit(0), num_repeats.cast("int"))).alias(
            "epoch", "unused"
        ),
    )
    return unwrap_rows(
        repeated_docs.withColumn("draw", _sampling_key(config.seed, "epoch")),
        "domain",
        "epoch",
        "draw",
    )
