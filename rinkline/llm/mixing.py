"""Sample a corpus to target mixture weights over a hierarchy of groups, such as domain, language and source.

A token budget is allocated top-down through the hierarchy. Each leaf group's documents are shuffled deterministically
for every epoch, and the prefix that fills the leaf's budget is selected. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkline.operators.skew import salted_lookup
from rinkline.sources.storage import stage


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a grouping `column` and the weights of its values relative to their siblings.

    Unlisted values get the `default` weight, as does null, which forms its own group. A weight of 0 excludes a group.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, value: Column) -> Column:
        """Return the weight of the group identified by `value`."""
        cases = (
            F.when(value == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


def word_count(text_column: str = "text") -> Column:
    """Count whitespace-separated words, as a length measure that needs no tokenizer."""
    return F.regexp_count(F.col(text_column).cast("string"), F.lit(r"\S+"))


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixLevel], total: float, max_epochs: float
) -> DataFrame:
    """Allocate `total` tokens across `leaves` (`path`, `supply`) and add a `budget` column.

    Each node is capped at the tokens its leaves can supply in `max_epochs`. Any shortfall is redistributed to its
    siblings by weight, and spills over to other branches only once all siblings are exhausted too. Excluded leaves are
    dropped.
    """
    weights = [level.weight(F.col("path")[depth]) for depth, level in enumerate(levels)]
    leaves = leaves.filter(reduce(and_, (weight > 0 for weight in weights)))
    sibling_window = Window.partitionBy("parent")
    max_rate = F.col("capacity") / F.col("weight")
    # Water-filling: for each node, assume the siblings that run out before it contribute their full capacity and the
    # rest split the remainder by weight. Each estimate is a lower bound on the true tokens-per-weight rate, and the
    # largest equals it.
    preceding_capacity = F.sum("capacity").over(
        sibling_window.orderBy(max_rate, "path")
    ) - F.col("capacity")
    rate_estimate = (F.col("pool") - preceding_capacity) / F.sum("weight").over(
        sibling_window.orderBy(max_rate.desc(), F.desc("path"))
    )
    budget = F.least("capacity", F.col("weight") * F.max("guess").over(sibling_window))

    parent_budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
        nodes = nodes.agg(
            F.sum(F.floor(F.col("supply") * max_epochs)).alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        nodes = (
            nodes.withColumn("pool", F.lit(float(total)))
            if parent_budgets is None
            else nodes.join(parent_budgets, "parent")
        )
        parent_budgets = (
            nodes.withColumn("guess", rate_estimate)
            .select("path", budget)
            .toDF("parent", "pool")
        )
    return leaves.join(
        parent_budgets.selectExpr(
            "parent AS path", "cast(round(pool) AS long) AS budget"
        ),
        "path",
    )


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    token_count: Column,
    *,
    total: int | None = None,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample `total` tokens (by default `share` of the corpus) according to the weights in `levels`.

    `token_count` gives each document's length. Returns one row per sampled occurrence of a document: `doc_id`, its
    leaf's `path`, the zero-based `epoch`, its `position` in the leaf's token stream, `n_tokens` and `tokens_taken`. The
    last two differ only for the document truncated by the leaf's budget. If the corpus cannot fill the budget within
    `max_epochs`, the whole corpus is returned for that many epochs.

    Documents with a null id or no tokens are never sampled, and rows are deduplicated by id. A document longer than its
    leaf's budget ends that leaf's stream. Empty input gives empty output. The result depends on `seed` but not on
    partitioning.
    """
    if not levels:
        raise ValueError("Name at least one level to mix by.")
    path = F.array(*(F.col(level.column).cast("string") for level in levels))
    doc_sizes = docs.select(
        F.col(id_column).alias("doc_id"),
        path.alias("path"),
        token_count.cast("long").alias("n_tokens"),
    )
    deduplicated = (
        doc_sizes.groupBy("doc_id")
        .agg(F.max(F.struct("n_tokens", "path")).alias("item"))
        .select("doc_id", "item.*")
    )
    valid_docs = stage(
        deduplicated.filter("doc_id IS NOT NULL AND n_tokens > 0"), "items"
    )
    leaves = valid_docs.groupBy("path").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
    )
    leaves = stage(leaves, "leaves")
    if total is None:
        total = share * (leaves.agg(F.sum("supply")).first()[0] or 0)
    budgets = stage(
        allocate_leaf_budgets(leaves, levels, total, max_epochs).filter("budget > 0"),
        "budgets",
    )
    return _take_up_to_budget(
        salted_lookup(valid_docs, budgets, ["path"], "doc_id", "inner"), seed
    )


def _take_up_to_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Select each leaf's documents in shuffled epoch order until its budget is filled.

    An epoch of n documents is split into sqrt(n) buckets (`stretch`). Running totals are computed within each bucket
    and across the bucket totals, so no task has to hold an entire leaf.
    """
    doc_epochs = docs.selectExpr(
        "*", "explode(sequence(0, cast((budget - 1) div supply AS int))) AS epoch"
    )
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), 11
    ) / float(1 << 53)
    doc_epochs = doc_epochs.withColumn("turn", sort_key).withColumn(
        "stretch", F.floor(F.col("turn") * F.sqrt("n_docs"))
    )
    bucket_keys = ["path", "epoch", "stretch"]
    bucket_totals = doc_epochs.groupBy(*bucket_keys).agg(
        F.sum("n_tokens").alias("length")
    )
    bucket_start = F.sum("length").over(
        Window.partitionBy("path").orderBy("epoch", "stretch")
    ) - F.col("length")
    candidates = doc_epochs.join(
        bucket_totals.select(*bucket_keys, bucket_start.alias("start")), bucket_keys
    ).filter("start < budget")
    offset_in_bucket = F.sum("n_tokens").over(
        Window.partitionBy(*bucket_keys).orderBy("turn", "doc_id")
    ) - F.col("n_tokens")
    selected = candidates.withColumn(
        "position", F.col("start") + offset_in_bucket
    ).filter("position < budget")
    return selected.selectExpr(
        "doc_id",
        "path",
        "epoch",
        "position",
        "n_tokens",
        "least(n_tokens, budget - position) AS tokens_taken",
    )
