"""Audit overlap between document filters: removals per filter in every ordering, and Shapley attribution.

A coalition is a set of filters, encoded as a bitmask. Its value is the number of documents it removes.

1. One aggregation counts the documents in each part by the filters they fail, and a second turns those counts into
   the value of every coalition. Only the first aggregation scales with the number of documents.
2. The number of documents removed at a step of an ordering is the difference between two coalition values.
3. The Shapley values are the additive model that best fits the coalition values under the Shapley kernel and sums to
   the value of all filters (Charnes et al., 1988; Lundberg and Lee, 2017). Its normal equations are solved in exact
   rational arithmetic.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.sources.storage import stage

# Each part produces one row per ordering and step, which is 35,280 rows at this limit.
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    tags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter statistics with one row per `part`, `filter_order` and `step`, including zero counts.

    `failures` maps a single-character filter code to its failure condition.

    Within each part, `kept` counts the documents remaining after the step and `removed` those dropped by it.
    `redundant` counts documents that fail the step's filter but were dropped earlier, and `unique_fails` those that
    fail only this filter. `<tag>_lost` counts the removed documents matching each condition in `tags`. `shapley` is
    the filter's Shapley value multiplied by the number of orderings, which is always an integer.

    A null condition is treated as false and a null part as the empty string. Duplicate rows are all counted. Empty
    input gives empty output. Columns that no condition references are ignored, regardless of their names.
    """
    if not 0 < len(failures) <= MAX_FILTERS or any(len(code) != 1 for code in failures):
        raise ValueError(
            f"Name between 1 and {MAX_FILTERS} filters, each by a single character."
        )
    tags, full_mask = tags or {}, (1 << len(failures)) - 1

    def coalition_value(coalition: Column | int, metric_idx: int = 0) -> Column:
        return F.col("coalitions")[coalition][metric_idx]

    shapley_values = [
        sum(
            (
                weight * coalition_value(coalition)
                for coalition, weight in enumerate(weights)
                if weight
            ),
            F.lit(0),
        )
        for weights in shapley_weights(len(failures))
    ]
    removals = count_coalition_removals(
        docs, list(failures.values()), part, list(tags.values())
    )
    steps = removals.withColumn("shares", F.array(*shapley_values)).select(
        "*", F.inline(_permutation_steps(list(failures)))
    )
    prior_mask = F.col("before")
    filter_mask = F.expr("shiftleft(1, member)")

    def marginal_removals(metric_idx: int = 0) -> Column:
        return coalition_value(prior_mask + filter_mask, metric_idx) - coalition_value(
            prior_mask, metric_idx
        )

    return steps.select(
        *("part", "filter_order", "step"),
        (F.col("documents") - coalition_value(prior_mask + filter_mask)).alias("kept"),
        marginal_removals().alias("removed"),
        (coalition_value(filter_mask) - marginal_removals()).alias("redundant"),
        (coalition_value(full_mask) - coalition_value(full_mask - filter_mask)).alias(
            "unique_fails"
        ),
        *(
            marginal_removals(metric_idx).alias(f"{tag}_lost")
            for metric_idx, tag in enumerate(tags, 1)
        ),
        F.expr("shares[member] AS shapley"),
    )


def count_coalition_removals(
    docs: DataFrame, failures: Sequence[Column], part: Column, tags: Sequence[Column]
) -> DataFrame:
    """Count the `documents` in each `part` and how many each of the `coalitions` removes, in total and per tag."""
    failure_mask = sum(
        F.when(failure, 1 << bit).otherwise(0) for bit, failure in enumerate(failures)
    )
    mask_counts = docs.groupBy(F.coalesce(part.cast("string"), F.lit("")), failure_mask)
    mask_counts = mask_counts.agg(F.array(F.count("*"), *map(F.count_if, tags))).toDF(
        "part", "failed", "counts"
    )
    removed_sql = ", ".join(
        f"sum(if(failed & coalition > 0, counts[{i}], 0))" for i in range(len(tags) + 1)
    )
    return (
        mask_counts.selectExpr(
            "*", f"explode(sequence(0, {(1 << len(failures)) - 1})) AS coalition"
        )
        .groupBy("part", "coalition")
        .agg(
            F.expr("sum(counts[0]) AS documents"),
            F.expr(f"array({removed_sql}) AS removed"),
        )
        .groupBy("part", "documents")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalition, removed))).removed AS coalitions"
            )
        )
    )


def shapley_weights(num_filters: int) -> list[list[int]]:
    """Return the weight of each coalition value in each filter's Shapley value, scaled by the number of orderings.

    Only the right-hand side of the normal equations depends on the coalition values, and it does so linearly. The
    system is therefore solved once, with one right-hand side per coalition. The last unknown is the Lagrange
    multiplier of the efficiency constraint.
    """
    coalitions = range(1 << num_filters)
    members = range(num_filters)
    sizes = (coalition.bit_count() for coalition in coalitions)
    kernel = [
        (
            Fraction(num_filters - 1, comb(num_filters, k) * k * (num_filters - k))
            if 0 < k < num_filters
            else 0
        )
        for k in sizes
    ]
    equations = []
    for member in members:
        weights = [
            kernel[coalition] * (coalition >> member & 1) for coalition in coalitions
        ]
        gram_row = [
            sum(
                weights[coalition] for coalition in coalitions if coalition >> other & 1
            )
            for other in members
        ]
        equations.append([*gram_row, 1, *weights])
    equations.append(
        [1] * num_filters
        + [0]
        + [int(coalition == coalitions[-1]) for coalition in coalitions]
    )
    return [
        [int(weight * factorial(num_filters)) for weight in row]
        for row in _solve_linear_system(equations)[:num_filters]
    ]


def _solve_linear_system(equations: list[list[Fraction | int]]) -> list[list[Fraction]]:
    """Solve a square system, augmented with any number of right-hand sides, by Gauss-Jordan elimination."""
    rows = [list(map(Fraction, row)) for row in equations]
    for i in range(len(rows)):
        pivot_idx = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot_idx] = rows[pivot_idx], rows[i]
        pivot = [entry / rows[i][i] for entry in rows[i]]
        rows = [
            [
                entry - row[i] * pivot_entry
                for entry, pivot_entry in zip(row, pivot, strict=True)
            ]
            for row in rows
        ]
        rows[i] = pivot
    return [row[len(rows) :] for row in rows]


def _permutation_steps(filter_codes: Sequence[str]) -> Column:
    """Return every step of every ordering, with its filter's bit index (`member`) and prior coalition (`before`)."""
    orderings = F.lit(["".join(ordering) for ordering in permutations(filter_codes)])

    def build_steps(ordering: Column) -> Column:
        def filter_index(step: int) -> Column:
            return (
                F.instr(F.lit("".join(filter_codes)), F.substring(ordering, step, 1))
                - 1
            )

        steps, prior_mask = [], F.lit(0)
        for step in range(1, len(filter_codes) + 1):
            fields = {
                "filter_order": ordering,
                "step": F.lit(step),
                "member": filter_index(step),
                "before": prior_mask,
            }
            steps.append(
                F.struct(*(column.alias(name) for name, column in fields.items()))
            )
            prior_mask += F.call_function("shiftleft", F.lit(1), filter_index(step))
        return F.array(*steps)

    return F.flatten(F.transform(orderings, build_steps))


def flag_exact_duplicates(
    docs: DataFrame, id_column: str, text: Column, /, **extra_columns: Column
) -> DataFrame:
    """Return each row's `doc_id`, the `extra_columns` and `is_copy`, which is true if a smaller id has the same text.

    Null text is treated as empty. Texts are read once, and only their SHA-256 digests are shuffled. The join key
    includes the row's own id, so a large group of duplicates does not skew a single task. A row with a null id is
    never flagged and never causes another row to be flagged.
    """
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("_digest")
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    digests = stage(
        docs.select(F.col(id_column).alias("doc_id"), digest, *aliased_columns),
        "digests",
    )
    first_ids = digests.groupBy("_digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("_is_first")
    )
    is_copy = F.isnull("_is_first") & F.isnotnull("doc_id")
    return digests.join(first_ids, ["doc_id", "_digest"], "left").select(
        "doc_id", *extra_columns, is_copy.alias("is_copy")
    )
