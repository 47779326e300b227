"""Test the filter interaction audit against a brute-force run of every filter permutation."""

import random
from itertools import compress, permutations
from math import factorial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rinkline.llm import queries
from rinkline.llm.filter_audit import (
    audit_filters,
    shapley_weights,
    flag_exact_duplicates,
)
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    table,
    words,
)


def brute_force_audit(
    docs: list[tuple[str, set[str], bool]], letters: str
) -> list[tuple]:
    """Apply every filter permutation to documents given as (group, letters of failed filters, is tagged)."""
    rows = []
    for group in {doc[0] for doc in docs}:
        group_docs, steps = [doc for doc in docs if doc[0] == group], []
        for order in permutations(letters):
            remaining = group_docs
            for step, letter in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if letter in doc[1]], [
                    doc for doc in remaining if letter not in doc[1]
                ]
                n_failed = sum(letter in doc[1] for doc in group_docs)
                n_exclusive = sum(doc[1] == {letter} for doc in group_docs)
                counts = (
                    len(remaining),
                    len(removed),
                    n_failed - len(removed),
                    n_exclusive,
                    sum(doc[2] for doc in removed),
                )
                steps.append((letter, group, "".join(order), step, *counts))
        shapley_totals = {
            letter: sum(step[5] for step in steps if step[0] == letter)
            for letter in letters
        }
        rows += [(*step[1:], shapley_totals[step[0]]) for step in steps]
    return sorted(rows)


@pytest.mark.parametrize("filters", range(1, 8))
def test_least_squares_weights_match_shapley_formula(filters):
    for filter_index, weights in enumerate(shapley_weights(filters)):
        for coalition in range(1, 1 << filters):
            is_member = coalition >> filter_index & 1
            n_others = coalition.bit_count() - is_member
            assert weights[coalition] == (2 * is_member - 1) * factorial(
                n_others
            ) * factorial(filters - 1 - n_others)


@pytest.mark.parametrize("letters", ["X", "ba", "PQRS"])
def test_audit_counts_match_brute_force(spark, letters):
    rng = random.Random(1)
    outcomes = [True, False, False, None]
    rows = [
        (rng.choice(["en", "en", "", None]), *rng.choices(outcomes, k=len(letters) + 1))
        for _ in range(200)
    ]
    rows += [("clean", True, *[False] * len(letters))] * 2
    docs_df = table(
        spark,
        rows,
        f"part string, step boolean, {', '.join(f'{letter} boolean' for letter in letters)}",
    )
    audit_df = audit_filters(
        docs_df,
        {letter: F.col(letter) for letter in letters},
        F.col("part"),
        {"good": F.col("step")},
    )
    reference_docs = [
        (group or "", set(compress(letters, failure_flags)), bool(is_good))
        for group, is_good, *failure_flags in rows
    ]
    assert collect_sorted(audit_df) == brute_force_audit(reference_docs, letters)


def test_empty_input_returns_no_rows_and_invalid_filter_names_raise(spark):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert (
        collect_sorted(audit_filters(docs_df, {"A": F.isnull("text")}, F.lit("all")))
        == []
    )
    for filter_names in ([], ["too long"], "ABCDEFGH"):
        with pytest.raises(ValueError, match="single character"):
            audit_filters(
                docs_df, dict.fromkeys(filter_names, F.lit(True)), F.lit("all")
            )


def test_flags_duplicate_only_when_same_text_has_smaller_id(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, None),
        (4, ""),
        (5, "A"),
        (None, "a"),
        (None, "c"),
        (6, "c"),
    ]
    flagged_df = flag_exact_duplicates(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "doc_id",
        F.col("text"),
        text=F.col("text"),
    )
    assert flagged_df.count() == len(rows)
    assert collect_sorted(flagged_df.filter("is_copy")) == [
        (2, "a", True),
        (4, "", True),
    ]


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    unique_words = [f"w{i}" for i in range(100)]
    # Texts on either side of each threshold, and one very long text.
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words),
        "\x0b".join(unique_words),
        " ".join(unique_words),
        " ".join(unique_words[:99]),
    ]
    texts += [
        " ".join(unique_words[:n_distinct] + ["w0"] * (100 - n_distinct))
        for n_distinct in (79, 80)
    ]
    texts += [
        "A" + "👩" * 9,
        "A" + "👩" * 8,
        "É" * 5,
        "50% off",
        "a|b",
        " ".join(words(rng, 200_000)),
    ]
    texts += rng.choices(texts, k=30)
    tables = {
        "documents": pa.table(
            {"doc_id": range(len(texts)), "text": texts, "words": texts}
        ).append_column("lang", [rng.choices(["en", "de", "", None], k=len(texts))]),
        "labels": pa.table(
            {"doc_id": [*range(-3, 40), 7]}
            | {name: rng.choices([0, 1, None], k=44) for name in ("quality", "toxic")}
        ),
    }
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
            connection.register(name, arrow_table)
        expected = connection.sql(queries.FILTER_INTERACTIONS_SQL).fetchall()
    assert len(expected) == 3 * 120 * 5
    assert collect_sorted(queries.filter_interactions(spark, str(tmp_path))) == sorted(
        expected
    )
