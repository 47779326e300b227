import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rinkline.llm.mixing import (
    MixLevel,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from rinkline.sources.storage import create_local_dataframe
from tests.llm.made_up import collect_sorted, table

LEVELS = (
    MixLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 3}),
    MixLevel("source"),
)
AVAILABLE_TOKENS = {
    ("books", "de", "c"): 200,
    ("books", "en", "a"): 10,
    ("books", "en", "b"): 200,
    ("web", "en", "d"): 1000,
    ("spam", "en", "e"): 1000,
}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        pytest.param(400, 1, [50, 10, 140, 200], id="a sibling makes up the shortage"),
        pytest.param(720, 1, [150, 10, 200, 360], id="then the other language"),
        pytest.param(1000, 1, [200, 10, 200, 590], id="then the other domain"),
        pytest.param(9000, 1.5, [300, 15, 300, 1500], id="everything runs out"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    leaves_df = create_local_dataframe(
        spark, AVAILABLE_TOKENS.items(), "path array<string>, supply long"
    )
    assert [
        row[1]
        for row in collect_sorted(
            allocate_leaf_budgets(leaves_df, LEVELS, total, epochs).select(
                "path", "budget"
            )
        )
    ] == expected


def test_samples_exact_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 12 + ["rare", None]), rng.randint(1, 30))
        for doc_id in range(700)
    ]
    edge_case_rows = [
        (None, "hot", "a b"),
        (900, "hot", None),
        (901, "hot", " \n"),
        (902, "long", "word " * 100_000),
    ]
    text_rows = [(doc_id, source, " w" * length) for doc_id, source, length in rows]
    docs_df = table(
        spark,
        [*text_rows, *text_rows[:9], *edge_case_rows],
        "doc_id long, source string, text string",
    )
    mixture_df = sample_mixture(
        docs_df,
        [MixLevel("source", {"hot": 2})],
        word_count(),
        total=8000,
        max_epochs=5,
        seed=7,
    )

    candidates_df = create_local_dataframe(
        spark,
        [*rows, (902, "long", 100_000)],
        "doc_id long, source string, length long",
    )
    candidates_df = candidates_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(4)))
    )
    sampling_order_df = candidates_df.selectExpr(
        "epoch", "xxhash64(7, epoch, doc_id) >>> 11", "doc_id", "source", "length"
    )
    budgets = {"hot": 3200, "rare": 1600, None: 1600, "long": 1600}
    used_tokens = defaultdict(int)
    expected = []
    for epoch, _, doc_id, source, length in collect_sorted(sampling_order_df):
        if (remaining := budgets[source] - used_tokens[source]) > 0:
            expected.append(
                (
                    doc_id,
                    [source],
                    epoch,
                    used_tokens[source],
                    length,
                    min(length, remaining),
                )
            )
            used_tokens[source] += length
    actual = collect_sorted(mixture_df)
    assert actual == sorted(expected)
    assert sum(row[-1] for row in actual) == 8000
    assert max(row[2] for row in actual) >= 1


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixLevel("source", {"a": -1})
