import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rinkline.llm import jaccard_join as joining
from rinkline.llm.components import connected_components
from rinkline.llm.jaccard_join import jaccard_join
from rinkline.llm.shingles import Banding, shingle_sets, pairwise_jaccard
from rinkline.sources.storage import create_local_dataframe
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    collect_sorted,
    table,
    words,
)


def word_shingles(text):
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_deduplicate(texts: dict):
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    adjacency = {doc_id: set() for doc_id in texts}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    component_ids = find_connected_components(adjacency)
    return [
        (
            doc_id,
            component_ids[doc_id],
            len(adjacency[doc_id]),
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def mutate_text(rng, tokens, n_edits):
    tokens = list(tokens)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = words(rng, 1)[0] + "z"
    return tokens


def test_links_and_clusters_match_brute_force_across_tiles(spark):
    rng = random.Random(1)
    base, passage, long_text, chain = (
        words(rng, count) for count in (150, 60, 30_000, 300)
    )
    texts = [
        *(mutate_text(rng, base, rng.randint(0, 3)) for _ in range(90)),
        *(passage + words(rng, rng.randint(3, 40)) for _ in range(40)),
        *(chain[i : i + 100] for i in range(0, 200, 8)),
        long_text,
        mutate_text(rng, long_text, 200),
        long_text[:15_000] + words(rng, 15_000),
    ]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["Two  Words", "two words\n", "two words more"]
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    docs_df = table(spark, [*rows, *rows[:20], (None, texts[0])], DOCUMENTS_SCHEMA)
    assert collect_sorted(
        jaccard_join(docs_df, cell_documents=12)
    ) == brute_force_deduplicate(dict(rows))


def test_cluster_cores_loose_members_and_adjacent_cores_match_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 200)
    variant = base[:180] + words(rng, 20)
    edit_counts = [1] * 60 + [2] * 15 + [3, 4, 5] * 4
    texts = [
        " ".join(mutate_text(rng, text, count))
        for text in (base, variant, words(rng, 200))
        for count in edit_counts
    ]
    rows = list(enumerate(rng.sample(texts + texts[::9], len(texts) + len(texts[::9]))))
    assert collect_sorted(
        jaccard_join(table(spark, rows, DOCUMENTS_SCHEMA), cell_documents=7)
    ) == brute_force_deduplicate(dict(rows))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    verified_row_count = spark.sparkContext.accumulator(0)
    original_verify = joining._verify
    monkeypatch.setattr(
        joining,
        "_verify",
        lambda tile, *args: verified_row_count.add(len(tile))
        or original_verify(tile, *args),
    )
    rng = random.Random(6)
    base = words(rng, 150)
    rows = list(enumerate(" ".join(mutate_text(rng, base, 1)) for _ in range(2000)))
    rows.append((2000, " ".join(base + words(rng, 22))))
    actual = collect_sorted(
        jaccard_join(table(spark, rows, DOCUMENTS_SCHEMA), cell_documents=40)
    )
    assert actual == [(doc_id, 0, 2000, doc_id == 0) for doc_id in range(2001)]
    assert verified_row_count.value < 2100


def test_prunes_tiles_of_templated_texts_without_losing_links(spark, monkeypatch):
    verified_tile_count = spark.sparkContext.accumulator(0)
    original_verify = joining._verify
    monkeypatch.setattr(
        joining,
        "_verify",
        lambda *args: verified_tile_count.add(1) or original_verify(*args),
    )
    rng = random.Random(7)
    template = words(rng, 104)
    texts = [template + words(rng, 30) for _ in range(900)]
    # Add near-duplicates of some texts, the bare template, and a text whose Jaccard similarity to it is exactly 0.8.
    texts += [
        *(mutate_text(rng, text, 1) for text in texts[:900:100]),
        template,
        template + words(rng, 25),
    ]
    rows = list(enumerate(" ".join(text) for text in texts))
    actual = collect_sorted(
        jaccard_join(table(spark, rows, DOCUMENTS_SCHEMA), cell_documents=10)
    )
    assert actual == brute_force_deduplicate(dict(rows))
    assert sum(n_links for _, _, n_links, _ in actual) == 20
    assert verified_tile_count.value < 0.1 * (91 * 92 / 2)


def test_size_filter_prunes_candidates_before_verification(spark):
    size_ranges = [(10, 79), (10, 80), (50, 200), (125, 300), (126, 300)]
    cells = [
        (cell_id, cell_id, 1, joining.UNCROWDED, *sizes)
        for cell_id, sizes in enumerate(size_ranges)
    ]
    cells = create_local_dataframe(
        spark,
        cells,
        "first long, last long, parts long, kind int, smallest int, largest int",
    )
    candidates_df = cells.selectExpr(
        "struct(*) AS other",
        "100 AS size",
        f"{joining.LOOSE} AS kind",
        "9L AS first_cell",
    )
    assert collect_sorted(
        candidates_df.filter(
            joining._needs_verification(candidates_df["other"], 0.8)
        ).select("other.first")
    ) == [(1,), (2,), (3,)]


def test_pairwise_jaccard_is_exact_for_rare_and_common_shingles():
    rng = random.Random(2)
    base = words(rng, 2500)
    boundary_text = words(rng, 14)
    texts = [
        " ".join(text)
        for text in (
            boundary_text,
            boundary_text[:12],
            *(mutate_text(rng, base, 60) for _ in range(12)),
        )
    ]
    similarities = pairwise_jaccard(shingle_sets(pa.array(texts), 5))
    for a, b in combinations(range(len(texts)), 2):
        assert similarities[a, b] == len(
            word_shingles(texts[a]) & word_shingles(texts[b])
        ) / len(word_shingles(texts[a]) | word_shingles(texts[b]))
    assert similarities[0, 1] == 0.8


def test_banding_reaches_target_recall():
    assert Banding.for_recall(0.8, 0.99999, 256) == Banding(38, 6)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)
    banding = Banding.for_recall(0.8, 0.9, 128)
    unions = np.random.default_rng(3).integers(
        1 << 64, size=(4000, 100), dtype=np.uint64
    )
    left, right = (
        banding.hashes(list(sets), seed=0) for sets in (unions[:, :90], unions[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.015
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert (
        collect_sorted(
            connected_components(create_local_dataframe(spark, edges, "a long, b long"))
        )
        == expected
    )
