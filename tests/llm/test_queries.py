"""Test the queries and the pipeline with production settings on sample and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rinkline.llm import queries
from rinkline.sources.storage import create_local_dataframe, stage
from tests.llm import test_jaccard_join, test_nn_descent, test_token_store, test_warc
from tests.llm.made_up import build_tiktoken_encoding, collect_sorted, table, words

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES = (
    corpus_pipeline.run,
    queries.near_duplicate_embeddings,
    queries.near_duplicate_documents,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.source_mixture,
    queries.stored_token_ids,
    queries.archived_page_records,
    queries.bpe_round_trip,
    queries.document_languages,
    queries.filter_interactions,
    queries.whitened_embeddings,
)


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: collect_sorted(query_fn(spark, str(data_dir))), query
            )
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def inputs(samples):
    return {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet") for name in TABLES
    }


@pytest.fixture(scope="module")
def texts(inputs):
    return {
        row["doc_id"]: row["text"]
        for row in inputs["documents"].sort_by("doc_id").to_pylist()
    }


@pytest.fixture(scope="module")
def result(spark, samples):
    futures = run_all_queries(spark, samples / "sf0.001")
    return lambda query: futures[query].result()


def test_queries_return_no_rows_for_empty_tables(spark, inputs, tmp_path):
    for name, arrow_table in inputs.items():
        pq.write_table(arrow_table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert [
        future.result() for future in run_all_queries(spark, tmp_path).values()
    ] == [[]] * len(QUERIES)


def test_near_duplicates_match_brute_force(result, inputs, texts):
    assert result(
        queries.near_duplicate_documents
    ) == test_jaccard_join.brute_force_deduplicate(texts)
    expected = test_nn_descent.brute_force(
        [tuple(row.values()) for row in inputs["embeddings"].to_pylist()]
    )
    assert [row[:4] for row in result(queries.near_duplicate_embeddings)] == expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
    ],
    ids=["nearest", "filters"],
)
def test_query_matches_reference_sql(result, inputs, query, sql):
    with duckdb.connect() as connection:
        for name, arrow_table in inputs.items():
            connection.register(name, arrow_table)
        assert result(query) == sorted(connection.sql(sql).fetchall())


def test_whitened_embeddings_have_identity_covariance(result, inputs):
    whitened = np.array(
        [row[4] for row in result(queries.whitened_embeddings)]
    ).reshape(len(inputs["embeddings"]), 16)
    assert np.cov(np.unique(whitened, axis=0).T, ddof=0) == pytest.approx(
        np.eye(16), abs=1e-10
    )


def test_archived_pages_have_expected_warc_metadata(result, inputs):
    pages = {row["page_id"]: row["html"] for row in inputs["pages"].to_pylist()}
    assert [
        row[:5] for row in result(queries.archived_page_records)
    ] == test_warc.get_warc_metadata(pages)


def test_url_verdicts_match_brute_force(result, inputs):
    """The sample pages have no cross-host links, so each host's score depends only on its seed."""
    rules = {
        "com/": "allow",
        "example.com/en/": "block",
        "www.example.com/en/": "allow",
    }
    rules, rule_matches = rules | dict.fromkeys(["net/es/", "net/fr/"], "block"), []
    for page in inputs["pages"].sort_by("page_id").to_pylist():
        host, path = urlsplit(page["url"]).netloc.lower(), urlsplit(page["url"]).path
        matching_rules = (
            rule
            for rule in rules
            if re.match(rf"([^/]*\.)?{re.escape(rule)}", host + path)
        )
        rule_matches.append(
            (page["page_id"], host, path, max(matching_rules, key=len, default=None))
        )

    def get_host_verdict(host: str) -> str:
        is_mostly_blocked = (
            np.mean(
                [rules.get(row[3]) == "block" for row in rule_matches if row[1] == host]
            )
            > 0.5
        )
        return (
            "block"
            if is_mostly_blocked
            or set(re.split("[^a-z]", host)) & set(queries.BLOCKED_WORDS)
            else "allow"
        )

    expected = [
        (*row, rules.get(row[3]) or get_host_verdict(row[1])) for row in rule_matches
    ]
    assert [row[:5] for row in result(queries.url_verdicts)] == expected
    assert {row[4] for row in expected} == {"allow", "block"}


def test_token_digests(result, texts, vocabulary):
    stored_rows = test_token_store.read_stored_rows(texts.items(), queries.EOS_ID)
    assert result(queries.stored_token_ids) == [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stored_rows
    ]
    encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert result(queries.bpe_round_trip) == expected


def test_language_id_accuracy_on_held_out_documents(result, inputs):
    labels = {row["doc_id"]: row["lang"] for row in inputs["documents"].to_pylist()}
    predictions = result(queries.document_languages)
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _, _ in predictions
                if is_held_out
            ]
        )
        >= 0.95
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_mixture_token_count_matches_corpus(result, texts):
    mixture_rows = result(queries.source_mixture)
    assert sum(row[-1] for row in mixture_rows) == pytest.approx(
        sum(len(text.split()) for text in texts.values()), abs=40
    )
    assert max(Counter(row[0] for row in mixture_rows).values()) == 2


def budgets_by_bisection(
    capacities: dict[tuple, int], total_budget: float, depth: int = 0
) -> dict[tuple, float]:
    """Recursively allocate a node's token budget to its children by bisecting on tokens per unit weight."""
    if depth == len(queries.MIX_LEVELS):
        return dict.fromkeys(capacities, total_budget)
    level = queries.MIX_LEVELS[depth]
    low = 0
    high = 1e12
    budgets = {}
    weights = {
        path[depth]: level.weights.get(path[depth], level.default)
        for path in capacities
    }
    children = {
        name: {
            path: capacity
            for path, capacity in capacities.items()
            if path[depth] == name
        }
        for name in weights
    }
    for _ in range(200):
        rate = (low + high) / 2
        allocations = {
            name: min(sum(child_capacities.values()), rate * weights[name])
            for name, child_capacities in children.items()
        }
        low, high = (
            (rate, high) if sum(allocations.values()) < total_budget else (low, rate)
        )
    for name, child_capacities in children.items():
        budgets |= budgets_by_bisection(child_capacities, allocations[name], depth + 1)
    return budgets


def compute_leaves_and_budgets(
    docs: list[dict], fraction: float, epochs: int
) -> tuple[dict[int, tuple], dict[tuple, float]]:
    domain_by_source = {
        source: domain
        for domain, sources in queries.DOMAIN_SOURCES.items()
        for source in sources
    }
    capacities = Counter()
    leaves = {
        doc["doc_id"]: (
            domain_by_source.get(doc["source"], "web"),
            doc["lang"],
            doc["source"],
        )
        for doc in docs
    }
    for doc in docs:
        capacities[leaves[doc["doc_id"]]] += epochs * len(doc["text"].split())
    return leaves, budgets_by_bisection(
        capacities, fraction * capacities.total() / epochs
    )


def test_mixture_matches_brute_force(spark, result, inputs, texts):
    (leaves, budgets), used_tokens, expected = (
        compute_leaves_and_budgets(inputs["documents"].to_pylist(), 1.0, 2),
        Counter(),
        [],
    )
    candidates_df = create_local_dataframe(
        spark,
        [(epoch, doc_id) for epoch in (0, 1) for doc_id in texts],
        "epoch int, doc_id long",
    )
    for epoch, _, doc_id in collect_sorted(
        candidates_df.selectExpr("epoch", "xxhash64(0, epoch, doc_id) >>> 11", "doc_id")
    ):
        leaf = leaves[doc_id]
        length = len(texts[doc_id].split())
        if (remaining_tokens := int(budgets[leaf] + 0.500001) - used_tokens[leaf]) > 0:
            expected.append(
                (
                    doc_id,
                    *leaf,
                    epoch,
                    used_tokens[leaf],
                    length,
                    min(length, remaining_tokens),
                )
            )
            used_tokens[leaf] += length
    assert result(queries.source_mixture) == sorted(expected)


def test_mixing_stage_is_within_half_a_document_of_each_budget(
    spark, samples, inputs, texts
):
    leaves, budgets = compute_leaves_and_budgets(
        inputs["documents"].to_pylist(), corpus_pipeline.MIX_FRACTION, 1
    )
    docs_df = queries.read_table(spark, str(samples / "sf0.001"), "documents")
    selected_ids = {
        row.doc_id for row in corpus_pipeline.mix_sources(spark, docs_df, "").collect()
    }
    for leaf, budget in budgets.items():
        lengths = {
            doc_id: len(text.split())
            for doc_id, text in texts.items()
            if leaves[doc_id] == leaf
        }
        assert (
            abs(
                sum(lengths[doc_id] for doc_id in selected_ids & lengths.keys())
                - budget
            )
            <= max(lengths.values()) / 2 + 1
        )


def test_pipeline_tokenizes_retained_documents(result, texts, vocabulary):
    encoding = build_tiktoken_encoding(vocabulary)
    rows = result(corpus_pipeline.run)
    cluster_ids = {row[0]: row[1] for row in result(queries.near_duplicate_documents)}
    assert (
        len(texts) / 2
        < len(rows)
        == len({cluster_ids[row[0]] for row in rows})
        < len(set(cluster_ids.values()))
    )
    assert all(
        token_ids == encoding.encode_ordinary(texts[doc_id])
        for doc_id, _, token_ids, _ in rows
    )


def test_chained_stages_handle_edge_case_rows(spark):
    rng = random.Random(1)
    alphabets = {"en": "abcdefgh", "de": "stuvwxyz"}
    clean_rows = [
        (doc_id, " ".join(words(rng, 40, alphabets[lang])), lang, "src0")
        for doc_id, lang in enumerate(["en", "de"] * 30)
    ]
    clean_rows += [
        (60, " ".join(words(rng, 40, alphabets["en"])), None, None),
        (61, "ab cd " * 200, "en", "src1"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (70, clean_rows[1][1], "de", "src2"),
        (71, clean_rows[2][1] + " abc", "en", None),
        (None, *clean_rows[3][1:]),
    ]
    non_alpha_rows = [
        (80, None, "en", "src0"),
        (81, "", None, None),
        (82, "404 " * 100_000, "de", "src0"),
    ]
    docs_df = table(
        spark,
        clean_rows + duplicate_rows + non_alpha_rows,
        "doc_id long, text string, lang string, source string",
    )
    input_columns, ids_by_stage = docs_df.columns, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, ""), name)
        ids_by_stage.append([row[0] for row in collect_sorted(docs_df)])
    assert ids_by_stage[0] == [0, *range(62), 70, 71, None]
    assert ids_by_stage[1] == list(range(62))
    assert 45 < len(ids_by_stage[2]) < 62
    assert ids_by_stage[3] == ids_by_stage[2]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_duplicates", [0, 1, 2, 3, 4]),
        ("mixing", [3, 3, 4]),
        ("bpe", [0, 1, 2, 3, 3, 4, None]),
    ],
)
def test_individual_stages_handle_null_empty_very_long_and_duplicate_texts(
    spark, name, expected
):
    rows = [
        (0, None, None, None),
        (1, "", "en", "src0"),
        (2, " \n", "en", None),
        *[(3, "a few words", None, None)] * 2,
    ]
    rows += [
        (4, " ".join(words(random.Random(1), 100_000)), "en", "src0"),
        (None, "no id", "en", "src0"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string, source string")
    assert [
        row[0]
        for row in collect_sorted(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
        )
    ] == expected
