"""Corpus preprocessing pipeline: language filtering, near-duplicate removal, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the input directory. All stages but the last return a
subset of their input rows unchanged, including any extra columns. No stage truncates text, regardless of length. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkline.llm import bpe, language_id
from rinkline.llm.jaccard_join import keep_cluster_representatives, jaccard_join
from rinkline.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    is_held_out,
    mix_by_domain,
    read_table,
)
from rinkline.llm.selecting import bloom_anti_join
from rinkline.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from rinkline.sources.storage import stage

# Fraction of words retained by mixing. The rest is dropped from the groups that most exceed their target weight.
MIX_FRACTION = 0.85


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is ambiguous (e.g. a tie between two languages).

    A null or incorrect `lang` does not cause a row to be dropped. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_identified(
        docs, language_id.train(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id are dropped. Null and blank texts are not treated as duplicates.
    """
    return keep_cluster_representatives(docs, jaccard_join(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by domain without replacement, excluding those with a null id or no words.

    The document that crosses a group's token budget is kept only if at least half of it fits, so each group is within
    half a document of its budget. A null language or source forms its own group. Rows that share an id are kept or
    dropped together.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    sampled_df = mix_by_domain(docs, MIX_FRACTION, max_epochs=1).filter(
        "2 * tokens_taken >= n_tokens"
    )
    excluded_ids = docs.select("doc_id").join(sampled_df, "doc_id", "left_anti")
    return bloom_anti_join(docs, stage(excluded_ids, "undrawn"), "doc_id")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `n_tokens`, `ids` and the SHA-256 of the decoded text.

    Null or empty text yields no token ids. Duplicate rows and rows with a null id each produce an output row.
    """
    vocabulary = Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    return bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "cast(size(ids) AS long) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
