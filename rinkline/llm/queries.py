"""Queries that run each operator on a full table with production settings.

Each query takes a Spark session and a directory containing `documents.parquet` (doc_id, text, lang, source),
`labels.parquet` (doc_id, quality, toxic), `pages.parquet` (page_id, url, html), `embeddings.parquet` (vec_id,
embedding, label) or `conversations.parquet` (conv_id, turn, role, text). Where the result can be expressed in plain
SQL, an equivalent DuckDB statement follows the query as an independent reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.llm import bpe, language_id
from rinkline.llm.batches import to_little_endian_bytes
from rinkline.llm.chat_format import format_chats, compute_digests
from rinkline.llm.filter_audit import audit_filters, flag_exact_duplicates
from rinkline.llm.jaccard_join import jaccard_join
from rinkline.llm.mixing import MixLevel, sample_mixture, word_count
from rinkline.llm.nn_descent import near_duplicates
from rinkline.llm.token_counts import apply_edits, build_trees
from rinkline.llm.token_store import read_tokens, write_tokens
from rinkline.llm.top_k import quantize, top_k
from rinkline.llm.url_filter import Rule, filter_urls
from rinkline.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from rinkline.llm.warc import resolve_archived_pages, read_warc, write_warc
from rinkline.llm.whitening import Whitening
from rinkline.sources.storage import create_scratch_folder, stage

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# A hostname containing any of these words is a seed for distrust propagation.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Sources for each curated domain. All other sources default to `web`.
DOMAIN_SOURCES = {
    "books": ("src1", "src2"),
    "news": ("src3", "src4", "src5", "src6"),
    "forums": ("src7", "src8", "src9"),
}
MIX_LEVELS = (
    MixLevel("domain", {"web": 0.5, "news": 0.2, "books": 0.2, "forums": 0.1}),
    MixLevel("lang", {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.05),
    MixLevel("source"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Failure condition for each audited filter: too short, repetitive, too much uppercase, markup symbols, or duplicate.
FAILURE_CONDITIONS = {
    "A": "words < 100",
    "B": "100L * distinct_words < 80L * words",
    "C": "100L * capitals > 10L * characters",
    "D": "has_symbol",
    "E": "is_copy",
}

# Embeddings are quantized to an integer grid before whitening, with this many steps per unit and this origin.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
WHITENED_COMPONENTS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from language ID training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def mix_by_domain(
    docs_df: DataFrame, share: float, max_epochs: float, token_column: str | None = None
) -> DataFrame:
    """Sample `share` of the corpus to the `MIX_LEVELS` weights, measured by `token_column` or else by word count."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    token_count = (F.col(token_column) if token_column else word_count()).alias(
        "tokens"
    )
    tagged_df = docs_df.select(
        "doc_id",
        token_count,
        "lang",
        "source",
        F.coalesce(*domain_cases, F.lit("web")).alias("domain"),
    )
    return sample_mixture(
        tagged_df, MIX_LEVELS, F.col("tokens"), share=share, max_epochs=max_epochs
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 over word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the trust and distrust propagated to its host."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_WORDS)


def token_counts_with_edits(
    docs_df: DataFrame, edits: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after `edits`, and the number of characters re-encoded."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return apply_edits(build_trees(docs_df, vocabulary), vocabulary, edits).selectExpr(
        "doc_id",
        "n_tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "cast(char_sums[1] AS long) AS n_chars_edited",
        "encoded_chars AS reencoded_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for each vector whose ID is divisible by 50."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * coalesce(x, 0)::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def source_mixture(
    spark: SparkSession, data_dir: str, token_column: str | None = None
) -> DataFrame:
    """Sample a corpus-sized mixture weighted by domain, language and source, using each document at most twice."""
    mixture_df = mix_by_domain(
        read_table(spark, data_dir, "documents"),
        share=1.0,
        max_epochs=2,
        token_column=token_column,
    )
    level_columns = (
        F.col("path")[depth].alias(level.column)
        for depth, level in enumerate(MIX_LEVELS)
    )
    return mixture_df.select(
        "doc_id", *level_columns, "epoch", "position", "n_tokens", "tokens_taken"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Round-trip all documents through a token store and return each one's token offset, length and checksum."""
    store_dir = output_dir or create_scratch_folder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_ID,
    )
    return read_tokens(spark, store_dir, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def archived_page_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC files and return a summary of each page's record."""
    warc_dir = output_dir or create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return resolve_archived_pages(read_warc(spark, warc_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded bytes."""
    vocabulary = Vocabulary.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(to_little_endian_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 80% of the documents and predict the language of every document."""
    docs_df = read_table(spark, data_dir, "documents")
    prediction = language_id.predict_language(
        spark, language_id.train(docs_df.filter(~is_held_out()))
    )
    predictions_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and link count, at cosine similarity 0.98 within its label."""
    return near_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, label_column="label"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and removed documents per language, ordering of the five `FAILURE_CONDITIONS`, and step.

    Also counts the good and toxic documents removed. A document is good or toxic if any of its labels marks it so.
    Null text is treated as empty, and text is never truncated.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    metrics_df = flag_exact_duplicates(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "lang", "text", words.alias("words")
        ),
        "doc_id",
        text,
        lang=F.col("lang"),
        words=F.size("words"),
        distinct_words=F.size(F.array_distinct("words")),
        capitals=F.regexp_count(text, F.lit("[A-Z]")),
        characters=F.length(text),
        has_symbol=text.rlike("[#$%&*|]"),
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    failure_exprs = {
        filter_id: F.expr(condition)
        for filter_id, condition in FAILURE_CONDITIONS.items()
    }
    tags = {name: F.col(name) for name in ("good", "toxic")}
    return audit_filters(
        metrics_df.join(labels, "doc_id", "left"), failure_exprs, F.col("lang"), tags
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), kinds AS (
    SELECT part, failed, good, toxic, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), steps AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])][1], 6) AS leaves_at
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           sum(if(leaves_at > step, n, 0))::BIGINT AS kept,
           sum(if(leaves_at = step, n, 0))::BIGINT AS removed,
           sum(if(leaves_at < step AND contains(failed, letter), n, 0))::BIGINT AS redundant,
           sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(leaves_at = step AND good, n, 0))::BIGINT AS good_lost,
           sum(if(leaves_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a whitening on the distinct quantized embeddings and return one row per finite vector and top component.

    Vectors with a value too large for the 64-bit integer grid are treated as non-finite. Duplicate rows are preserved.
    """
    grid_point = F.transform(
        "embedding", lambda x: F.floor(GRID_STEPS * x.cast("double")) + GRID_ORIGIN
    )
    is_in_range = F.forall(
        "embedding", lambda x: F.abs(GRID_STEPS * x.cast("double")) < 2.0**62
    )
    points_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_in_range)
        .select("vec_id", grid_point.alias("point"))
    )
    distinct_df = stage(points_df.select("point").distinct(), "distinct-points")
    whitening = Whitening.fit(distinct_df, WHITENED_COMPONENTS, "point")
    deviation = whitening.spread.scaled_deviation("point")
    whitened = whitening.whitened(spark, "point")
    whitened_df = points_df.select(
        "vec_id", deviation.alias("deviation"), whitened.alias("coordinates")
    )
    # With a non-outer explode, Spark would insert a filter that computes each vector's projection a second time.
    whitened_df = whitened_df.select(
        "*", F.posexplode_outer("coordinates").alias("place", "whitened")
    ).filter("place IS NOT NULL")
    return whitened_df.select(
        *(
            "vec_id",
            F.expr("place + 1 AS component"),
            F.lit(whitening.spread.count).cast("long").alias("n"),
        ),
        *("deviation", "whitened"),
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(distinct_df, "point")).alias("identity_error"),
    )


def chat_digests(conversations_df: DataFrame) -> DataFrame:
    """Format each conversation and compute digests of the turns and loss-masked text recovered from the output."""
    return compute_digests(format_chats(conversations_df))
