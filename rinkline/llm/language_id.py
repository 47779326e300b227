"""Language identification by error-correcting output codes.

Each language is assigned a codeword of +1 and -1 bits. Each bit has a binary naive Bayes classifier over hashed byte
n-grams that separates the +1 languages from the -1 languages. The predicted language is the one whose codeword is
nearest to the classifiers' margins under loss-weighted decoding (Escalera et al., 2010), which weights each bit by its
accuracy on that language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkline.llm.batches import limit_arrow_batch_size, sanitize_text
from rinkline.sources.storage import stage

UNDETERMINED = "und"
# Maximum Hadamard code length. With more languages than this, random codewords of half this length are used.
MAX_CODE_BITS = 256
# Maximum number of languages whose n-gram counts a task or the driver holds in memory at a time.
LANGUAGES_AT_ONCE = 64
BUCKET_BITS = 16
# For n-grams of one to four bytes: the bit mask applied to a four-byte window, and an odd hash multiplier.
NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
NGRAM_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
WINDOWS_PER_CHUNK = 4096
# Weight of the all-language background added to each language's n-gram frequencies, so no single n-gram dominates.
SMOOTHING = 0.01
# Typical margin of a long monolingual text. A text of `HALF_CONFIDENCE_BYTES` bytes gets half of this margin.
CONFIDENT_MARGIN = 4.0
HALF_CONFIDENCE_BYTES = 8
# Inverse temperature of the softmax that converts decoding distances to scores.
SHARPNESS = 8.0
LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and per-bit reliability (languages x bits), and classifier weights (n-gram buckets x bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin for the full text."""
        total = np.zeros(self.weights.shape[1])
        count = HALF_CONFIDENCE_BYTES * len(NGRAM_MASKS)
        for buckets in _hash_ngrams(text):
            total += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / count

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Decode margins into per-language scores that sum to 1. The nearest codeword scores highest."""
        losses = np.logaddexp(0, -self.codewords * margins)
        distances = (losses * self.reliability).sum(axis=1) / self.reliability.sum(
            axis=1
        ).clip(1e-12)
        raw_scores = np.exp(SHARPNESS * (distances.min() - distances))
        return raw_scores / raw_scores.sum()


def codewords(n_languages: int) -> np.ndarray:
    """Generate one codeword per language. Any two differ in at least half of their bits, or about half if random.

    Uses an exhaustive code for up to six languages, and rows of a Hadamard matrix for up to `MAX_CODE_BITS`.
    """
    if n_languages <= 6:
        bits = (
            np.arange(1, 1 << max(n_languages - 1, 0))
            >> np.arange(n_languages)[:, None]
            & 1
        )
    elif n_languages > MAX_CODE_BITS:
        bits = np.random.default_rng(0).integers(
            2, size=(n_languages, MAX_CODE_BITS // 2)
        )
    else:
        order = max(32, 1 << (n_languages - 1).bit_length())
        rows = np.random.default_rng(0).permutation(order)[:n_languages]
        bits = np.bitwise_count(rows[:, None] & np.arange(order)) & 1
        bits = bits[:, bits.min(axis=0) < bits.max(axis=0)]
    return 2.0 * bits - 1


def train(
    docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model on all labelled rows whose text contains a letter. Rows are not deduplicated.

    Spark counts n-grams over the full texts, then measures each bit's accuracy per language. Only these aggregates are
    collected to the driver. Any number of languages is supported, including zero; each adds one codeword to the model.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")

    ngram_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    ngram_counts = ngram_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    ngram_counts = stage(ngram_counts.sortWithinPartitions("lang"), "grams")
    languages = sorted(
        lang for (lang,) in ngram_counts.select("lang").distinct().collect()
    )
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(
        partial(_iter_language_profiles, ngram_counts, languages), codebook
    )
    model = LanguageModel(languages, codebook, weights, np.ones_like(codebook))

    bit_hits = labelled.mapInArrow(
        partial(_evaluate_bit_classifiers, _broadcast_model(spark, model)),
        "lang string, hits array<boolean>",
    )
    hit_rates = bit_hits.selectExpr("lang", "posexplode(hits) AS (bit, hit)").groupBy(
        "lang", "bit"
    )
    hit_rates = hit_rates.agg(
        ((F.count_if("hit") + 1) / (F.count("*") + 2)).alias("rate")
    ).toArrow()
    return replace(
        model, reliability=_to_language_matrix(hit_rates, languages, codebook.shape[1])
    )


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text_column: str = "text",
    min_lead: float = 0.2,
) -> Column:
    """Return a struct column of `lang_pred`, its `score` from 0 to 1, and `ambiguous`, computed on the full text.

    A prediction is ambiguous if the top score exceeds the runner-up by less than `min_lead`. Ties are broken
    alphabetically. Null texts and texts without a letter get `und` with score 0 and are not ambiguous. The same applies
    to every text if the model has no languages.
    """
    limit_arrow_batch_size(spark)
    broadcast_model = _broadcast_model(spark, model)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(
            LanguageModel(**broadcast_model.value), min_lead, texts.to_pylist()
        )

    return F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean")(
        sanitize_text(text_column)
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose predicted language is neither undetermined nor ambiguous, preserving all columns.

    If the model has no languages, only texts without a letter are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_column).rlike(LETTER_PATTERN.pattern))
    prediction = predict_language(docs.sparkSession, model, text_column)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def _broadcast_model(spark: SparkSession, model: LanguageModel) -> Broadcast:
    return spark.sparkContext.broadcast(vars(model))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in a text, in chunks of bounded size."""
    data = f" {text.lower()}   ".encode()
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    for start in range(0, len(windows), WINDOWS_PER_CHUNK):
        ngrams = windows[start : start + WINDOWS_PER_CHUNK].copy() & NGRAM_MASKS
        yield ((ngrams * NGRAM_HASH_MULTIPLIERS) >> (32 - BUCKET_BITS)).ravel().astype(
            np.intp
        )


def _extract_examples(batch: pa.RecordBatch) -> list[tuple[str, str]]:
    return [
        (lang, text)
        for lang, text in zip(*batch.to_pydict().values(), strict=True)
        if LETTER_PATTERN.search(text)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language, flushing the least recently used language when the buffer is full."""

    def flush_counts(lang: str) -> pa.RecordBatch:
        counts = counts_by_lang.pop(lang)
        nonzero = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )

    counts_by_lang = {}
    for batch in batches:
        for lang, text in _extract_examples(batch):
            counts_by_lang[lang] = (
                counts_by_lang.pop(lang)
                if lang in counts_by_lang
                else np.zeros(1 << BUCKET_BITS, np.int64)
            )
            for buckets in _hash_ngrams(text):
                np.add.at(counts_by_lang[lang], buckets, 1)
            if len(counts_by_lang) > LANGUAGES_AT_ONCE:
                yield flush_counts(next(iter(counts_by_lang)))
    yield from map(flush_counts, list(counts_by_lang))


def _to_language_matrix(
    cells: pa.Table, languages: list[str], width: int
) -> np.ndarray:
    """Pivot a table of (language, column index, value) into a dense matrix with one row per language."""
    labels, column_indices, values = cells.columns
    matrix = np.zeros((len(languages), width))
    row_indices = pc.index_in(labels, pa.array(languages, labels.type))
    matrix[row_indices.to_numpy(), column_indices.to_numpy()] = values.to_numpy()
    return matrix


def _iter_language_profiles(
    grams: DataFrame, languages: list[str]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice into `languages` and the relative n-gram frequencies for each batch of languages."""
    for start in range(0, len(languages), LANGUAGES_AT_ONCE):
        lang_slice = slice(start, start + LANGUAGES_AT_ONCE)
        count_table = grams.filter(F.col("lang").isin(languages[lang_slice])).toArrow()
        counts = _to_language_matrix(
            count_table, languages[lang_slice], 1 << BUCKET_BITS
        )
        yield lang_slice, counts / counts.sum(axis=1, keepdims=True)


def _fit_bit_classifiers(
    iter_profiles: Callable[[], Iterator[tuple[slice, np.ndarray]]],
    codebook: np.ndarray,
) -> np.ndarray:
    """Fit each bit's n-gram log odds, scaled so their mean over a text is its margin. Languages have equal weight."""
    odds = np.zeros((codebook.shape[1], 1 << BUCKET_BITS))
    total_freq = 0
    mean_log_odds = np.zeros(codebook.shape)
    for lang_slice, frequencies in iter_profiles():
        odds += (codebook[lang_slice].T > 0) @ frequencies
        total_freq += frequencies.sum(axis=0)
    background = SMOOTHING * (total_freq / max(len(codebook), 1) + 1 / odds.shape[1])
    for pos_freq, pos_mask in zip(odds, codebook.T > 0, strict=True):
        pos_freq[:] = np.log(
            (pos_freq / pos_mask.sum() + background)
            / ((total_freq - pos_freq) / (~pos_mask).sum() + background)
        )
    for lang_slice, frequencies in iter_profiles():
        mean_log_odds[lang_slice] = frequencies @ odds.T

    weights = np.zeros(odds.T.shape, np.float32)
    for bit, (pos_mask, margins) in enumerate(
        zip(codebook.T > 0, mean_log_odds.T, strict=True)
    ):
        decision_boundary = (margins[pos_mask].min() + margins[~pos_mask].max()) / 2
        half_gap = max((margins[pos_mask].mean() - margins[~pos_mask].mean()) / 2, 1e-6)
        weights[:, bit] = CONFIDENT_MARGIN * (odds[bit] - decision_boundary) / half_gap
    return weights


def _evaluate_bit_classifiers(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    codeword_by_lang = dict(zip(model.languages, model.codewords, strict=True))
    for examples in map(_extract_examples, batches):
        languages = pa.array([lang for lang, _ in examples], pa.string())
        hits = [
            (model.margins(text) * codeword_by_lang[lang] > 0).tolist()
            for lang, text in examples
        ]
        yield pa.record_batch(
            {"lang": languages, "hits": pa.array(hits, pa.list_(pa.bool_()))}
        )


def _predict(model: LanguageModel, min_lead: float, texts: list[str]) -> pa.StructArray:
    predictions = []
    for text in texts:
        if model.languages and LETTER_PATTERN.search(text):
            scores = model.shares(model.margins(text))
            second_best, best = sorted([0.0, *scores.tolist()])[-2:]
            predictions.append(
                (model.languages[scores.argmax()], best, best - second_best < min_lead)
            )
        else:
            predictions.append((UNDETERMINED, 0.0, False))
    return pa.array(
        predictions,
        pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        ),
    )
