import random
from itertools import combinations

import numpy as np
import pytest

from rinkline.llm import language_id
from rinkline.llm.language_id import (
    LanguageModel,
    codewords,
    filter_identified,
    predict_language,
    train,
)
from tests.llm.made_up import collect_sorted, table, words

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def collect_predictions(docs_df, model):
    return collect_sorted(
        docs_df.select(
            "doc_id", predict_language(docs_df.sparkSession, model).alias("f")
        ).select("doc_id", "f.*")
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 33, 256])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codebook = codewords(n_languages)
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    reliable_model = LanguageModel(
        list("abcd"), codebook, np.zeros((1, 7)), np.ones_like(codebook)
    )
    assert all(
        reliable_model.shares(3 * codebook[2] * (1 - 2 * error_mask)).argmax() == 2
        for error_mask in np.eye(7)
    )
    flipped_bits = np.flatnonzero(codebook[2] != codebook[1])[:3]
    margins = 3 * codebook[2]
    reliability = np.ones_like(codebook)
    margins[flipped_bits] *= -1
    reliability[2, flipped_bits] = 0.05
    assert reliable_model.shares(margins).argmax() == 1
    assert (
        LanguageModel(list("abcd"), codebook, reliable_model.weights, reliability)
        .shares(margins)
        .argmax()
        == 2
    )


def test_held_out_accuracy_on_ten_synthetic_languages(spark):
    rng = random.Random(1)
    alphabets = {
        f"l{i}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzéñßжя", 14))
        for i in range(10)
    }
    rows = [
        (i, " ".join(words(rng, 25, alphabets[lang])), lang)
        for i, lang in enumerate(list(alphabets) * 40)
    ]
    docs_df = table(spark, rows, LABELLED_SCHEMA)
    predictions = collect_predictions(
        docs_df.filter("doc_id >= 300"), train(docs_df.filter("doc_id < 300"))
    )
    assert (
        np.mean([lang == rows[doc_id][2] for doc_id, lang, _, _ in predictions]) >= 0.98
    )


def test_edge_case_and_ambiguous_texts(spark):
    examples = [
        (1, "aba bab " * 50, "ab"),
        (2, "xyx yxy " * 50, "xy"),
        (3, "1234", "digits"),
        (4, "aba", None),
    ]
    model = train(
        table(spark, [*examples, examples[0], (None, None, "ab")], LABELLED_SCHEMA)
    )
    texts = [
        None,
        "",
        "12 + 3 = 15",
        "ABA BAB ABA",
        "aba bab xyx yxy " * 40,
        "aba bab " * 9_000 + "xyx yxy " * 90_000,
    ]
    docs_df = table(
        spark, [(i, text, "wrong") for i, text in enumerate(texts)], LABELLED_SCHEMA
    )
    predictions = collect_predictions(docs_df, model)
    assert model.languages == ["ab", "xy"]
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, False)] * 3
    assert (predictions[3][1], predictions[5][1]) == ("ab", "xy")
    assert [row[3] for row in predictions[3:]] == [False, True, False]
    assert collect_sorted(filter_identified(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id IN (3, 5)")
    )


@pytest.mark.parametrize(
    ("label", "expected"), [("en", ("en", 1.0, False)), (None, ("und", 0.0, False))]
)
def test_training_with_one_or_zero_languages(spark, label, expected):
    docs_df = table(
        spark, [(1, "some words", label), (2, "...", label)], LABELLED_SCHEMA
    )
    model = train(docs_df)
    assert collect_predictions(docs_df, model) == [
        (1, *expected),
        (2, "und", 0.0, False),
    ]
    assert collect_sorted(filter_identified(docs_df, model).select("doc_id")) == [(1,)]


def brute_force_predict(
    examples: list[tuple[str, str]], texts: list[str]
) -> list[tuple[str, float]]:
    """Compute reference predictions by training and decoding one n-gram, bit and language at a time."""

    def hash_ngrams(text: str) -> list[int]:
        data = f" {text.lower()}   ".encode()
        multipliers = language_id.NGRAM_HASH_MULTIPLIERS.ravel().tolist()
        ngrams = (
            (int.from_bytes(data[i : i + n + 1], "little"), n)
            for i in range(len(data) - 3)
            for n in range(4)
        )
        return [ngram * multipliers[n] % 2**32 >> 16 for ngram, n in ngrams]

    def compute_margin(text: str, weights: np.ndarray) -> float:
        return weights[hash_ngrams(text)].sum() / (len(hash_ngrams(text)) + 32)

    texts_by_lang = {
        lang: [text for text, label in examples if label == lang]
        for lang in sorted({row[1] for row in examples})
    }
    counts = np.array(
        [
            np.bincount(
                np.concatenate([*map(hash_ngrams, lang_texts)]), minlength=1 << 16
            )
            for lang_texts in texts_by_lang.values()
        ]
    )
    profiles, losses, total_reliability = counts / counts.sum(axis=1)[:, None], 0, 0
    background = 0.01 * (profiles.mean(axis=0) + 2**-16)
    for signs in codewords(len(texts_by_lang)).T:
        positive = profiles[signs > 0]
        negative = profiles[signs < 0]
        log_odds = np.log(
            (positive.mean(axis=0) + background) / (negative.mean(axis=0) + background)
        )
        weights = (
            4
            * (2 * log_odds - min(positive @ log_odds) - max(negative @ log_odds))
            / (np.mean(positive @ log_odds) - np.mean(negative @ log_odds))
        )
        correct_by_lang = [
            [compute_margin(text, weights) * sign > 0 for text in texts_by_lang[lang]]
            for lang, sign in zip(texts_by_lang, signs, strict=True)
        ]
        reliability = np.array(
            [(sum(correct) + 1) / (len(correct) + 2) for correct in correct_by_lang]
        )
        losses += reliability * np.log1p(
            np.exp(-np.outer([compute_margin(text, weights) for text in texts], signs))
        )
        total_reliability += reliability
    return [
        (list(texts_by_lang)[row.argmax()], row.max() / row.sum())
        for row in np.exp(-8 * losses / total_reliability)
    ]


def test_languages_and_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 3)
    rng = random.Random(2)
    alphabets = {"w": "abcde", "x": "abcdf", "y": "cdefgé", "z": "aXyz"}
    examples = [
        (" ".join(words(rng, rng.randint(1, 6), alphabets[lang])), lang)
        for lang in "wwxyz" * 32
    ]
    docs_df = table(
        spark, [(i, *example) for i, example in enumerate(examples)], LABELLED_SCHEMA
    )
    expected = brute_force_predict(examples[:100], [text for text, _ in examples])
    predictions = collect_predictions(docs_df, train(docs_df.filter("doc_id < 100")))
    assert [row[1:3] for row in predictions] == [
        (lang, pytest.approx(score, abs=1e-4)) for lang, score in expected
    ]


def test_exact_tie_selects_first_language_and_is_flagged_ambiguous(spark):
    docs_df = table(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    assert collect_predictions(docs_df, train(docs_df)) == [
        (1, "a", 0.5, True),
        (2, "a", 0.5, True),
    ]


def test_held_out_accuracy_on_three_hundred_labels(spark):
    rng = random.Random(3)
    characters = [chr(0x4E00 + i) for i in range(3000)]
    alphabets = {f"l{i}": rng.sample(characters, 5) for i in range(300)}
    rows = [
        (i, " ".join(words(rng, 20, alphabets[lang])), lang)
        for i, lang in enumerate(list(alphabets) * 3)
    ]
    docs_df = table(spark, rows, LABELLED_SCHEMA)
    predictions = collect_predictions(
        docs_df.filter("doc_id >= 600"), train(docs_df.filter("doc_id < 600"))
    )
    assert (
        np.mean([lang == rows[doc_id][2] for doc_id, lang, _, _ in predictions]) >= 0.98
    )
