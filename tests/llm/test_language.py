"""Test script detection, Viterbi decoding and end-to-end language identification. The three languages are synthetic."""

import random
from collections import Counter
from itertools import groupby, product
from string import ascii_lowercase

import numpy as np
import pytest

from hazegrid.llm.language import (
    identify_languages,
    score_words,
    train_language_model,
    viterbi,
)
from hazegrid.llm.scripts import SCRIPTS, Words
from tests.building import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    corpus,
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
)

LANGUAGES = {
    "one": SYLLABLES,
    "two": "sch ung keit zwö gy fä th wh".split(),
    "cyr": "жа по ры ст ко ли".split(),
}


def make_text_in_language(language: str, seed: int, length: int) -> str:
    return prose(seed, length, LANGUAGES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_text_in_language(lang, seed, 80), lang)
        for lang in LANGUAGES
        for seed in range(9 if lang == "one" else 3)
    ]
    return train_language_model(
        documents([*rows, (0, "unlabelled", None), (1, "123", "digits")])
    )


def predictions(model, *texts: str | None) -> list[tuple]:
    return [row[1:] for row in collect_rows(identify_languages(corpus(*texts), model))]


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["Ab-cЖы 7", "", "चौक é ́ 日本語です🌫"]
    words = Words.of(texts)
    joined = " " + " ".join(texts)
    spans = zip(words.starts, words.ends, words.scripts)
    actual = [(joined[start:end], SCRIPTS[script]) for start, end, script in spans]
    assert actual[:3] == [("Ab", "Latin"), ("c", "Latin"), ("Жы", "Cyrillic")]
    assert actual[3:] == [
        ("चौक", "Devanagari"),
        ("é", "Latin"),
        ("日本語", "Han"),
        ("です", "Kana"),
    ]
    assert words.first_words().tolist() == [0, 3, 3, 7]


@pytest.mark.parametrize("penalty", [0, 0.7, 50])
def test_viterbi_matches_brute_force(penalty):
    lengths = np.array([5, 0, 1, 7, 3, 7])
    scores = np.random.default_rng(0).normal(size=(3, lengths.sum()))
    labels = viterbi(scores, lengths, penalty)
    for emissions, actual in zip(
        *(
            np.split(values, lengths.cumsum()[:-1], axis=-1)
            for values in (scores, labels)
        )
    ):
        paths = filter(None, product(range(3), repeat=len(actual)))
        path_scores = {
            path: emissions[path, range(len(path))].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in paths
        }
        assert tuple(actual) == max(path_scores, key=path_scores.get, default=())


def test_script_restricts_candidate_languages(model):
    assert model.languages == ["one", "two", "cyr"]
    assert np.isfinite(score_words(model, Words.of(["bako щщщ αβγ"]))).T.tolist() == [
        [True, True, False],
        [False, False, True],
        [True, True, True],
    ]


def test_unseen_short_texts_are_recognised(model):
    langs = list(LANGUAGES) * 20
    actual = predictions(
        model,
        *(
            make_text_in_language(lang, 100 + seed, 4).upper()
            for seed, lang in enumerate(langs)
        ),
    )
    assert [lang for lang, *_ in actual] == langs and min(
        score for _, score, _ in actual
    ) > 0.9


def test_runs_of_foreign_words_become_spans_but_single_words_do_not(model):
    parts = [
        ("one", make_text_in_language("one", 50, 30)),
        ("two", make_text_in_language("two", 51, 8)),
        ("cyr", make_text_in_language("cyr", 52, 5)),
    ]
    mixed_text = "🌫 " + ". ".join(part for _, part in parts) + "!"
    (lang, score, spans), (_, _, single_span) = predictions(
        model, mixed_text, f"{parts[0][1]} schungkeit {parts[0][1]}"
    )
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]]) for span in spans
    ] == parts
    letter_counts = [len(part.replace(" ", "")) for _, part in parts]
    assert (lang, score, len(single_span)) == (
        "one",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
        1,
    )


def test_texts_without_known_letters_score_zero(model):
    assert predictions(model, None, "", "12 ² _ 🌫", "αβγ") == [
        *[("und", 0, [])] * 3,
        ("one", 0, [{"start": 0, "end": 3, "lang": "one"}]),
    ]


def test_handles_edge_case_rows(spark):
    result_df = identify_languages(
        make_edge_case_documents(),
        train_language_model(make_edge_case_documents().filter("lang = 'en'")),
    )
    expected = sort_rows(
        (doc_id, "en" if (text or "").strip() else "und")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        collect_rows(result_df.filter("score BETWEEN 0 AND 1"), "doc_id", "lang_pred")
        == expected
    )


def test_handles_empty_input_or_training_set(model):
    assert predictions(model) == [] and predictions(
        train_language_model(corpus()), "text"
    ) == [("und", 0, [])]


def test_distinguishes_300_languages(spark):
    def make_text(language: int, seed: int) -> str:
        rng = random.Random(language)
        return prose(
            seed, 60, ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(6)]
        )

    model = train_language_model(
        documents((i, make_text(i, 0), f"tag-{i}") for i in range(300))
    )
    actual = predictions(model, *(make_text(i, 1) for i in range(300)))
    assert [lang for lang, *_ in actual] == [f"tag-{i}" for i in range(300)]


def test_end_to_end_predictions_match_brute_force(spark):
    def hash_ngrams(word: str) -> list[int]:
        return [bucket for bucket in Words.of([word]).grams(16).ravel() if bucket]

    training = {
        lang: make_text_in_language(lang, 0, size)
        for lang, size in (("one", 400), ("two", 200))
    }
    counts = [
        Counter(bucket for word in text.split() for bucket in hash_ngrams(word))
        for text in training.values()
    ]

    def score_word(word: str) -> np.ndarray:
        probs = np.array(
            [
                [counter[bucket] / counter.total() for bucket in hash_ngrams(word)]
                for counter in counts
            ]
        )
        log_probs = np.log(0.99 * probs + 0.01 / 2**16).sum(axis=1)
        return np.maximum(log_probs - log_probs.max(), -8)

    def predict(text: str) -> tuple:
        scores = np.array(list(map(score_word, text.split())))
        word_lengths = list(map(len, text.split()))
        paths = product(range(2), repeat=len(word_lengths))
        best = np.array(
            max(
                paths,
                key=lambda path: np.choose(path, scores.T).sum()
                - 14 * np.abs(np.diff(path)).sum(),
            )
        )
        dominant = (
            shares := np.bincount(best, word_lengths, 2) / sum(word_lengths)
        ).argmax()
        likelihoods = np.exp(scores[best == dominant].sum(axis=0))
        score = pytest.approx(
            shares[dominant] * likelihoods[dominant] / likelihoods.sum(), rel=1e-4
        )
        return (
            list(training)[dominant],
            score,
            [list(training)[label] for label, _ in groupby(best)],
        )

    texts = [
        prose(seed, 1 + seed % 9, LANGUAGES["one"] + LANGUAGES["two"])
        for seed in range(40)
    ]
    model = train_language_model(
        documents((0, text, lang) for lang, text in training.items())
    )
    actual = [
        (lang, score, [span["lang"] for span in spans])
        for lang, score, spans in predictions(model, *texts)
    ]
    assert actual == list(map(predict, texts))
