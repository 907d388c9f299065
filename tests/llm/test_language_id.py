"""Tests that language profiles match reference sign vectors and classify unseen text accurately."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.language_id import LanguageModel, fit_languages, identify_languages
from reelrank.llm.model_store import load_or_fit_model
from tests.llm.helpers import table

SCHEMA = "text string, lang string, language int, trigram int"
# The languages are made up for the test. The first two differ only in the order of their letters.
SYLLABLES = {
    "forth": ["kan", "tor", "mis", "lup", "bed"],
    "back": ["nak", "rot", "sim", "pul", "deb"],
    "east": ["жар", "лик", "дом", "сут"],
    "signs": [*"山川日月木火𠀀"],
}


def sample(rng: random.Random, language: str, n_words: int) -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (sample(rng, language, 40), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return (
        rows
        + [("Same old page", "back")] * 50
        + [(None, "none"), ("12", "none"), ("a", None)]
    )


@pytest.fixture(scope="module")
def model(spark, training, tmp_path_factory) -> LanguageModel:
    docs = table(spark, SCHEMA, training)
    path = f"{tmp_path_factory.mktemp('languages')}/model"
    return load_or_fit_model(spark, LanguageModel, path, lambda: fit_languages(docs))


def reference_profile(texts: list[str]) -> np.ndarray:
    def encode_char(character: str) -> np.ndarray:
        digest = hashlib.shake_128(ord(character).to_bytes(4)).digest(256)
        return 1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8))

    normalized = [
        " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""]) for text in texts
    ]
    trigram_counts = Counter(
        text[i : i + 3] for text in normalized for i in range(len(text) - 2)
    )
    profile = sum(
        round(n**0.5)
        * np.roll(encode_char(a), 16)
        * np.roll(encode_char(b), 8)
        * encode_char(c)
        for (a, b, c), n in trigram_counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_prototypes_and_cosines_match_reference_profiles(model, training):
    assert model.languages.tolist() == sorted(SYLLABLES)
    prototypes = np.array(
        [
            reference_profile([text for text, label in training if label == lang])
            for lang in model.languages
        ]
    )
    assert model.prototypes == pytest.approx(prototypes)
    random_chars = "".join(random.Random(2).choices("abcdefghij ", k=3000))
    texts = ["KANtor,  42 mis-lup!", "x", "ЖАР 山𠀀", "kan " * 70_000, random_chars]
    expected = np.array([prototypes @ reference_profile([text]) for text in texts])
    assert model.cosines(pa.array(texts)) == pytest.approx(expected)


def test_unseen_short_texts_are_identified(model):
    rng = random.Random(3)
    true_labels = rng.choices(list(SYLLABLES), k=400)
    cosines = model.cosines(
        pa.array([sample(rng, language, 4) for language in true_labels])
    )
    assert np.mean(model.languages[cosines.argmax(axis=1)] == true_labels) > 0.99


def test_scores_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(4)
    mixed_text = f"{sample(rng, 'forth', 20_000)} {sample(rng, 'east', 200_000)}"
    cases = [
        (mixed_text, "east"),
        ("kantor", "forth"),
        ("kantor", "forth"),
        ("NAKROT", "back"),
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 = 🎬", "́")]
    docs = table(spark, SCHEMA, [(text, "signs") for text, _ in cases])
    rows = identify_languages(docs, model).collect()
    assert [(row.text, row.language) for row in rows] == cases and rows[1] == rows[2]
    assert all(0 < row.language_margin <= row.language_score <= 1 for row in rows[:4])
    assert all(row.language_score == row.language_margin == 0 for row in rows[4:])
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = table(spark, SCHEMA, [("same", "b"), ("same", "a")])
    for training_docs, expected in [
        (docs, ("a", 1, 0)),
        (docs.limit(0), ("und", 0, 0)),
    ]:
        result = identify_languages(docs, fit_languages(training_docs)).first()
        assert result[-3:] == pytest.approx(expected)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(docs, max_languages=1)
