"""Tests for the toxicity and quality classifiers: training, sampling and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import quality, toxicity
from reelrank.llm.model_store import load_model, save_model
from reelrank.llm.training import SampleLimits, fit_on_sample
from tests.llm.helpers import TEXT_SCHEMA, random_text, table

# These insults and group names are made up for the tests.
INSULTS = ["zorgish", "plufty", "wexious"]
GROUPS = ["quarians", "vexlings", "hyxites"]
LABEL_SCHEMA = "doc_id long, toxic double, grade double"


def make_toxicity_samples(
    rng: random.Random, count: int
) -> tuple[list[str], np.ndarray]:
    """Generate texts with two keywords, labeled toxic only if they pair an insult with a group."""
    pairs = [rng.sample(INSULTS + GROUPS, 2) for _ in range(count)]
    texts = [
        f"{random_text(rng, 6)} {a} {random_text(rng, 3)} {b.title()}!"
        for a, b in pairs
    ]
    return texts, np.array([(a in INSULTS) != (b in INSULTS) for a, b in pairs])


def make_graded_samples(rng: random.Random, count: int) -> tuple[list[str], np.ndarray]:
    """Generate texts graded 1, 2, 4 or 5, where higher grades have fewer all-caps words."""
    uppercase_rates = {1: 0.8, 2: 0.45, 4: 0.15, 5: 0.0}
    grades = rng.choices(list(uppercase_rates), k=count)
    texts = [
        " ".join(
            f"{w.upper()}!" if rng.random() < uppercase_rates[g] else w
            for w in random_text(rng, 90).split()
        )
        for g in grades
    ]
    return texts, np.array(grades, float)


def assert_gradients_match(
    loss, parameters: list[np.ndarray], gradients: list[np.ndarray]
) -> None:
    """Check each gradient against a central finite difference of ``loss(*parameters)``."""
    rng = np.random.default_rng(0)
    for i, gradient in enumerate(gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            loss(*parameters[:i], parameters[i] + delta, *parameters[i + 1 :])
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-14
        )


def test_factorization_machine_learns_interactions_missed_by_linear_model():
    rng = random.Random(1)
    (texts, labels), (test_texts, test_labels) = make_toxicity_samples(
        rng, 1500
    ), make_toxicity_samples(rng, 400)
    accuracy = {}
    for n_factors in (0, 8):
        model = toxicity.fit_factorization_machine(
            toxicity.term_counts(pa.array(texts)), labels, n_factors
        )
        accuracy[n_factors] = np.mean(
            (model.probabilities(pa.array(test_texts)) >= 0.5) == test_labels
        )
    assert accuracy[0] < 0.7 and accuracy[8] > 0.97


def test_logit_is_sum_of_bias_linear_and_pairwise_terms():
    texts, labels = make_toxicity_samples(random.Random(2), 200)
    counts = toxicity.term_counts(pa.array(texts))
    model = toxicity.fit_factorization_machine(counts, labels, 4, steps=50)
    row = model.inputs(counts).take(np.array([5]))
    entries = list(zip(row.columns, row.values))
    linear = sum(model.weights[term] * value for term, value in entries)
    pairwise = sum(
        model.factors[a] @ model.factors[b] * x * y
        for (a, x), (b, y) in combinations(entries, 2)
    )
    assert model.logits(row)[0] == pytest.approx(
        model.bias + linear + pairwise, abs=1e-4
    )


def test_factorization_machine_gradients_match_finite_differences():
    texts, labels = make_toxicity_samples(random.Random(2), 60)
    counts = toxicity.term_counts(pa.array(texts))
    rng = np.random.default_rng(1)
    initial = toxicity.fit_factorization_machine(counts, labels, 3, steps=0)
    inputs = initial.inputs(counts)
    parameters = [
        rng.normal(0, 1, p.shape)
        for p in (initial.weights, initial.factors, initial.bias)
    ]

    def loss(weights, factors, bias) -> float:
        logits = toxicity.ToxicityModel(initial.telling, weights, factors, bias).logits(
            inputs
        )[0]
        norms = np.hypot(np.linalg.norm(factors, axis=1), toxicity._KNEE)
        penalties = (
            toxicity._WEIGHT_PENALTY * np.abs(weights)
            + toxicity._FACTOR_PENALTY * norms
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties.sum()

    model = toxicity.ToxicityModel(initial.telling, *parameters)
    assert_gradients_match(loss, parameters, model.gradients(inputs, labels))


def test_model_inputs_do_not_cap_vocabulary_or_term_frequency():
    texts = [" ".join(f"w{n}x{i}" for i in range(300)) for n in range(100)] * 3
    texts += [INSULTS[0]] * 20
    counts = toxicity.term_counts(pa.array(texts))
    model = toxicity.fit_factorization_machine(
        counts, np.arange(320) >= 300, 2, steps=0
    )
    assert len(set(counts.columns)) > 30_000
    assert np.count_nonzero(model.inputs(counts).values) == len(counts.values)
    repeated = toxicity.term_counts(
        pa.array([f"{INSULTS[0]} " * n for n in (1, 4, 5, 100)])
    )
    assert (np.diff(repeated.row_sums(model.inputs(repeated).values)) > 0).all()


def test_ordinal_model_gradients_match_finite_differences():
    texts, grades = make_graded_samples(random.Random(5), 40)
    features = quality.text_features(pa.array(texts))
    levels = np.unique(grades, return_inverse=True)[1]
    weights = np.random.default_rng(1).normal(0, 1, quality._HASH_BUCKETS)
    parameters = [weights, np.array([-1.0]), np.array([0.3, -0.5])]

    def loss(weights, first_threshold, log_gaps) -> float:
        thresholds = [
            -np.inf,
            *first_threshold + np.cumsum([0, *np.exp(log_gaps)]),
            np.inf,
        ]
        likelihoods = []
        for i, level in enumerate(levels):
            row = features.take(np.array([i]))
            tail_probs = 1 / (
                1 + np.exp(thresholds - weights[row.columns] @ row.values)
            )
            likelihoods.append(tail_probs[level] - tail_probs[level + 1])
        return quality._REG_PARAM * np.abs(weights).sum() - np.mean(np.log(likelihoods))

    assert_gradients_match(
        loss, parameters, quality.compute_loss_gradients(features, levels, *parameters)
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    texts, labels = make_toxicity_samples(random.Random(2), 200)
    model = toxicity.fit_factorization_machine(
        toxicity.term_counts(pa.array(texts)), labels, 4, steps=20
    )
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, toxicity.ToxicityModel, str(tmp_path))
    assert (
        loaded.probabilities(pa.array(texts)) == model.probabilities(pa.array(texts))
    ).all()
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, quality.QualityModel, str(tmp_path))


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    rng = random.Random(3)

    def random_insults() -> str:
        return " ".join(rng.choices(INSULTS, k=4))

    rows = [
        (n, f"{random_text(rng, 60)} {random_insults() * (n % 5 == 0)}")
        for n in range(400)
    ]
    labels = table(spark, LABEL_SCHEMA, [(n, float(n % 5 == 0)) for n in range(400)])
    model = toxicity.fit_toxicity(table(spark, TEXT_SCHEMA, rows), labels)
    filler = random_text(rng, 100_000)
    texts = [
        f"{filler} {random_insults()}",
        random_insults().upper(),
        filler,
        None,
        "",
        "?!",
        "twice",
        "twice",
    ]
    docs = table(spark, "text string, toxicity string", zip(texts))
    scored = toxicity.score_toxicity(docs, model).collect()
    assert [row.text for row in scored] == texts
    assert [row.toxicity >= 0.7 for row in scored] == [True, True] + [False] * 6
    assert scored[3].toxicity == scored[4].toxicity > 0 and scored[6] == scored[7]
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


def test_quality_model_orders_and_predicts_grades(spark):
    rng = random.Random(4)
    (texts, grades), (test_texts, test_grades) = make_graded_samples(
        rng, 800
    ), make_graded_samples(rng, 300)
    labels = table(
        spark, LABEL_SCHEMA, [(n, None, grade) for n, grade in enumerate(grades)]
    )
    model = quality.fit_quality(table(spark, TEXT_SCHEMA, enumerate(texts)), labels)
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    edge_cases = [
        random_text(rng, 100_000),
        None,
        "",
        "twice",
        "twice",
        " \n\N{EM SPACE}",
        "?!",
    ]
    docs = table(
        spark, "text string, expected_grade string", zip(test_texts + edge_cases)
    )
    graded = quality.score_quality(docs, model, min_grade=3).toArrow()
    predicted, tail_probs = (
        graded[name].to_numpy() for name in ("expected_grade", "tail_probability")
    )
    assert np.abs(predicted[:300] - test_grades).mean() < 0.25
    assert np.mean((tail_probs[:300] >= 0.5) == (test_grades >= 3)) > 0.95
    assert predicted[300] > 4 and predicted[303] == predicted[304]
    assert {
        (predicted[blank_idx], tail_probs[blank_idx])
        for blank_idx in (301, 302, 305, 306)
    } == {(1, 0)}
    assert (
        (predicted >= 1) & (predicted <= 5) & (tail_probs >= 0) & (tail_probs <= 1)
    ).all()
    assert quality.score_quality(docs.limit(0), model, 3).isEmpty()


def test_constant_features_recover_grade_distribution():
    grades = np.repeat([0.0, 1.0, 2.0], [10, 30, 60])
    model = quality.fit_cumulative_link(
        quality.text_features(pa.array(["same"] * 100)), grades, 300
    )
    assert model.tails(pa.array(["same"]))[0] == pytest.approx([1, 0.9, 0.6], abs=0.01)


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = (
        [(n, f"{n} x") for n in range(100)]
        + [(0, "0 x")] * 50
        + [(200, "1 x"), (None, "y")]
    )
    label_rows = [(n, 0.0) for n in range(-500, 98)] + [
        (5, 1.0),
        (98, None),
        (99, np.nan),
        (200, 0.0),
    ]
    docs = table(spark, TEXT_SCHEMA, rows)
    labels = table(spark, "doc_id long, label double", label_rows)

    def sample_labels(**bounds):
        limits = SampleLimits(**bounds)
        return fit_on_sample(
            docs, labels, toxicity.term_counts, lambda _, sampled: sampled, limits
        )

    assert sorted(sample_labels()) == [0] * 97 + [1]
    assert (
        len(sample_labels(rows=20)) in (19, 20)
        and len(sample_labels(features=21)) == 10
    )


def test_empty_labels_reject_no_documents(spark):
    docs = table(spark, TEXT_SCHEMA, [(1, "some text")])
    labels = table(spark, LABEL_SCHEMA, [])
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    graded = quality.score_quality(docs, quality.fit_quality(docs, labels), 1)
    assert (scored.first().toxicity, graded.first()[2:]) == (0.5, (None, 1))
