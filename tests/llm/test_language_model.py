"""Test that the model is normalised, learns from context, and needs no broadcast vocabulary."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flightmart.llm import queries
from flightmart.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from flightmart.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from flightmart.llm.vocabulary import (
    compute_class_symbols,
    collect_lexicon,
    count_words,
)
from tests.llm.corpus import collect_by_doc_id, create_df, lowered_words, random_words

FREQUENCIES = np.arange(1, 8) / 28


def _compute_scores(network: LogBilinear, context) -> np.ndarray:
    predicted = network.context @ np.concatenate(
        [network.inputs[symbol] for symbol in context]
    )
    return network.outputs[:, :-1] @ predicted + network.outputs[:, -1]


def test_probabilities_sum_to_one_for_every_context():
    network = LogBilinear(20 * LogBilinear.untrained(FREQUENCIES, 3, seed=0).parameters)
    examples = np.indices((7, 7, 7)).reshape(3, -1).T
    log_probs = network.log_probabilities(
        examples[:, :2], examples[:, 2], network.log_normalisers()
    )
    assert np.exp(log_probs).reshape(49, 7).sum(axis=1) == pytest.approx(
        np.ones(49), abs=1e-4
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = LogBilinear.untrained(FREQUENCIES, 3, seed=1)
    contexts, targets, noise = (
        rng.integers(7, size=size) for size in [(6, 2), 6, (2, 4)]
    )

    def objective(parameters: np.ndarray) -> float:
        total = 0.0
        for context, target, noise_samples in zip(
            contexts, targets, noise.repeat(3, axis=0)
        ):
            odds = np.exp(_compute_scores(LogBilinear(parameters), context)) / (
                4 * FREQUENCIES
            )
            total += (
                np.log(odds[target] / (1 + odds[target]))
                - np.log1p(odds[noise_samples]).sum()
            )
        return total

    params = network.parameters.astype(float)
    perturbations = 1e-6 * np.eye(params.size).reshape(-1, *params.shape)
    numerical_gradient = [
        (objective(params + delta) - objective(params - delta)) / 2e-6
        for delta in perturbations
    ]
    trainer = NoiseContrastiveTrainer(network, FREQUENCIES, 4, 0.1, [0])
    assert trainer.gradient(contexts, targets, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-5
    )


@pytest.fixture(scope="module")
def grammar():
    """Return training and test texts that follow a fixed word cycle and end in a few rare words."""
    rng = Random(41)
    cycle = random_words(rng, 30)

    def generate_text() -> str:
        start = rng.randrange(30)
        return " ".join([*(cycle * 4)[start : start + 80], *random_words(rng, 5)])

    return [generate_text() for _ in range(1500)], [generate_text() for _ in range(20)]


@pytest.mark.parametrize("max_broadcast_words", [100, 2**21])
def test_scores_match_reference_and_prefer_learned_word_order(
    spark, grammar, max_broadcast_words
):
    config = TrainingConfig(
        own_symbol_words=20, n_classes=40, max_broadcast_words=max_broadcast_words
    )
    model = train_language_model(create_df(spark, enumerate(grammar[0])), config)
    texts = [
        *grammar[1],
        *[" ".join(text.split()[::-1]) for text in grammar[1]],
        None,
        "NEW word",
    ]
    rows = list(enumerate(texts))
    scored_df = score_documents(create_df(spark, rows + rows[:3]), model)
    result = collect_by_doc_id(scored_df.dropDuplicates(["doc_id"]))

    counts = dict(model.counts.select("word", "count").collect())
    words = sorted({*counts, *lowered_words(" ".join(filter(None, texts)))} - {""})
    symbol_by_word = dict(zip(words, compute_class_symbols(pa.array(words), 40)))
    symbol_by_word |= {
        word: 41 + n for n, word in enumerate(model.lexicon.words[:20].to_pylist())
    }
    smoothed_totals = np.ones(61)
    for word in counts.keys() - {""}:
        smoothed_totals[symbol_by_word[word]] += counts[word] + 1
    for doc_id, text in rows:
        history, expected = [0, 0], 0.0
        for word in [*lowered_words(text), ""]:
            exp_scores = np.exp(_compute_scores(model.network, history[-2:]))
            symbol = symbol_by_word.get(word, 0)
            in_class_prob = (
                (counts.get(word, 0) + 1) / smoothed_totals[symbol]
                if 1 <= symbol <= 40
                else 1
            )
            expected += np.log10(exp_scores[symbol] / exp_scores.sum() * in_class_prob)
            history.append(symbol)
        assert result[doc_id].score == pytest.approx(expected, rel=1e-4)
        assert result[doc_id].n_known == 1 + sum(
            word in counts for word in lowered_words(text)
        )
    assert all(
        result[n].score > result[n].base_score > result[n + 20].score for n in range(20)
    )


def test_long_word_is_broadcast_if_frequent_for_its_length(spark):
    frequent_long_word = "=" * 80
    rare_long_word = "-" * 80
    words = (
        [frequent_long_word] * 50
        + [rare_long_word] * 20
        + ["common"] * 20
        + ["rare"] * 9
    )
    counts_df = count_words(create_df(spark, [(1, " ".join(words))]), n_classes=4)
    lexicon = collect_lexicon(counts_df, n_own=1, n_classes=4, max_common=10)
    assert lexicon.words.to_pylist() == [frequent_long_word, "common"]


def test_model_trained_on_empty_corpus_still_scores(spark):
    model = train_language_model(create_df(spark, []), TrainingConfig(n_averagings=1))
    row = score_documents(create_df(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(3 * np.log10(1 / 512), rel=0.05)


def test_model_beats_unigram_baseline_on_holdout_sample(spark, data_root):
    holdout_df = queries.language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert holdout_df.agg(gain_per_token).first()[0] > 0.2
