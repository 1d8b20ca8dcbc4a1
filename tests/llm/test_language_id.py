"""Test GRU gradients against finite differences, and language identification on held-out documents."""

from itertools import islice

import numpy as np
import pytest

from loangauge.llm import gru, language_id, queries
from loangauge.llm.language_id import LanguageModel, train_language_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    prose,
    table,
)
from tests.support import values

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
SYLLABLES = {"up": "abc def ghi", "down": "cba fed ihg"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, prose(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    return with_conflicting_columns(
        table(
            spark,
            "documents",
            [*rows, (None, None, "none"), (1, "123", "digits"), (2, "abc", None)],
        )
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(
            3 * weight.astype(float) - weight.mean()
            for weight in gru.init_weights(3, 4, rng)
        )
    )
    sequences = rng.integers(4, size=(5, 7))
    classes = rng.integers(3, size=5)
    loss_mask = rng.random((5, 7)) < 0.8

    def compute_loss():
        return -np.log(gru.predict(weights, sequences)[:, classes, np.arange(5)])[
            loss_mask.T
        ].mean()

    for weight, gradient in zip(
        weights, gru.compute_gradients(weights, sequences, classes, loss_mask)[0]
    ):
        delta = 1e-6 * rng.normal(size=weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weight += delta


def test_chained_windows_match_full_sequence_pass(model):
    input_weights, recurrent_weights, output_weights, bias = model.weights
    text_bytes = f"{prose(1, 99, SYLLABLES['up'])} {'7' * 700} {prose(2, 300, SYLLABLES['down'])}".encode()[
        :3000
    ]

    def iter_logits(direction, symbols):
        state = np.zeros(input_weights.shape[-1])
        for symbol in symbols:
            input_proj = input_weights[:, direction * 256 + symbol]
            hidden_proj = state @ recurrent_weights[:, direction]
            update, reset = np.clip(input_proj[:2] + hidden_proj[:2], gru.MIN_GATE, 1)
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = state + update * (candidate / (1 + abs(candidate)) - state)
            yield output_weights[direction] @ state

    exp_logits = np.exp(
        np.array([*iter_logits(0, text_bytes)])
        + np.array([*iter_logits(1, text_bytes[::-1])])[::-1]
        + bias.T
    )
    windows = np.frombuffer(text_bytes * 2, np.uint8).reshape(-1, 50)
    actual = np.zeros((120, 50, 2))
    for indices, probabilities in gru.predict_chained(
        model.weights, windows, np.arange(120) % 60 > 0, at_once=32
    ):
        actual[indices] = probabilities.transpose(2, 0, 1)
    assert (
        np.abs(
            actual.reshape(2, -1, 2)
            - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        ).max()
        < 0.005
    )


def test_training_uses_full_text_of_examples(spark, monkeypatch):
    texts = [prose(1, 9000), prose(2, 3)]
    captured_batches = []
    monkeypatch.setattr(language_id, "STRETCHES_PER_PART", 300)
    monkeypatch.setattr(
        gru,
        "train",
        lambda _, batches, steps: captured_batches.extend(islice(batches, steps)),
    )
    train_language_model(
        table(spark, "documents", [(1, text, "xx") for text in texts]), steps=1
    )
    assert sum(loss_mask.sum() for _, _, loss_mask in captured_batches) == len(
        "".join(texts).replace(" ", "")
    )


def test_training_excludes_held_out_documents(spark, small_folder, monkeypatch):
    training_inputs = []
    monkeypatch.setattr(
        queries,
        "train_language_model",
        lambda docs: training_inputs.append(docs) or LanguageModel((), None),
    )
    training_ids = values(
        queries.languages(spark, small_folder).filter("NOT held_out"), "doc_id"
    )
    assert (
        values(training_inputs[0], "doc_id") == training_ids
        and 0 < len(training_ids) < 200
    )


def test_model_distinguishes_languages_by_letter_order(spark, model):
    texts = [prose(99, 8, SYLLABLES["up"]), prose(99, 8, SYLLABLES["down"]).upper()]
    assert model.languages == ("down", "up")
    assert values(model.predict(make_documents_df(spark, texts)), "lang_pred") == [
        "up",
        "down",
    ]


def test_labels_every_byte_and_pools_over_full_text(model):
    head = prose(1, 10_000, SYLLABLES["up"])
    tail = prose(2, 30_000, SYLLABLES["down"])
    labels = model.label_bytes(f"{head} {tail}")
    assert len(labels) == len(head) + 1 + len(tail)
    assert labels[: len(head)].count("up") > 0.98 * len(head) and labels.count(
        "down"
    ) > 0.98 * len(tail)
    assert model.probabilities([f"{head} {tail}"])[0] == pytest.approx(
        [0.75, 0.25], abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 … ² 😀"),
        (3, "abcdef"),
        (3, "abcdef"),
        (4, "文"),
    ]
    actual = model.predict(
        with_conflicting_columns(table(spark, "documents", rows))
    ).collect()
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0)] * 3
    assert (
        actual[3] == actual[4]
        and actual[5].lang_pred in model.languages
        and 0.5 <= actual[5].score <= 1
    )
    assert_conflicting_columns_preserved(actual)


def test_training_does_not_depend_on_partitioning(examples, model):
    retrained_model = train_language_model(examples.repartition(5), steps=80)
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


def test_predicts_undetermined_without_labelled_examples(spark):
    unlabelled_df = make_documents_df(spark, ["some words"])
    assert values(
        train_language_model(unlabelled_df).predict(unlabelled_df), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy(spark, medium_folder):
    held_out_df = queries.languages(spark, medium_folder).filter("held_out")
    pairs = values(
        held_out_df.join(
            queries.read_table(spark, medium_folder, "documents"), "doc_id"
        ),
        "lang_pred",
        "lang",
    )
    assert (
        200 < len(pairs) < 300
        and np.mean([predicted == expected for predicted, expected in pairs]) > 0.98
    )
