"""Test the quality and toxicity models on held-out documents. The low-quality text and insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from loangauge.llm import queries
from loangauge.llm.abuse_features import FEATURES, INSULTS, Lexicons, TokenizedTexts
from loangauge.llm.frames import sample_labelled_docs
from loangauge.llm.quality import Dictionaries, train_quality_model
from loangauge.llm.toxicity import ToxicityModel, train_toxicity_model
from loangauge.llm.words import WeightedVocabulary, hash_words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    prose,
    table,
)
from tests.support import values

TRAINERS = [train_quality_model, train_toxicity_model]


def junk(seed, words):
    return "!! ".join(prose(seed, words).upper().split())


def abuse(seed, words):
    """Generate text where every 20th word is a variant of a synthetic insult that is in no predefined lexicon."""
    rng = random.Random(seed)
    variants = ["zwyxel", "zwyxels", "zwyxing"]
    return " ".join(
        word if i % 20 else rng.choice(variants)
        for i, word in enumerate(prose(seed, words).split())
    )


def train_test_model(spark, train, make_minority_text, minority_label):
    texts = [
        make_minority_text(n, 120) if n % 4 == 0 else prose(n, 120) for n in range(160)
    ]
    label_values = [
        minority_label if n % 4 == 0 else 1 - minority_label for n in range(160)
    ]
    rows = [(n, label, label) for n, label in enumerate(label_values)]
    labels = table(
        spark,
        "labels",
        [*rows, *rows[:5], (None, 1, 1), (3, None, None), (4, 7, 7), (999, 0, 0)],
    )
    return train(
        with_conflicting_columns(make_documents_df(spark, texts)),
        with_conflicting_columns(labels),
    )


@pytest.fixture(scope="module")
def quality(spark):
    return train_test_model(spark, train_quality_model, junk, 0)


@pytest.fixture(scope="module")
def toxicity(spark):
    return train_test_model(spark, train_toxicity_model, abuse, 1)


def features(*texts):
    lexicons = Lexicons(
        WeightedVocabulary(hash_words(INSULTS)), WeightedVocabulary(hash_words([]))
    )
    return [
        dict(zip(FEATURES, row)) for row in TokenizedTexts(texts).features(lexicons)
    ]


def test_quality_score_uses_full_text(spark, quality):
    mixed_texts = [
        prose(502, 2000) + junk(503, 100_000),
        junk(504, 2000) + prose(505, 100_000),
    ]
    docs = make_documents_df(spark, [prose(500, 90), junk(501, 90), *mixed_texts])
    assert np.round(values(quality.score(docs), "score")).tolist() == [1, 0, 0, 1]
    assert values(quality.keep_good(docs, 0.3), "doc_id") == [0, 3]


def test_quality_scores_match_reference_dictionary_compression(spark, quality):
    def zstd_size(text, dictionary):
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return len(compressor.compress(text.encode()))

    texts = [f"{prose(n, n)} {junk(n, 40 - n)}" for n in range(40)]
    bytes_saved = np.array(
        [
            zstd_size(text, quality.dictionaries.bad)
            - zstd_size(text, quality.dictionaries.good)
            for text in texts
        ]
    )
    expected_savings = (bytes_saved + 50 * quality.typical_saving) / (
        np.array(list(map(len, texts))) + 50
    )
    scores = np.array(values(quality.score(make_documents_df(spark, texts)), "score"))
    assert (
        np.log(scores / (1 - scores)) - quality.intercept
    ) / quality.slope == pytest.approx(expected_savings, abs=0.02)


def test_sharded_training_uses_full_text_of_long_examples(spark, monkeypatch):
    monkeypatch.setattr("loangauge.llm.quality.SHARD_BYTES", 400_000)
    monkeypatch.setattr("loangauge.llm.quality.SHARDS_PER_MERGE", 2)
    boilerplate = "\n".join(
        prose(n, 20, syllables="xa zu wi vo ye qu") for n in range(60)
    )
    texts = [
        f"{boilerplate}\n{(prose if n % 2 else junk)(n + 999, 6000)}\n{boilerplate}"
        for n in range(20)
    ]
    model = train_quality_model(
        make_documents_df(spark, texts),
        table(spark, "labels", [(n, n % 2) for n in range(20)]),
    )
    good_score, bad_score = values(
        model.score(make_documents_df(spark, [prose(500, 90), junk(501, 90)])), "score"
    )
    assert bad_score < 0.2 and good_score > 0.8


def test_learned_lexicon_matches_reference_term_weights(toxicity):
    texts = [abuse(n, 120) if n % 4 == 0 else prose(n, 120) for n in range(160)]
    doc_freq, toxic_doc_freq = (
        Counter(word for text in corpus for word in set(text.split()))
        for corpus in (texts, texts[::4])
    )
    strengths = {
        word: (toxic_doc_freq[word] - count / 4) / (0.75 * (count + 3))
        for word, count in doc_freq.items()
    }
    weights = [
        toxicity.lexicons.learned.weigh(hash_words([word]))[0] for word in strengths
    ]
    assert weights == pytest.approx(
        [strength * (strength >= 0.45) for strength in strengths.values()]
    )


def test_toxicity_training_excludes_held_out_labels(spark, small_folder, monkeypatch):
    training_inputs = []
    monkeypatch.setattr(
        queries,
        "train_toxicity_model",
        lambda _, labels: training_inputs.append(labels) or ToxicityModel(0),
    )
    held_out_ids = values(
        queries.toxicity_scores(spark, small_folder).where("held_out"), "doc_id"
    )
    assert (
        held_out_ids
        and training_inputs[0].count()
        and set(held_out_ids).isdisjoint(values(training_inputs[0], "doc_id"))
    )


def test_boilerplate_in_both_classes_does_not_determine_quality():
    boilerplate = prose(900, 40, syllables="xa zu wi vo ye qu ch ph")
    bad_texts = [f"{junk(n, 120)}\n{boilerplate}" for n in range(40)]
    good_texts = [
        prose(n, 120) + f"\n{boilerplate}" * (n == 200) for n in range(40, 400)
    ]
    dictionaries = Dictionaries.build(
        [*bad_texts, *good_texts], [0] * len(bad_texts) + [1] * len(good_texts)
    )
    (prose_saving, junk_saving), _ = dictionaries.savings(
        [f"{prose(901, 30)}\n{boilerplate}", f"{junk(902, 60)}\n{boilerplate}"]
    )
    assert junk_saving < 0 < prose_saving


def test_detects_variants_and_obfuscations_of_learned_toxic_words(spark, toxicity):
    toxic_text = abuse(501, 120)
    texts = [
        prose(500, 120),
        toxic_text,
        toxic_text.replace("zwyxel", "ZWYX3L"),
        f"{prose(502, 2000)} {abuse(503, 100_000)}",
    ]
    assert np.round(
        values(toxicity.score(make_documents_df(spark, texts)), "score")
    ).tolist() == [0, 1, 1, 1]
    assert np.all(np.diff(toxicity.calibration.predictions.toArray()) >= 0)


def test_features_match_hand_calculated_values():
    empty, toxic, polite, untargeted = features(
        "", "YOU are an 1d!ot, sooo stupid!!", "thank you", "idiot 2024"
    )
    assert not any(empty.values())
    assert toxic == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | dict.fromkeys(["listed_density", "insult_density"], 2 / 6)
        | dict.fromkeys(["second_person_density", "aimed_density"], 1 / 6)
        | dict.fromkeys(["disguised_density", "disguised_listed_density"], 1 / 6)
        | {"listed_words": 2, "strongest_word": 1, "densest_passage": 2, "words": 6}
        | {
            "capital_rate": 3 / 21,
            "stretched_rate": 1 / 21,
            "exclamation_rate": 3 / 32,
            "punctuation_rate": 4 / 32,
        }
    )
    assert (
        polite["listed_density"]
        == untargeted["aimed_density"]
        == untargeted["disguised_density"]
        == 0
    )


@pytest.mark.parametrize("model", ["quality", "toxicity"])
def test_scores_edge_case_rows(spark, request, model):
    rows = [(None, None), (1, ""), (2, "ba ko"), (2, "ba ko"), (3, "😀\0")]
    docs = with_conflicting_columns(table(spark, "documents", rows)).withColumn(
        "score", F.lit("stale")
    )
    scored_df = request.getfixturevalue(model).score(docs)
    actual = scored_df.collect()
    assert scored_df.columns.count("score") == 1 and all(
        0 <= row.score <= 1 for row in actual
    )
    assert actual[0].score == actual[1].score and actual[2] == actual[3]
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    ("train", "labels", "score"),
    [
        (TRAINERS[0], [], 0.5),
        (TRAINERS[0], [(0, 1, 1)], 2 / 3),
        (TRAINERS[1], [], 0),
        (TRAINERS[1], [(0, 1, 1)], 1),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, train, labels, score):
    docs = make_documents_df(spark, ["one text", None])
    assert values(
        train(docs, table(spark, "labels", labels)).score(docs), "score"
    ) == pytest.approx([score] * 2)


@pytest.mark.parametrize("train", TRAINERS)
def test_trains_on_two_empty_examples_with_conflicting_labels(spark, train):
    docs = make_documents_df(spark, ["", None])
    model = train(docs, table(spark, "labels", [(0, 0, 0), (1, 1, 1)]))
    assert values(model.score(docs), "score") == pytest.approx([0.5, 0.5])


def test_sample_is_bounded_and_deterministic(spark):
    docs = table(spark, "documents", [(n % 50, f"text {n}") for n in range(200)])
    labels = table(spark, "labels", [(n, n % 2) for n in range(50)])
    samples = [
        sorted(values(sample_labelled_docs(df, labels, "quality", 10)))
        for df in (docs, docs.repartition(5))
    ]
    assert len(samples[0]) == 10 and samples[0] == samples[1]


def test_quality_training_excludes_held_out_labels(spark, small_folder):
    docs, labels = (
        queries.read_table(spark, small_folder, name)
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    model, flipped_model = (
        queries.train_default_quality_model(docs, df) for df in (labels, flipped_labels)
    )
    assert (
        model.dictionaries == flipped_model.dictionaries
        and model.intercept == flipped_model.intercept
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_and_calibration(spark, large_folder, query, label):
    labels = queries.read_table(spark, large_folder, "labels")
    held_out = (
        query(spark, large_folder).where("held_out").join(labels, "doc_id").toPandas()
    )
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)
