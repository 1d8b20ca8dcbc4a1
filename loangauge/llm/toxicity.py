"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

In addition to a supplied list of insults, the model learns which words and stems indicate toxic documents in
the training corpus. To prevent target leakage, each example's features use an out-of-fold lexicon, and the
calibration is fitted only on examples held out from the trees.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.llm.abuse_features import INSULTS, Lexicons, TokenizedTexts
from loangauge.llm.batches import to_list_array, map_texts, matrix_to_list_array
from loangauge.llm.frames import (
    sample_labelled_docs,
    pack_row,
    to_valid_text,
    unpack_row,
)
from loangauge.llm.words import WeightedVocabulary, hash_words
from loangauge.operators.joins import stack
from loangauge.session import materialize

NUM_FOLDS = 5
CALIBRATION_FOLD = 0

# Pseudocount that smooths each term's toxic rate towards the overall rate.
PRIOR_DOCUMENTS = 3
# Minimum strength for a term to enter the lexicon, on a scale from the overall toxic rate (0) to always toxic (1).
MIN_TERM_STRENGTH = 0.45


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicons, trees and calibration, or only the base rate ``toxic_share`` if a label had too few examples."""

    toxic_share: float
    lexicons: Lexicons | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, without a shuffle.

        Identical texts get identical scores, and null or empty text is scored with all-zero features. An existing
        ``score`` column is overwritten, other columns are preserved, and empty input returns an empty DataFrame.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.toxic_share))
        predictions_df = self.trees.transform(
            pack_row(
                docs, features=_extract_features(to_valid_text(text), self.lexicons)
            )
        )
        return unpack_row(
            self.calibration.transform(predictions_df), score=F.col("score")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    insults: Iterable[str] = INSULTS,
    max_examples: int = 20_000,
    trees: int = 15,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train on at most ``max_examples`` full documents that ``labels`` marks as toxic (1) or non-toxic (0).

    The trees and the calibration each need an example of both classes. If either class has fewer than two
    distinct texts, the model always predicts the fraction of toxic examples, or 0 if there are no examples.
    """
    examples_df = _assign_stratified_folds(
        materialize(
            sample_labelled_docs(docs, labels, label, max_examples, doc_id, text)
        )
    )
    fold_counts = np.reshape(
        examples_df.agg(_counts_by_fold_and_label()).first()[0], (NUM_FOLDS, 2)
    )
    toxic_share = float(fold_counts[:, 1].sum() / max(fold_counts.sum(), 1))
    if not (fold_counts.sum(axis=0) - fold_counts[CALIBRATION_FOLD]).all():
        return ToxicityModel(toxic_share)

    insult_vocabulary = WeightedVocabulary(hash_words(insults))
    terms, term_counts = _find_discriminative_terms(examples_df, toxic_share)

    def build_lexicons(counts_by_label: np.ndarray) -> Lexicons:
        strengths = _term_strength(
            counts_by_label[:, 1], counts_by_label.sum(axis=1), toxic_share
        )
        return Lexicons(
            insult_vocabulary,
            WeightedVocabulary(
                terms[strengths >= MIN_TERM_STRENGTH],
                strengths[strengths >= MIN_TERM_STRENGTH],
            ),
        )

    def build_out_of_fold_features(fold: int) -> DataFrame:
        features = _extract_features(
            F.col("text"),
            build_lexicons(term_counts.sum(axis=1) - term_counts[:, fold]),
        )
        return examples_df.filter(F.col("fold") == fold).select(
            "draw", "fold", "label", features.alias("features")
        )

    # The trees' split points depend on row order, so sort the size-bounded feature table in a single partition.
    features_df = materialize(
        stack(map(build_out_of_fold_features, range(NUM_FOLDS)))
        .repartition(1)
        .sortWithinPartitions("draw", "label")
    )
    is_holdout = F.col("fold") == CALIBRATION_FOLD
    train_df = features_df.filter(~is_holdout)
    calibration_df = features_df.filter(is_holdout)

    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=3, maxBins=128, stepSize=0.3, seed=0
    ).fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    )
    calibration_model = isotonic.fit(gbt_model.transform(calibration_df))
    return ToxicityModel(
        toxic_share,
        build_lexicons(term_counts.sum(axis=1)),
        gbt_model,
        calibration_model,
    )


def _assign_stratified_folds(examples_df: DataFrame) -> DataFrame:
    """Assign each label's distinct texts to folds round-robin. The sample size limit bounds the broadcast."""
    hashed_df = examples_df.withColumn("wording", F.xxhash64("text"))
    row_index = F.row_number().over(Window.partitionBy("label").orderBy("wording")) - 1
    folds_df = (
        hashed_df.select("label", "wording")
        .distinct()
        .withColumn("fold", row_index % NUM_FOLDS)
    )
    return hashed_df.join(F.broadcast(folds_df), ["label", "wording"])


def _extract_features(text: Column, lexicons: Lexicons) -> Column:
    features = map_texts(
        text,
        lambda texts: matrix_to_list_array(TokenizedTexts(texts).features(lexicons)),
        "array<double>",
    )
    return array_to_vector(features)


def _counts_by_fold_and_label() -> Column:
    count_exprs = (
        f"count_if(fold = {fold} AND label = {label})"
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    )
    return F.array(*map(F.expr, count_exprs)).alias("counts")


def _term_strength(
    toxic_count: Column | np.ndarray, doc_count: Column | np.ndarray, toxic_share: float
) -> Column | np.ndarray:
    """Score a term: 0 if equally common in both classes, approaching 1 if it occurs only in toxic documents."""
    return (toxic_count - toxic_share * doc_count) / (
        (1 - toxic_share) * (doc_count + PRIOR_DOCUMENTS)
    )


def _find_discriminative_terms(
    examples_df: DataFrame, toxic_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate lexicon terms and their document counts by fold and label.

    A term qualifies if it reaches ``MIN_TERM_STRENGTH`` over all folds or with any one fold left out.
    """

    def extract_terms(texts: list[str]) -> pa.Array:
        terms = TokenizedTexts(texts).terms()
        return to_list_array(
            np.concatenate(terms).view(np.int64),
            [len(doc_terms) for doc_terms in terms],
        )

    def strength_excluding(fold: int | None) -> Column:
        is_included = ~F.col("fold").eqNullSafe(fold)
        return _term_strength(
            F.count_if(is_included & (F.col("label") == 1)),
            F.count_if(is_included),
            toxic_share,
        )

    term = F.explode_outer(map_texts(F.col("text"), extract_terms, "array<long>"))
    terms_table = (
        examples_df.select("fold", "label", term.alias("term"))
        .groupBy("term")
        .agg(
            _counts_by_fold_and_label(),
            F.greatest(*map(strength_excluding, [None, *range(NUM_FOLDS)])).alias(
                "strength"
            ),
        )
        .filter(F.col("term").isNotNull() & (F.col("strength") >= MIN_TERM_STRENGTH))
        .toArrow()
    )
    counts = terms_table["counts"].combine_chunks().flatten().to_numpy()
    return terms_table["term"].to_numpy().view(np.uint64), counts.reshape(
        -1, NUM_FOLDS, 2
    )
