"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few language-independent statistics, transformed to be approximately normally distributed.
One Gaussian is fitted per class, with its covariance shrunk towards the pooled covariance and towards its diagonal.
The score is the posterior probability of the good class, computed from the difference of the two log densities.

The label join shuffles only the statistics, and only per-class sums are collected, so every labelled row is used.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit

from fareloom.llm.arrays import matrix_to_list_array, list_array_to_matrix
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import document_id, document_text, in_fold, read_corpus_table

DEFAULT_QUALITY_THRESHOLD = 0.3

# Approximate value of each ratio in plain prose. The ratios of short texts are smoothed towards these baselines.
PROSE_BASELINE_RATIOS = {
    "capitals_among_letters": 0.03,
    "digits_among_characters": 0.01,
    "signs_among_characters": 0.03,
    "words_ending_in_a_sign": 0.15,
    "words_without_letter_or_digit": 0.0,
    "words_equal_to_the_one_before": 0.0,
    "words_seen_just_before": 0.15,
    "commonest_word": 0.06,
}

_PRIOR_WORDS = 25
_CHARACTERS_PER_WORD = 6
_LOOKBACK_WORDS = 50
_MIN_VARIANCE = 1e-4
_BLANK, _SIGN, _DIGIT, _SMALL, _CAPITAL = range(5)


def _classify_char(char: str) -> int:
    if char.isspace():
        return _BLANK
    category = unicodedata.category(char)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(category[0], _SIGN)
    )


def _compute_ratio_counts(
    text: str, char_class_cache: np.ndarray
) -> list[tuple[int, int]]:
    """Return the numerator and denominator of each ratio in ``PROSE_BASELINE_RATIOS``.

    ``char_class_cache`` maps code points to character classes, with -1 for unseen ones, and is updated in place.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    if (char_classes := char_class_cache[code_points]).min() < 0:
        uncached = np.unique(code_points[char_classes < 0])
        char_class_cache[uncached] = [
            _classify_char(chr(code_point)) for code_point in uncached
        ]
        char_classes = char_class_cache[code_points]
    class_counts = np.bincount(char_classes, minlength=_CAPITAL + 1)
    starts, stops = (
        (np.flatnonzero(np.diff(char_classes == _BLANK)) + 1).reshape(-1, 2).T
    )
    words = text.lower().split()
    num_distinct = sum(
        len(set(words[start : start + _LOOKBACK_WORDS]))
        for start in range(0, len(words), _LOOKBACK_WORDS)
    )
    return [
        (class_counts[_CAPITAL], class_counts[_CAPITAL] + class_counts[_SMALL]),
        (class_counts[_DIGIT], len(text)),
        (class_counts[_SIGN], len(text)),
        (np.count_nonzero(char_classes[stops - 1] == _SIGN), len(words)),
        (
            np.count_nonzero(np.maximum.reduceat(char_classes, starts) == _SIGN),
            len(words),
        ),
        (sum(map(str.__eq__, words, words[1:])), len(words)),
        (len(words) - num_distinct, len(words)),
        (max(Counter(words).values(), default=0), len(words)),
    ]


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    char_class_cache = np.full(0x110000, -1, np.int8)
    counts = np.array(
        [_compute_ratio_counts(text.as_py(), char_class_cache) for text in texts]
    ).reshape(-1, len(PROSE_BASELINE_RATIOS), 2)
    prior = _PRIOR_WORDS * np.array(
        [
            1 if "word" in name else _CHARACTERS_PER_WORD
            for name in PROSE_BASELINE_RATIOS
        ]
    )
    ratios = (
        counts[:, :, 0] + prior * np.array(list(PROSE_BASELINE_RATIOS.values()))
    ) / (counts[:, :, 1] + prior)
    return matrix_to_list_array(np.arcsin(np.sqrt(ratios)))


def text_statistics() -> Column:
    """Compute the ratios in ``PROSE_BASELINE_RATIOS`` over the full ``text``.

    The arcsine square root transform is applied to each ratio to stabilise its variance.
    """
    return arrow_udf(_compute_batch_statistics, "array<double>")(document_text())


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the joint log density of each row and this class, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitening, statistics - self.mean)
        ).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian


def _compute_class_moments(labelled_df: DataFrame) -> list[np.ndarray]:
    """Sum the outer products of ``[1, *statistics]`` for the bad and the good class, in that order."""
    terms = [
        lit(1.0),
        *(col("statistics")[i] for i in range(len(PROSE_BASELINE_RATIOS))),
    ]
    products = array(
        *(
            F.sum(left * right)
            for left, right in combinations_with_replacement(terms, 2)
        )
    )
    sums_by_class = dict(
        labelled_df.groupBy(col("quality") == 1).agg(products).collect()
    )
    moments = [np.zeros((len(terms), len(terms))) for _ in range(2)]
    for is_good, moment in zip((False, True), moments):
        moment[np.triu_indices(len(terms))] = moment.T[np.triu_indices(len(terms))] = (
            sums_by_class.get(is_good, 0)
        )
    return moments


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on the (``doc_id``, ``statistics``) rows whose id has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance and by ``shrinkage`` towards its
    diagonal. Null ids and other label values are ignored, rows are deduplicated, and an id with both labels counts for
    both classes. If a class has no examples, every text gets the same score: the fraction of good labels, with
    add-one smoothing.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .select(document_id().alias("doc_id"), "quality")
        .distinct()
    )
    moments = _compute_class_moments(
        statistics.select("doc_id", "statistics")
        .distinct()
        .join(valid_labels_df, "doc_id")
    )
    counts = [moment[0, 0] for moment in moments]
    identity = np.eye(len(PROSE_BASELINE_RATIOS))
    if not all(counts):
        return QualityModel(
            *(Gaussian.of(identity[0], identity, count + 1) for count in counts)
        )
    means = [moment[0, 1:] / count for moment, count in zip(moments, counts)]
    scatters = [
        moment[1:, 1:] - np.outer(moment[0, 1:], mean)
        for moment, mean in zip(moments, means)
    ]
    gaussians = []
    for count, mean, scatter in zip(counts, means, scatters):
        pooled_cov = (1 - pooling) * scatter / count + pooling * sum(scatters) / sum(
            counts
        )
        shrunk_cov = (1 - shrinkage) * pooled_cov + (
            shrinkage * pooled_cov.diagonal() + _MIN_VARIANCE
        ) * identity
        gaussians.append(Gaussian.of(mean, shrunk_cov, count + 1))
    return QualityModel(*gaussians)


def quality_score(model: QualityModel, statistics: Column) -> Column:
    """Return the probability that a text is good, given its :func:`text_statistics`.

    Null and empty texts fall back to the baseline ratios and score like plain prose. Identical texts get equal scores.
    """

    @arrow_udf("double")
    def compute_posterior(features: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(features)
        return pa.array(
            np.exp(
                -np.logaddexp(
                    0, model.bad.log_density(matrix) - model.good.log_density(matrix)
                )
            )
        )

    return compute_posterior(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each input row. Other columns are ignored."""
    return documents.select(
        document_id().alias("doc_id"), text_statistics().alias("statistics")
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, preserving the schema. No text is shuffled."""
    return documents.filter(quality_score(model, text_statistics()) >= min_score)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training to measure accuracy."""
    return in_fold(5, 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained only on the labels that are not ``held_out``."""
    statistics_df = checkpoint(
        compute_document_statistics(read_corpus_table(spark, data_dir, "documents")),
        "statistics",
    )
    model = fit_quality_model(
        statistics_df, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    score = quality_score(model, col("statistics"))
    scored_df = statistics_df.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    )
