"""Tests for the quality classifier against the Gaussian discriminant formula and for its held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fareloom.llm import quality
from fareloom.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_documents,
    prose,
    read_rows,
    make_table,
    words,
)


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: uppercase exclamations, pipe-separated words or a single repeated word."""
    sampled_words = words(count, seed)
    return [
        "!! ".join(sampled_words).upper(),
        " | ".join(sampled_words),
        " ".join(sampled_words[:1] * count),
    ][seed % 3]


def labels(spark, rows):
    return make_table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def compute_scores(spark, model, rows) -> list[float]:
    statistics_df = compute_document_statistics(make_documents(spark, rows)).orderBy(
        "doc_id"
    )
    return [
        row[0]
        for row in statistics_df.select(
            quality_score(model, col("statistics"))
        ).collect()
    ]


TEXTS = [(i, (prose if i % 4 else junk)(40 + i, i)) for i in range(160)]
LABELS = [(i, int(i % 4 > 0)) for i in range(160)]


@pytest.fixture(scope="module")
def model(spark):
    statistics_df = compute_document_statistics(
        make_documents(spark, [*TEXTS, *TEXTS[:9], (None, "x"), (200, "y"), (201, "z")])
    )
    return fit_quality_model(
        statistics_df,
        labels(
            spark, [*LABELS, *LABELS[:30], (None, 1), (200, None), (201, 7), (999, 0)]
        ),
    )


def test_statistics_match_hand_computed_values(spark):
    [row] = compute_document_statistics(
        make_documents(spark, [(1, "Ab ab | é1!\n")])
    ).collect()
    numerators = np.array([1, 1, 2, 2, 1, 1, 1, 2])
    denominators = np.array([5, 12, 12, 4, 4, 4, 4, 4])
    prior_weights = np.array([150] * 3 + [25] * 5)
    expected = (
        numerators + prior_weights * list(quality.PROSE_BASELINE_RATIOS.values())
    ) / (denominators + prior_weights)
    assert np.sin(row.statistics) ** 2 == pytest.approx(expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, model):
    eval_rows = [(i, prose(60 - i, i) + " " + junk(i, 1)) for i in range(30)]
    train_features, eval_features = (
        np.array(
            [
                row.statistics
                for row in compute_document_statistics(make_documents(spark, rows))
                .orderBy("doc_id")
                .collect()
            ]
        )
        for rows in (TEXTS, eval_rows)
    )
    features_by_class = [
        train_features[np.array(LABELS)[:, 1] == label] for label in (0, 1)
    ]
    pooled_cov = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in features_by_class
    ) / len(train_features)
    weighted_densities = []
    for rows in features_by_class:
        blended_cov = 0.75 * np.cov(rows.T, bias=True) + 0.25 * pooled_cov
        covariance = 0.95 * blended_cov + np.diag(0.05 * blended_cov.diagonal() + 1e-4)
        deviations = eval_features - rows.mean(axis=0)
        density = (
            np.exp(
                -(deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1) / 2
            )
            / np.linalg.det(covariance) ** 0.5
        )
        weighted_densities.append((len(rows) + 1) * density)
    expected = weighted_densities[1] / sum(weighted_densities)
    assert expected.min() < 0.1 and expected.max() > 0.9
    assert compute_scores(spark, model, eval_rows) == pytest.approx(expected, abs=1e-6)


def test_filter_drops_low_quality_text_and_preserves_edge_cases_and_schema(
    spark, model
):
    input_df = make_documents(
        spark, [*edge_case_documents(0), *((i, junk(90, i)) for i in (50, 51, 52))]
    )
    filtered_df = filter_by_quality(input_df, model)
    assert (filtered_df.dtypes, sort_rows(filtered_df.select("doc_id", "text"))) == (
        input_df.dtypes,
        sort_rows(edge_case_documents(0)),
    )
    assert filter_by_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "expected"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, known, expected):
    prior_only_model = fit_quality_model(
        compute_document_statistics(make_documents(spark, TEXTS[:4])),
        labels(spark, known),
    )
    assert compute_scores(
        spark, prior_only_model, [*TEXTS[:2], (2, None)]
    ) == pytest.approx([expected] * 3)


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")
    }
    predictions = quality.quality_scores(spark, medium_data).collect()
    assert len(predictions) == len(read_rows(medium_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    make_documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    held_out_labels = [
        row for row in LABELS if zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]
    labels(spark, held_out_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert {
        row.score for row in quality.quality_scores(spark, str(tmp_path)).collect()
    } == {0.5}
