"""Tests for the string kernel against n-gram sets and for held-out language identification accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import language
from fareloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    iter_feature_batches,
)
from tests.llm.samples import SYLLABLES, sort_rows, make_documents, prose, read_rows
from tests.plans import physical_plan

EXAMPLES = [
    (i, prose(20 + 5 * i, i, lang), lang) for i in range(60) for lang in SYLLABLES
]


def ngrams(text: str) -> set[str]:
    return {
        text.lower()[start : start + n]
        for n in range(1, 5)
        for start in range(len(text) - n + 1)
    }


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(ngrams, right)]
            for a in map(ngrams, left)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_and_duplicate_rows = [
        (1, None, "zz"),
        (2, "123 !", "zz"),
        (3, prose(50, 3), None),
        *[EXAMPLES[0]] * 500,
    ]
    return fit_language_model(
        make_documents(spark, EXAMPLES + invalid_and_duplicate_rows),
        examples_per_language=50,
        landmarks=60,
    )


def test_feature_dot_products_match_blended_spectrum_kernel():
    texts = ["Banana band", "a", "ab", "nab 字🙂 Ana", "xyz"]
    [(row_indices, vectors)] = iter_feature_batches(pa.array(["", *texts]))
    assert row_indices.tolist() == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        vectors @ vectors.T, reference_kernel(texts, texts), atol=1e-6
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    train_texts = ["kalo mitu", "rane kalo", "überung", "keit über"]
    eval_texts = ["kalo rane", "über pf"]
    fitted_model = fit_language_model(
        make_documents(spark, zip(range(4), train_texts, ["aa", "aa", "bb", "bb"])),
        ridge=0.5,
    )
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts) + 0.5 * np.eye(4),
        np.repeat(np.eye(2), 2, axis=0),
    )
    predictions = (
        identify_languages(make_documents(spark, enumerate(eval_texts)), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb"]
    assert [row.score for row in predictions] == pytest.approx(
        (reference_kernel(eval_texts, train_texts) @ dual_coef).max(axis=1), abs=1e-5
    )


def test_predicts_expected_languages_for_edge_cases(spark, model):
    mostly_cc = prose(2000, "start", "aa") + prose(300_000, "rest", "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² 🙂 !"),
        (4, "Keitlich"),
        (4, "Keitlich"),
        (None, mostly_cc, "aa"),
        (6, "字字 字"),
    ]
    predictions_df = identify_languages(make_documents(spark, rows), model)
    scores = {
        (row.doc_id, row.lang_pred): row.score for row in predictions_df.collect()
    }
    assert model.languages == ("aa", "bb", "cc")
    assert predictions_df.count() == len(rows)
    assert scores[1, "und"] == scores[2, "und"] == scores[3, "und"] == 0
    assert 0.5 < scores[4, "bb"] <= 1 and 0.9 < scores[None, "cc"] <= 1
    assert [score < 0.2 for (doc_id, _), score in scores.items() if doc_id == 6] == [
        True
    ]


def test_filter_preserves_schema_and_scores_each_text_once(spark, model):
    input_df = make_documents(
        spark,
        [(1, prose(40, "x")), (2, prose(40, "y", "bb")), (3, "字字 字"), (4, None)],
    )
    filtered_df = filter_by_language(input_df, model)
    assert (filtered_df.dtypes, sort_rows(filtered_df.select("doc_id", "score"))) == (
        input_df.dtypes,
        [(1, "extra"), (2, "extra")],
    )
    assert physical_plan(filtered_df).count("guess(") == 1
    assert sort_rows(
        filter_by_language(input_df, model, wanted=["bb"]).select("doc_id")
    ) == [(2,)]


def test_empty_training_set_predicts_undetermined_language(spark, model):
    empty_model = fit_language_model(make_documents(spark, []))
    predictions_df = identify_languages(
        make_documents(spark, [(1, "kalo")]), empty_model
    )
    assert sort_rows(predictions_df.select("lang_pred", "score")) == [("und", 0)]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")
    }
    predictions = language.predicted_languages(spark, medium_data).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in true_labels
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (i, prose(30, i), "secret" if zlib.crc32(str(i).encode()) % 4 == 2 else "aa")
        for i in range(40)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred
        for row in language.predicted_languages(spark, str(tmp_path)).collect()
    } == {"aa"}
