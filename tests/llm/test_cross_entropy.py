"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from fareloom.llm import cross_entropy
from fareloom.llm.cross_entropy import fit_ngram_models, score_documents
from tests.llm.samples import make_documents, edge_case_documents, prose, read_rows

BOUNDARY_TOKEN = -1


class ReferenceModel:
    def __init__(self, rows, encoding, order: int):
        self.encoding = encoding
        self.order = order
        self.followers = defaultdict(Counter)
        for contexts, token in (step for _, text in rows for step in self.steps(text)):
            for context in contexts:
                self.followers[context][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.followers.items()
        }

    def steps(self, text):
        tokens = [
            BOUNDARY_TOKEN,
            *self.encoding.encode_ordinary(text or ""),
            BOUNDARY_TOKEN,
        ]
        for pos in range(1, len(tokens)):
            yield [
                tuple(tokens[pos - n : pos]) for n in range(min(self.order, pos + 1))
            ], tokens[pos]

    def chance(self, contexts, token) -> float:
        probability = (self.followers[()][token] + 1) / (
            self.totals.get((), 0) + self.encoding.n_vocab + 1
        )
        for context in filter(self.totals.get, contexts[1:]):
            token_counts = self.followers[context]
            probability = (
                max(token_counts[token] - 1, 0) + len(token_counts) * probability
            ) / self.totals[context]
        return probability

    def loss(self, text) -> float:
        return np.mean([-log2(self.chance(*step)) for step in self.steps(text)])


def to_sorted_array(rows) -> np.ndarray:
    return np.array(
        sorted((-99 if row[0] is None else row[0], *row[1:]) for row in rows), float
    )


def test_reference_model_probabilities_sum_to_one(plain_encoding):
    model = ReferenceModel([(1, prose(500, 1))], plain_encoding, 3)
    contexts, _ = list(model.steps(prose(500, 1)))[7]
    assert sum(
        model.chance(contexts, token)
        for token in range(BOUNDARY_TOKEN, plain_encoding.n_vocab)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_ngrams"), [(1, 0), (2, 10**6), (3, 200)])
def test_losses_match_reference_for_edge_cases_and_unseen_documents(
    spark, byte_definition, plain_encoding, order, broadcast_ngrams
):
    target = [(i, prose(100, i % 15, "bb")) for i in range(100, 120)] + [(120, "")] * 2
    background = [*edge_case_documents(0), *target[:12]]
    eval_rows = [
        *background,
        (200, prose(100, "new", "bb")),
        (201, prose(100, "new", "cc")),
    ]
    corpus_df = make_documents(spark, edge_case_documents(0) + target)
    in_background = expr("doc_id < 112 OR doc_id IS NULL")
    models = fit_ngram_models(
        corpus_df, col("doc_id") >= 100, byte_definition, order, in_background
    )
    actual = score_documents(
        make_documents(spark, eval_rows), models, broadcast_ngrams
    ).collect()
    reference_models = [
        ReferenceModel(rows, plain_encoding, order) for rows in (target, background)
    ]
    losses = [
        (
            i,
            len(plain_encoding.encode_ordinary(text or "")) + 1,
            *(model.loss(text) for model in reference_models),
        )
        for i, text in eval_rows
    ]
    np.testing.assert_allclose(
        to_sorted_array(actual),
        to_sorted_array((*row, row[2] - row[3]) for row in losses),
        atol=1e-6,
    )
    assert {row.doc_id: row.score < 0 for row in actual if row.doc_id in (10, 200)} == {
        10: False,
        200: True,
    }


def test_empty_training_set_gives_uniform_distribution(
    spark, byte_definition, plain_encoding
):
    models = fit_ngram_models(make_documents(spark, []), lit(True), byte_definition)
    [row] = score_documents(make_documents(spark, [(1, "kalo mitu")]), models).collect()
    assert (row.target_loss, row.score) == pytest.approx(
        (log2(plain_encoding.n_vocab + 1), 0)
    )
    assert score_documents(make_documents(spark, []), models).collect() == []


def test_rejects_ngrams_exceeding_64_bits(spark, byte_definition):
    with pytest.raises(ValueError, match="64 bits"):
        fit_ngram_models(make_documents(spark, []), lit(True), byte_definition, order=5)


def test_high_quality_documents_score_lower_on_sample_corpus(spark, medium_data):
    scores = dict(
        cross_entropy.cross_entropy_differences(spark, medium_data)
        .select("doc_id", "score")
        .collect()
    )
    label_rows = read_rows(medium_data, "labels")
    low_quality_scores, high_quality_scores = (
        np.array(
            [scores[row["doc_id"]] for row in label_rows if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert len(scores) == len(read_rows(medium_data, "documents"))
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.9
