"""Language identification with a string kernel (Ionescu et al., 2014) and kernel ridge regression.

The kernel counts the character n-grams of length up to ``MAX_NGRAM_LENGTH`` that two texts share, normalized so that
self-similarity is 1. The Nyström method approximates the full kernel matrix from a bounded set of landmark texts,
and a one-vs-rest ridge regression is fitted for each language.

Presence features saturate on long texts, which contain nearly every n-gram. Each text is therefore split evenly into
segments of at most ``SEGMENT_CHARACTERS``, and their scores are averaged. Scoring is a single pass with no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    substr,
    when,
    xxhash64,
)

from fareloom.llm.arrays import (
    MAX_SLICE_BYTES,
    slice_by_size,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    concat_ranges,
)
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import document_id, document_text, in_fold, read_corpus_table

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SEGMENT_CHARACTERS = 4096
FEATURE_BITS = 16
MAX_LANGUAGES = 512

# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEGMENTS_PER_BATCH = 32
_MIN_EXCERPT_LENGTH = 16


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have one row per hashed n-gram and one column per entry in ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray


def iter_feature_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text indices and feature vectors for each batch of segments.

    Each vector has unit norm, with equal values at the hashes of the segment's lowercased n-grams. The dot product of
    two vectors is their kernel value.
    """
    for text_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES
    ):
        lowercased = pc.utf8_lower(texts[text_slice])
        code_points = np.frombuffer(
            to_bytes_and_offsets(lowercased)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        lengths = pc.utf8_length(lowercased).to_numpy().astype(np.int64)
        segment_counts = -(-lengths // SEGMENT_CHARACTERS)
        text_indices = np.repeat(np.arange(len(lengths)), segment_counts)
        segment_sizes = (
            lengths[text_indices]
            + concat_ranges(np.zeros_like(segment_counts), segment_counts)
        ) // segment_counts[text_indices]
        offsets = lengths_to_offsets(segment_sizes)
        for start in range(0, len(text_indices), _SEGMENTS_PER_BATCH):
            stop = min(start + _SEGMENTS_PER_BATCH, len(text_indices))
            yield text_slice.start + text_indices[start:stop], _build_presence_vectors(
                code_points[offsets[start] : offsets[stop]], segment_sizes[start:stop]
            )


def _build_presence_vectors(
    code_points: np.ndarray, segment_sizes: np.ndarray
) -> np.ndarray:
    presence = np.zeros((len(segment_sizes) + 1, 1 << FEATURE_BITS), bool)
    row_offsets = np.repeat(
        np.arange(len(segment_sizes)) << FEATURE_BITS, segment_sizes
    )
    segment_ends = np.cumsum(segment_sizes)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        presence.reshape(-1)[
            row_offsets[: len(hashes)] + (hashes >> 32 - FEATURE_BITS)
        ] = True
        # Longer n-grams starting here would cross the segment boundary, so redirect them to a scratch row.
        row_offsets[(segment_ends - shift - 1)[segment_sizes > shift]] = (
            len(segment_sizes) << FEATURE_BITS
        )
    feature_counts = np.array(
        [np.count_nonzero(row) for row in presence[:-1]], np.float32
    )
    return presence[:-1] * feature_counts[:, None] ** -0.5


def _sample_training_examples(
    documents: DataFrame, examples_per_language: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Sample excerpts from at most ``examples_per_language`` distinct texts per language.

    Return the excerpts, with their language index (``number``) and ``rank``, and the sorted languages. The texts with
    the smallest hashes are selected. An approximate distinct count per language sets a hash threshold that passes about
    twice the required number, and only those texts are shuffled. Excerpts range from a few words to a full segment so
    that the model also trains on short texts.
    """
    text = document_text()
    language = col("lang").cast("string")
    labelled = documents.filter(language.isNotNull() & text.rlike(r"\p{L}"))
    labelled = labelled.select(
        language.alias("lang"), xxhash64(text).alias("draw"), text.alias("text")
    )
    approx_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(approx_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    hash_thresholds = {
        name: ((2 * examples_per_language + 100) / count - 0.5) * 2**64
        for name, count in sorted(approx_counts)
    }

    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    language_index = (
        array_position(
            lit(list(hash_thresholds)).cast("array<string>"), col("lang")
        ).cast("int")
        - 1
    )
    size_exponent = pmod(xxhash64("draw"), lit(1024)) / 1023
    size = (
        _MIN_EXCERPT_LENGTH
        * F.pow(SEGMENT_CHARACTERS / _MIN_EXCERPT_LENGTH, size_exponent)
    ).cast("int")
    start = pmod("draw", greatest(length("text") - size + 1, lit(1))).cast("int") + 1
    sampled = labelled.filter(
        col("draw")
        <= get(
            lit(list(hash_thresholds.values())).cast("array<double>"), language_index
        )
    )
    excerpts = sampled.select(
        "lang",
        "draw",
        language_index.alias("number"),
        substr("text", start, size).alias("text"),
    )
    examples = (
        excerpts.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= examples_per_language)
    )
    return checkpoint(examples, "language-examples"), tuple(hash_thresholds)


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: list[str], languages: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's flattened K'[K Y], where K is the example-landmark kernel and Y the one-hot labels."""
    active_features, basis = _build_landmark_vectors(landmarks)
    sums = np.zeros((len(landmarks), len(landmarks) + languages))
    for batch in batches:
        targets = np.eye(languages)[batch["number"].to_numpy()]
        for text_indices, vectors in iter_feature_batches(batch["text"]):
            kernel = (vectors[:, active_features] @ basis.T).astype(np.float64)
            sums += kernel.T @ np.hstack([kernel, targets[text_indices]])
    yield pa.record_batch(
        {"sums": to_list_array(sums.ravel(), np.array([0, sums.size]))}
    )


def _build_landmark_vectors(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of features present in any landmark, and the landmark vectors restricted to them."""
    texts = pa.array(landmarks, pa.string())
    active_features = np.flatnonzero(
        sum(vectors.sum(axis=0) for _, vectors in iter_feature_batches(texts))
    )
    return active_features, np.vstack(
        [vectors[:, active_features] for _, vectors in iter_feature_batches(texts)]
    )


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.03,
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text`` on at most ``examples_per_language`` distinct texts per language.

    The ``landmarks`` are split evenly across languages, with at least one each. Rows with a null ``lang`` or no letters
    are ignored, and texts are deduplicated. If there are no training examples, the model has no languages.
    """
    examples, languages = _sample_training_examples(documents, examples_per_language)
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, weights)
    landmark_rows = examples.filter(
        col("rank") <= max(1, landmarks // len(languages))
    ).select("number", "rank", "text")
    landmark_texts = [row.text for row in sorted(landmark_rows.collect())]
    accumulate_partition = partial(
        _accumulate_normal_equations, landmarks=landmark_texts, languages=len(languages)
    )
    partial_sums = examples.mapInArrow(accumulate_partition, "sums array<double>")
    totals = (
        partial_sums.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    gram, moments = np.hsplit(
        totals.sort_by("pos")["total"].to_numpy().reshape(len(landmark_texts), -1),
        [len(landmark_texts)],
    )

    active_features, basis = _build_landmark_vectors(landmark_texts)
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
    projection = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    coefficients = np.linalg.solve(
        projection.T @ gram @ projection + ridge * np.eye(above_cutoff.sum()),
        projection.T @ moments,
    )
    # Evaluating the landmark kernel and applying the coefficients are both linear, so precompute one weight matrix.
    weights[active_features] = basis.T @ (projection @ coefficients).astype(np.float32)
    return LanguageModel(languages, weights)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    labels = np.array([*model.languages, UNDETERMINED])

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        score_sums = np.zeros((len(texts), len(labels)))
        segment_counts = np.zeros(len(texts))
        for text_indices, vectors in iter_feature_batches(texts):
            np.add.at(
                score_sums[:, :-1], text_indices, vectors @ broadcast_weights.value
            )
            np.add.at(segment_counts, text_indices, 1)
        score_sums[:, -1] = np.where(segment_counts, -np.inf, np.inf)
        score = np.clip(
            score_sums[:, :-1].max(axis=1, initial=0) / np.maximum(segment_counts, 1),
            0,
            1,
        )
        return pa.StructArray.from_arrays(
            [labels[score_sums.argmax(axis=1)], score], ["lang_pred", "score"]
        )

    return predict(when(document_text().rlike(r"\p{L}"), document_text()).otherwise(""))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, replacing any existing columns with those names.

    The prediction depends only on the full ``text``. The score is the highest regression output: near 1 for an
    unambiguous text and near 0 for one unlike any training example. Ties go to the language that sorts first. Texts
    that are null or have no letters are labelled ``und`` with score 0, as are all texts if the model has no languages.
    """
    prediction = _predict_language(documents.sparkSession, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``, adding no columns."""
    languages = [
        name
        for name in (model.languages if wanted is None else wanted)
        if name != UNDETERMINED
    ]
    prediction = _predict_language(documents.sparkSession, model)
    return documents.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to evaluate accuracy."""
    return in_fold(4, 2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained only on documents that are not ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )
    return predictions.select(
        document_id().alias("doc_id"),
        held_out().alias("held_out"),
        "lang_pred",
        "score",
    )
