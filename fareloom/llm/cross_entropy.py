"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is fitted on the target documents and one on the whole corpus. Both use the same order, smoothing
and byte-level vocabulary, so they are comparable and there are no out-of-vocabulary tokens. A document scores low
if its cross-entropy is lower under the target model than under the background model.

Smoothing is interpolated absolute discounting with a discount of 1, over add-one unigrams. Singleton n-grams therefore
contribute nothing, so a document gains little from being in the training data. A token's log probability is a sum of
one weight per n-gram ending at that token, and the models are stored as a table of those weights.

N-gram counts are aggregated map-side before the shuffle. For scoring, a bounded number of the most frequent n-grams
is broadcast and the rest are joined, so hot keys never reach the join and the table can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    try_divide,
)
from tokenizers import Tokenizer

from fareloom.llm.arrays import lengths_to_offsets, to_list_array, split_text_batches
from fareloom.llm.byte_bpe import MULTILINGUAL_RANKS_FILE, load_tiktoken_definition
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import document_text, select_id_and_text, read_corpus_table
from fareloom.llm.tokenizing import Tokens, broadcast_encoder, resolve_tokenizer_path
from fareloom.operators.joins import broadcast_if_small

MODEL_NAMES = ("target", "background")

# Weights are fixed-point integers in units of this many bits, so sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class NgramModels:
    """Fitted models. ``weights`` has one row per ``ngram``, with its background ``count`` and its cost in each model."""

    weights: DataFrame
    definition: str
    order: int


def _get_ngram_base(definition: str) -> int:
    """Return the radix for encoding n-grams as integers. Digits are token id + 1; the highest is the boundary token."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 3


def _extract_ngrams(
    tokens: Tokens, base: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of every length ending at each token and each document's end, plus the document offsets.

    An n-gram may start at the boundary token before its document. One that would start earlier is encoded as 0.
    """
    digits = np.insert(tokens.ids.astype(np.int64) + 1, tokens.bounds[1:], base - 1)
    offsets = tokens.bounds + np.arange(len(tokens.bounds))
    ngrams = [digits]
    for length in range(2, order + 1):
        context = np.roll(ngrams[-1], 1)
        context[offsets[:-1]] = base - 1 if length == 2 else 0
        ngrams.append((context * base + digits) * (context > 0))
    return np.stack(ngrams, axis=1), offsets


def _count_ngrams(
    flagged_documents: DataFrame, definition: str, base: int, order: int
) -> DataFrame:
    """Count n-grams for both models, given rows with ``text`` and one boolean membership column per model."""
    get_encoder = broadcast_encoder(flagged_documents.sparkSession, definition)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ngrams, offsets = _extract_ngrams(
                get_encoder().encode(batch["text"]), base, order
            )
            codes, unique_ngrams = pd.factorize(ngrams.ravel())
            counts = {}
            for model in MODEL_NAMES:
                in_model = np.repeat(
                    batch[model].to_numpy(zero_copy_only=False),
                    np.diff(offsets) * order,
                )
                counts[model] = np.bincount(
                    codes[in_model], minlength=len(unique_ngrams)
                )
            yield pa.record_batch({"ngram": unique_ngrams, **counts})

    partial_counts = flagged_documents.mapInArrow(
        count_partition, "ngram bigint, target bigint, background bigint"
    ).where(col("ngram") > 0)
    return partial_counts.groupBy("ngram").sum(*MODEL_NAMES).toDF("ngram", *MODEL_NAMES)


def _compute_ngram_weights(counts: DataFrame, base: int, order: int) -> DataFrame:
    """Convert n-gram counts to additive costs, from unigrams up to the highest order.

    An n-gram's ``gain`` is the ratio of its last token's probability to the backoff probability. Its ``backoff`` is
    the probability mass reserved for shorter contexts when predicting the next token. Join skew is bounded: no key
    has more rows than the vocabulary size.
    """

    def per_model_columns(suffix: str, build_column) -> list[Column]:
        return [build_column(model).alias(f"{model}{suffix}") for model in MODEL_NAMES]

    def discounted_count(model: str) -> Column:
        return greatest(col(model) - 1, lit(0))

    def cost(model: str) -> Column:
        return F.round(
            -log2(col(f"{model}_gain") * col(f"{model}_backoff")) / _WEIGHT_UNIT
        ).cast("bigint")

    def backoff_prob(model: str) -> Column:
        return col(f"context.{model}_backoff") * col(f"shorter.{model}_chance")

    def interpolated_prob(model: str) -> Column:
        return discounted_count(model) / greatest(
            f"context.{model}", lit(1)
        ) + backoff_prob(model)

    unigrams = counts.where(col("ngram") < base)
    totals = unigrams.agg(
        *per_model_columns("", lambda model: coalesce(F.sum(model), lit(0)) + base - 1)
    ).first()
    order_df = (
        counts.sparkSession.range(1, base)
        .toDF("ngram")
        .join(unigrams, "ngram", "left")
        .fillna(0)
    )
    order_df = order_df.select(
        "*",
        *per_model_columns("_chance", lambda model: (col(model) + 1) / totals[model]),
    )
    order_df = order_df.select(
        "*", *per_model_columns("_gain", lambda model: col(f"{model}_chance"))
    )
    lower_order_dfs = []
    for length in range(2, order + 1):
        ngram_counts = counts.where(
            col("ngram").between(base ** (length - 1), base**length - 1)
        )
        context_key = expr(f"ngram div {base}")
        suffix_key = col("ngram") % base ** (length - 1)
        discounted_totals = ngram_counts.groupBy(context_key.alias("ngram")).agg(
            *per_model_columns("_spent", lambda model: F.sum(discounted_count(model)))
        )
        backoff_weights = per_model_columns(
            "_backoff",
            lambda model: 1 - coalesce(try_divide(f"{model}_spent", model), lit(0.0)),
        )
        lower_order_dfs.append(
            checkpoint(
                order_df.join(discounted_totals, "ngram", "left").select(
                    *order_df.columns, *backoff_weights
                ),
                "ngrams",
            )
        )
        lower_order_lookup = lower_order_dfs[-1].select("ngram", struct("*"))
        order_df = (
            ngram_counts.join(
                lower_order_lookup.toDF("context_key", "context"),
                context_key == col("context_key"),
            )
            .join(
                lower_order_lookup.toDF("shorter_key", "shorter"),
                suffix_key == col("shorter_key"),
            )
            .select(
                *ngram_counts.columns,
                *per_model_columns("_chance", interpolated_prob),
                *per_model_columns(
                    "_gain", lambda m: interpolated_prob(m) / backoff_prob(m)
                ),
            )
        )
    highest_order_df = order_df.select(
        "*", *per_model_columns("_backoff", lambda model: lit(1.0))
    )
    all_orders_df = reduce(DataFrame.unionByName, lower_order_dfs, highest_order_df)
    return all_orders_df.select(
        "ngram", col("background").alias("count"), *per_model_columns("", cost)
    )


def fit_ngram_models(
    documents: DataFrame,
    in_target: Column,
    definition: str,
    order: int = 2,
    in_background: Column | bool = True,
) -> NgramModels:
    """Fit the target and background models in one pass, each on the ``text`` of the rows matching its condition.

    Duplicate rows are all counted, and null text is treated as empty. A model with no training rows is uniform.
    """
    base = _get_ngram_base(definition)
    if order < 1 or base**order >= 2**63:
        raise ValueError(
            f"n-grams of {order} tokens of this vocabulary do not fit into 64 bits"
        )
    flags = (
        lit(condition).eqNullSafe(True).alias(model)
        for condition, model in zip((in_target, in_background), MODEL_NAMES)
    )
    counts = _count_ngrams(
        documents.select(document_text().alias("text"), *flags), definition, base, order
    )
    counts = checkpoint(
        counts.where((col("ngram") < base) | (greatest(*MODEL_NAMES) > 1)),
        "ngram-counts",
    )
    return NgramModels(
        checkpoint(_compute_ngram_weights(counts, base, order), "ngram-weights"),
        definition,
        order,
    )


def _build_frequent_ngram_filter(weights: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent n-grams, based on their count's bit length."""
    bit_length = F.length(F.bin("count"))
    running_total = 0
    for num_bits, num_ngrams in sorted(
        weights.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_ngrams) > limit:
            return bit_length > num_bits
    return lit(True)


def score_documents(
    documents: DataFrame, models: NgramModels, max_broadcast_ngrams: int = 1 << 20
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    Losses are mean bits per token, and the score is target loss minus background loss: lower is closer to the target.
    End-of-text counts as a token, so null and empty texts have one. Duplicate rows and null ``doc_id`` rows are scored
    as usual, and other columns are ignored. ``max_broadcast_ngrams`` affects performance only.
    """
    is_frequent = _build_frequent_ngram_filter(models.weights, max_broadcast_ngrams)
    base = _get_ngram_base(models.definition)
    order = models.order
    frequent_weights = (
        models.weights.where(is_frequent).select("ngram", *MODEL_NAMES).toArrow()
    )
    costs = [np.append(frequent_weights[model].to_numpy(), 0) for model in MODEL_NAMES]
    cost_lookup_bc = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_weights["ngram"].to_numpy()), costs)
    )
    get_encoder = broadcast_encoder(documents.sparkSession, models.definition)

    def sum_frequent_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, frequent_costs = cost_lookup_bc.value
        for batch in split_text_batches(batches):
            ngrams, offsets = _extract_ngrams(
                get_encoder().encode(batch["text"]), base, order
            )
            ngrams, offsets = ngrams.ravel(), offsets * order
            positions = index.get_indexer(ngrams)
            sums = {
                model: np.add.reduceat(cost[positions], offsets[:-1])
                for model, cost in zip(MODEL_NAMES, frequent_costs)
            }
            is_rare = (positions < 0) & (ngrams > 0)
            rare_ngrams = to_list_array(
                ngrams[is_rare], lengths_to_offsets(is_rare)[offsets]
            )
            token_counts = np.diff(offsets) // order
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    **sums,
                    "rare": rare_ngrams,
                }
            )

    schema = "doc_id bigint, n_tokens bigint, target bigint, background bigint, rare array<bigint>"
    partial_costs = select_id_and_text(documents).mapInArrow(sum_frequent_costs, schema)
    partial_costs = checkpoint(
        partial_costs.withColumn("row", monotonically_increasing_id()), "common-costs"
    )
    rare_costs = (
        partial_costs.select("row", explode("rare").alias("ngram"))
        .join(models.weights.where(~is_frequent), "ngram")
        .groupBy("row")
        .agg(*(F.sum(model).alias(f"{model}_rare") for model in MODEL_NAMES))
    )
    total_bits = (
        (col(model) + coalesce(f"{model}_rare", lit(0))) * _WEIGHT_UNIT
        for model in MODEL_NAMES
    )
    losses = [
        (total / col("n_tokens")).alias(f"{model}_loss")
        for model, total in zip(MODEL_NAMES, total_bits)
    ]
    scored = partial_costs.join(rare_costs, "row", "left").select(
        "doc_id", "n_tokens", *losses
    )
    return scored.withColumn("score", col("target_loss") - col("background_loss"))


def cross_entropy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with bigram models, using high-quality documents as the target and all as the background."""
    documents = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    positive_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id", "quality")
    )
    labelled = documents.join(
        broadcast_if_small(positive_labels.distinct()), "doc_id", "left"
    )
    models = fit_ngram_models(
        labelled,
        col("quality") == 1,
        load_tiktoken_definition(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)),
    )
    return score_documents(documents, models)
