"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length chunks as fit, and the remainder is split according to the binary
representation of its length. Each chunk is one sequence, and sequences are bucketed by length so that full batches can
be sampled from a bucket. No sequence crosses a document boundary, and no padding or truncation is needed.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, crc32, lit, shiftright, xxhash64

from fareloom.llm.arrays import to_binary_array, lengths_to_offsets, split_text_batches
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import select_id_and_text, read_corpus_table
from fareloom.llm.tokenizing import (
    read_tokenizer,
    broadcast_encoder,
    resolve_tokenizer_path,
)
from fareloom.operators.positions import with_group_positions

WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_CHUNKS_PER_SORT_GROUP = 1024


def decompose_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, ordered longest first within each document."""
    chunk_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // chunk_lengths
    counts[:, 1:] %= 2
    return np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1)), np.repeat(
        np.tile(chunk_lengths, len(doc_lengths)), counts.ravel()
    )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_json: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the tokens into chunks, without a shuffle.

    Each chunk has a ``doc_id``, a ``start`` offset into the document's ``doc_tokens`` tokens, a ``length``, and token
    ``ids`` encoded as little-endian uint32. A null or empty text produces one chunk containing only ``end_id``.
    Duplicate rows and rows with a null ``doc_id`` are processed like any other. Other columns are ignored. Following
    the tokenizer's default, a special token's string within a text is encoded as that token's id.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the greatest length must be a power of two")
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_json)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = get_encoder().encode(batch["text"])
            token_ids = np.insert(tokens.ids.astype("<u4"), tokens.bounds[1:], end_id)
            doc_lengths = np.diff(tokens.bounds) + 1
            doc_indices, chunk_lengths = decompose_into_powers_of_two(
                doc_lengths, max_length
            )
            offsets = lengths_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    max_length: int = 2048,
    with_ids: bool = True,
) -> DataFrame:
    """Return the chunks from :func:`tokenize_and_chunk` as numbered sequences with an ``ids_crc32`` checksum.

    ``bucket`` is log2 of the length. ``bucket_position`` is the 0-based position within the bucket, in a pseudo-random
    order that depends only on the row contents, so consecutive positions form a batch. ``sequence_id`` is contiguous
    across all buckets, longest sequences first. ``offset``, the chunk's position within its sequence, is always 0. If
    ``with_ids`` is false, only the manifest is returned, and no token ids are stored or shuffled.
    """
    chunks = tokenize_and_chunk(
        documents, tokenizer_json, end_id, max_length
    ).withColumn("ids_crc32", crc32("ids"))
    chunks = checkpoint(chunks if with_ids else chunks.drop("ids"), "pieces")
    counts_by_length = dict(chunks.groupBy("length").count().collect())
    bucket_sizes = [
        counts_by_length.get(max_length >> shift, 0)
        for shift in range(max_length.bit_length())
    ]
    bucket_start_ids = lit(list(accumulate(bucket_sizes[:-1], initial=0))[::-1])

    # One bucket can hold most of the corpus, so sort it in groups that share a hash prefix to avoid skew.
    prefix_bits = max(1, (max(bucket_sizes) // _CHUNKS_PER_SORT_GROUP).bit_length())
    key_columns = ["doc_id", "start", "doc_tokens", "ids_crc32"]
    hashed_chunks = chunks.withColumns(
        {"draw": xxhash64(*key_columns), "copies": lit(1)}
    )
    ranked_chunks = with_group_positions(
        hashed_chunks,
        ["length"],
        ["draw", *key_columns],
        shiftright("draw", 64 - prefix_bits),
    )
    bucket = bit_count(col("length") - 1)
    return ranked_chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (bucket_start_ids[bucket] + col("rows_before")).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
        bucket.alias("bucket"),
        col("rows_before").alias("bucket_position"),
        *(["ids"] if with_ids else []),
    )


def build_sequence_manifest(documents: DataFrame) -> DataFrame:
    """Build the manifest with the defaults: BPE with end-of-word markers, end id 1 and a maximum length of 2048."""
    return pack(
        documents,
        read_tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE)),
        end_id=1,
        max_length=2048,
        with_ids=False,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_sequence_manifest` on all documents."""
    return build_sequence_manifest(read_corpus_table(spark, data_dir, "documents"))
