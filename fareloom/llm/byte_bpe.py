"""Byte-level BPE (Radford et al., 2019) with the ``tokenizers`` library, over Arrow batches and without a shuffle.

The library merges characters, so each byte is mapped to a printable character. A tiktoken ranks file is converted to
a vocabulary and merge list over those characters, and decoding maps each token's characters back to bytes. Only the
vocabulary is broadcast; it is about the size of the ranks file.
"""

import base64
import codecs
import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from fareloom.llm.arrays import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    split_text_batches,
)
from fareloom.llm.tables import document_id, select_id_and_text, read_corpus_table
from fareloom.llm.tokenizing import (
    CachingWordEncoder,
    broadcast_encoder,
    resolve_tokenizer_path,
)

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex the ranks files were trained with: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, stops array<int>"
_DECODED_COLUMNS = "bytes binary, head binary, text string, tail binary"
_TOKENS_PER_BATCH = 1 << 20
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


def load_tiktoken_definition(path: str) -> str:
    """Convert a file of base64 tokens and ranks to a tokenizer definition that produces the same ids as ``tiktoken``.

    As in ``tiktoken``, adjacent tokens merge in order of the merged token's rank, and a pre-token that is already in
    the vocabulary is emitted as a single token.
    """
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    if missing := set(byte_to_char.values()) - ranks.keys():
        raise ValueError(
            f"{path} lacks a token for {len(missing)} single bytes, so it cannot encode every text"
        )
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingWordEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = encoder.encode(batch["text"])
        list_columns = {
            name: to_list_array(getattr(tokens, name), tokens.bounds)
            for name in ("ids", "starts", "stops")
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **list_columns})


def _build_token_bytes_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing U+FFFD entry for out-of-vocabulary ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    return pa.array(
        [
            id_to_bytes.get(token_id, "�".encode())
            for token_id in range(max(id_to_bytes) + 2)
        ],
        pa.large_binary(),
    )


def _split_at_utf8_boundaries(data: bytes) -> tuple[bytes, str, bytes]:
    """Split bytes into leading continuation bytes, decoded text and a trailing incomplete UTF-8 sequence."""
    head = data[: len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))]
    text, consumed = codecs.utf_8_decode(data[len(head) :], "replace", False)
    return head, text, data[len(head) + consumed :]


def _decode_batches(
    batches: Iterable[pa.RecordBatch], token_bytes: pa.Array
) -> Iterator[pa.RecordBatch]:
    unknown_id = len(token_bytes) - 1
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
            ids = (
                pc.list_flatten(batch["ids"][row_slice])
                .fill_null(unknown_id)
                .to_numpy()
            )
            data, token_offsets = to_bytes_and_offsets(
                token_bytes.take(
                    np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
                )
            )
            row_bytes = to_binary_array(
                data, token_offsets[lengths_to_offsets(lengths[row_slice])]
            )
            heads, texts, tails = zip(
                *(_split_at_utf8_boundaries(row.as_py()) for row in row_bytes)
            )
            columns = [
                *batch[row_slice].columns,
                row_bytes,
                pa.array(heads),
                pa.array(texts),
                pa.array(tails),
            ]
            yield pa.record_batch(
                columns, names=[*batch.schema.names, "bytes", "head", "text", "tail"]
            )


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids`` of the full text, and their ``starts`` and ``stops``.

    Offsets are zero-based character positions; tokens that split a multi-byte character each span that character. Null
    text is treated as empty and has no ids. Duplicate rows and null ``doc_id`` rows are kept; other columns are ignored.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, definition, with_offsets=True
    )
    return select_id_and_text(documents).mapInArrow(
        lambda batches: _encode_batches(batches, get_encoder()), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Decode each row to ``doc_id``, ``ids`` and the exact ``bytes``, also split into ``head``, ``text`` and ``tail``.

    A slice of a longer id sequence may start or end mid-character. Those partial bytes go to ``head`` and ``tail``,
    so concatenating a tail with the next head restores the character. Other invalid bytes become U+FFFD in ``text``.
    Null and unknown ids decode to U+FFFD, and a null list is treated as empty. Other columns are ignored.
    """
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(definition)
    )
    ids_df = encoded.select(
        document_id().alias("doc_id"), col("ids").try_cast("array<int>").alias("ids")
    )
    schema = f"doc_id bigint, ids array<int>, {_DECODED_COLUMNS}"
    return ids_df.mapInArrow(
        lambda batches: _decode_batches(batches, token_bytes_bc.value), schema
    )


def encode_and_decode(documents: DataFrame, definition: str) -> DataFrame:
    """Return the :func:`encode` columns followed by those added by :func:`decode`, in one JVM-Python round trip."""
    get_encoder = broadcast_encoder(
        documents.sparkSession, definition, with_offsets=True
    )
    token_bytes_bc = documents.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(definition)
    )
    return select_id_and_text(documents).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, get_encoder()), token_bytes_bc.value
        ),
        f"{_ENCODED_SCHEMA}, {_DECODED_COLUMNS}",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    definition = load_tiktoken_definition(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    )
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), definition
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("bytes", 256).alias("decoded_sha256"),
    )
