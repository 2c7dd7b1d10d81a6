"""Tests for power-of-two sequence packing against full-text tokenization."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Regex, Tokenizer, pre_tokenizers

from fareloom.llm import packing
from fareloom.llm.tokenizing import (
    CachingWordEncoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_documents,
    prose,
    read_rows,
)
from tests.llm.test_byte_bpe import EDGE_CASE_TEXTS

CHUNK_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(definition) -> CachingWordEncoder:
    return CachingWordEncoder(definition)


def reference_chunks(rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE))
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while remaining := len(ids) - start:
            length = min(max_length, 1 << remaining.bit_length() - 1)
            chunks.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(np.array(ids[start : start + length], "<u4")),
                    len(ids),
                )
            )
            start += length
    return sort_rows(chunks)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    tokens = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        assert (
            tokens.ids[start:end].tolist()
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_matches_full_text_encoding_across_code_points(
    encoder, byte_definition
):
    text = "".join(
        f"{char}\n{char}{char} a{char} {char}B" for char in map(chr, range(0x600))
    )
    for word_encoder in (encoder, CachingWordEncoder(byte_definition)):
        assert (
            word_encoder.encode(pa.array([text])).ids.tolist()
            == word_encoder.tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("added", [[], ["kaloMitu"]])
def test_encoding_matches_tokenizers_that_split_within_words(definition, added):
    tokenizer = Tokenizer.from_str(definition)
    if not tokenizer.add_tokens(added):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(r"\w{1,3}"), "removed", invert=True
        )
    text = "the rakaloMitune words"
    assert (
        CachingWordEncoder(tokenizer.to_str()).encode(pa.array([text])).ids.tolist()
        == tokenizer.encode(text).ids
    )


def test_packs_each_token_into_one_numbered_sequence_for_edge_cases(spark, definition):
    rows = [*edge_case_documents(0), *((i, prose(i, i)) for i in range(20, 60))]
    packed = (
        packing.pack(make_documents(spark, rows), definition, end_id=1, max_length=32)
        .orderBy("sequence_id")
        .collect()
    )
    assert sort_rows(
        [row[name] for name in CHUNK_COLUMNS] for row in packed
    ) == reference_chunks(rows, 32)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert all(
        (zlib.crc32(row.ids), len(row.ids), row.offset)
        == (row.ids_crc32, 4 << row.bucket, 0)
        for row in packed
    )
    bucket_sizes = sorted(Counter(row.bucket for row in packed).items(), reverse=True)
    assert [(row.bucket, row.bucket_position) for row in packed] == [
        (b, i) for b, size in bucket_sizes for i in range(size)
    ]


def test_sequence_ids_are_independent_of_input_order(spark, definition):
    rows = [(i, prose(i, i)) for i in range(40)]
    first, second = (
        sort_rows(packing.pack(make_documents(spark, input_rows), definition, 1))
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_empty_input_returns_no_sequences(spark, definition):
    assert packing.pack(make_documents(spark, []), definition, end_id=1).collect() == []


def test_rejects_invalid_max_length_and_unsupported_tokenizers(
    spark, definition, tmp_path
):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(make_documents(spark, []), definition, end_id=1, max_length=1000)
    prefix_space_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer(str(tmp_path / "prefixing.json"))


def test_sample_corpus_chunks_match_reference(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    assert sort_rows(
        packing.packed_sequences(spark, small_data).select(*CHUNK_COLUMNS)
    ) == reference_chunks(rows, 2048)
