"""Tests for byte-level BPE encoding against ``tiktoken`` and for round-trip decoding."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from fareloom.llm import byte_bpe, tokenizing
from fareloom.llm.tokenizing import CachingWordEncoder
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_documents,
    prose,
    read_rows,
    make_table,
)
from tests.plans import physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　'sltaΣİé́ß1²字🙂€.<",
    "  ",
    "'ll",
    "a,",
    "t!",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def make_token_ids_df(spark, rows):
    return make_table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int64()))


@pytest.fixture(scope="module")
def encoder(byte_definition) -> CachingWordEncoder:
    return CachingWordEncoder(byte_definition, with_offsets=True)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_encoding, texts):
    tokens = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        assert tokens.ids[start:end].tolist() == plain_encoding.encode_ordinary(text)
        assert (
            list(zip(tokens.starts[start:end], tokens.stops[start:end]))
            == encoder.tokenizer.encode(text).offsets
        )


def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    byte_definition, plain_encoding, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 300)
    monkeypatch.setattr(tokenizing, "hash", len, raising=False)
    small_cache_encoder = CachingWordEncoder(byte_definition, with_offsets=True)
    for text in (prose(400, seed, "bb") for seed in range(4)):
        tokens = small_cache_encoder.encode(pa.array([text]))
        assert (tokens.ids.tolist(), tokens.stops[-1]) == (
            plain_encoding.encode_ordinary(text),
            len(text),
        )


def test_edge_cases_round_trip_without_shuffle(spark, byte_definition, plain_encoding):
    rows = [
        *edge_case_documents(0),
        (20, "x" * 5000),
        (21, prose(20_000, "wide", "cc") * 24),
    ]
    encoded_df = byte_bpe.encode(make_documents(spark, rows), byte_definition)
    decoded_df = byte_bpe.decode(encoded_df, byte_definition)
    assert physical_plan(decoded_df).count("Exchange") == physical_plan(
        make_documents(spark, rows)
    ).count("Exchange")
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, plain_encoding.encode_ordinary(text), text.encode(), b"", text, b"")
        for doc_id, text in texts
    ]
    assert sort_rows(
        row.values() for row in decoded_df.toArrow().to_pylist()
    ) == sort_rows(expected)


def test_multibyte_character_split_across_rows_can_be_restored(
    spark, byte_definition, plain_encoding
):
    text = "a🦕字é𝔘"
    ids = plain_encoding.encode_ordinary(text)
    split_rows = [
        row
        for split in range(len(ids) + 1)
        for row in ((2 * split, ids[:split]), (2 * split + 1, ids[split:]))
    ]
    decoded = sorted(
        byte_bpe.decode(make_token_ids_df(spark, split_rows), byte_definition).collect()
    )
    assert any(row["tail"] for row in decoded)
    for first, second in zip(decoded[::2], decoded[1::2]):
        assert (
            first.text + (first["tail"] + second["head"]).decode() + second.text == text
        )


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_characters(
    spark, byte_definition, plain_encoding
):
    ascii_id = plain_encoding.encode_single_token(b"a")
    lead_byte_id = plain_encoding.encode_single_token(b"\xc3")
    rows = [
        (1, None),
        (2, [ascii_id, None, -1, 10**6, 2**40]),
        (3, [ascii_id, lead_byte_id, ascii_id]),
    ]
    decoded_df = byte_bpe.decode(make_token_ids_df(spark, rows), byte_definition)
    assert sort_rows(decoded_df.select("doc_id", "text")) == [
        (1, ""),
        (2, "a����"),
        (3, "a�a"),
    ]
    # The 0xFF byte deliberately makes this text invalid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).cast("string").alias("text")
    )
    assert byte_bpe.encode_and_decode(invalid_df, byte_definition).first().text == "a�"


def test_empty_input_returns_no_rows(spark, byte_definition):
    assert (
        byte_bpe.encode_and_decode(make_documents(spark, []), byte_definition).collect()
        == []
    )


def test_rejects_ranks_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="255 single bytes"):
        byte_bpe.load_tiktoken_definition(str(tmp_path / "ranks"))


def test_sample_corpus_digests_match_tiktoken(spark, medium_data, plain_encoding):
    def compute_digests(row: dict) -> tuple:
        ids = plain_encoding.encode_ordinary(row["text"])
        hash_inputs = ",".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    expected = map(compute_digests, read_rows(medium_data, "documents"))
    assert sort_rows(byte_bpe.byte_bpe_digests(spark, medium_data)) == sort_rows(
        expected
    )
