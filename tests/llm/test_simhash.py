"""Tests for SimHash grouping against Spark-compatible xxHash64 fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from fareloom.llm import simhash
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_documents,
    prose,
    read_rows,
    make_table,
    words,
)
from tests.llm.test_shuffling import reference_connected_components

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    tokens = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius: int) -> list:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in doc_fingerprints if row[0] is not None), reverse=True
        )
    }
    edges = [
        ((min_doc_ids[a], a), (min_doc_ids[b], b))
        for a, b in find_pairs_within_radius(min_doc_ids, 2)
    ]
    components = reference_connected_components(
        [(doc_id, fingerprint) for fingerprint, doc_id in min_doc_ids.items()], edges
    )
    return sort_rows(
        (
            i,
            f"{fingerprint:016x}",
            None if i is None else components[min_doc_ids[fingerprint], fingerprint][0],
        )
        for i, fingerprint in doc_fingerprints
    )


def make_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts that each differ from the previous by one word, so the first and last match only transitively."""
    current_words, texts = words(900, "original"), []
    for step in range(count):
        current_words[9 * step] = f"new{step}"
        texts.append(" ".join(current_words))
    return texts


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        simhash.compute_simhash("Üb  TWO\tthree".encode(), 3)
        == spark.sql("SELECT xxhash64('Üb two three')").first()[0]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_radius(radius):
    for fixed_bits in (0, simhash.build_covering_masks(0, 2)[3], -1 << radius + 1):
        masks = simhash.build_covering_masks(fixed_bits, radius)
        assert all(
            mask & fixed_bits == fixed_bits != mask and -(2**63) <= mask < 2**63
            for mask in masks
        )
        for bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 8), (3, 256)])
def test_oversized_buckets_preserve_connected_components(spark, radius, bucket_limit):
    rng = random.Random(radius)
    fingerprints = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(1, 5)))
        for _ in range(500)
    }
    fingerprints_df = make_table(spark, zip(fingerprints), fingerprint=pa.int64())
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, bucket_limit
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_groups_match_brute_force_for_edge_cases_duplicates_and_chains(spark):
    rows = [
        *edge_case_documents(-5),
        *enumerate(make_near_duplicate_chain(40), 100),
        *((i, prose(60, "hot")) for i in range(200, 800)),
    ]
    rows += [
        (900, prose(60, "hot").upper().replace(" ", "\t ")),
        (None, prose(60, "hot")),
    ]
    actual = sort_rows(
        simhash.near_duplicates(make_documents(spark, rows)).drop("text_hash")
    )
    assert actual == reference_groups(rows)
    assert {(-4, "0" * 16, -5), (-3, "0" * 16, -5)} <= set(actual)
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 100}) > 1
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        *edge_case_documents(0),
        (50, prose(200, "copied")),
        (40, prose(200, "copied") + " "),
        (None, None),
    ]
    input_df = make_documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {row for row in rows if row[0] not in (1, 2, 50)}
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.build_fingerprint_edges(
            spark.range(1).select(col("id").alias("fingerprint")),
            radius=2,
            bucket_limit=4,
        )
    with pytest.raises(ValueError, match="shingle"):
        simhash.near_duplicates(make_documents(spark, []), shingle_words=0)


def test_sample_corpus_groups_match_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    assert sort_rows(simhash.simhash_groups(spark, small_data)) == reference_groups(
        rows
    )
