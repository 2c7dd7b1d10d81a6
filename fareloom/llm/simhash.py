"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Only fingerprints are shuffled, and they are deduplicated first. Each distinct fingerprint goes into one hash table per
mask of a covering family. Any two fingerprints within the Hamming radius share at least one bucket, so there are no
false negatives. Oversized buckets are split with another covering family over their unmasked bits, which preserves
that guarantee. Tasks compare the members of bounded-size buckets and emit a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from fareloom.llm.shuffling import checkpoint, salted_join
from fareloom.llm.tables import (
    DOCUMENT_KEY,
    document_text,
    read_corpus_table,
    with_document_key,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 6

_SHINGLES_PER_BATCH = 1 << 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer. A bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Build signed masks that extend ``base_mask``, such that any ``radius`` free bits are all unset in some mask.

    The non-zero vectors of ``radius + 1`` bits are assigned round-robin to the free bits. Each vector also defines a
    mask, containing the bits whose assigned vector has an odd dot product with it. No ``radius`` vectors span the
    space, so some vector is orthogonal to all of them. Unit vectors are assigned first, so that every mask gains a bit
    as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not base_mask >> bit & 1
    ]
    return [
        base_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def _find_edges_within_buckets(
    buckets: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the members of each bucket that are within Hamming distance ``radius``.

    Each member is compared with those at offsets 1, 2, ... in its bucket, vectorised across all buckets in a batch.
    """
    for batch in buckets:
        members = pc.list_flatten(batch["members"]).to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        left, right = [members[:0]], [members[:0]]
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            matches = indices[
                np.bitwise_count(
                    (members[indices] ^ members[indices + offset]).view(np.uint64)
                )
                <= radius
            ]
            left.append(members[matches])
            right.append(members[matches + offset])
        yield build_star_edges(np.concatenate(left), np.concatenate(right))


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 256
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, with the same components as all pairs within ``radius``.

    Each round masks about half of an oversized bucket's free bits, and always at least one, so splitting terminates.
    The edges chosen for a component depend on row order, so they are checkpointed: a task retry must not give a
    downstream stage a mix of two different edge sets.
    """
    if not 0 <= radius <= MAX_HAMMING_DISTANCE or bucket_limit < 2 ** (radius + 1):
        raise ValueError(
            f"the distance must be 0 to {MAX_HAMMING_DISTANCE}, and a bucket hold 2 ** (distance + 1) rows"
        )

    @arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        families = [
            build_covering_masks(mask, radius)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )

    entries_df = assign_buckets(
        fingerprints, lit(build_covering_masks(0, radius)).cast("array<bigint>")
    )
    within_limit_dfs = []
    while True:
        oversized_df = checkpoint(
            entries_df.groupBy("bucket").count().filter(col("count") > bucket_limit),
            "crowded-buckets",
        )
        if oversized_df.isEmpty():
            break
        with_counts_df = checkpoint(
            salted_join(entries_df, oversized_df, "bucket", "count", "left"),
            "bucket-entries",
        )
        within_limit_dfs.append(
            with_counts_df.filter(col("count").isNull()).drop("count")
        )
        entries_df = assign_buckets(
            with_counts_df.filter(col("count").isNotNull()), refine_masks("mask")
        ).distinct()
    buckets = reduce(DataFrame.unionByName, within_limit_dfs, entries_df).groupBy(
        "bucket"
    )
    candidates_df = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    return checkpoint(
        candidates_df.select("members").mapInArrow(
            partial(_find_edges_within_buckets, radius=radius), EDGE_SCHEMA
        ),
        "links",
    )


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``component_id`` and the number of ``copies`` for each fingerprint in a group with more than one row."""
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = checkpoint(
        counts_df.filter(col("first_id").isNotNull()), "distinct-fingerprints"
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots_df = checkpoint(with_roots_df, "rooted-fingerprints")
    agg_exprs = (
        F.min("first_id").alias("component_id"),
        count("*").alias("members"),
        F.sum("copies").alias("rows"),
    )
    groups_df = checkpoint(
        with_roots_df.groupBy("root").agg(*agg_exprs).filter(col("rows") > 1), "groups"
    )
    members_df = salted_join(with_roots_df, groups_df, "root", "members")
    return checkpoint(
        members_df.select("fingerprint", "component_id", "copies"),
        "grouped-fingerprints",
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``text_hash`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Documents are connected if their fingerprints differ in
    at most ``max_distance`` bits, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint zero and
    are matched like any other. Duplicate rows and ids are preserved, and ``text_hash`` distinguishes their texts.
    A row with a null ``doc_id`` is never matched and has a null ``component_id``. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    fingerprints_df = checkpoint(
        with_document_key(
            documents, compute_fingerprints(document_text()).alias("fingerprint")
        ),
        "signed",
    )
    with_groups_df = salted_join(
        fingerprints_df,
        _find_duplicate_groups(fingerprints_df, max_distance),
        "fingerprint",
        "copies",
        "left",
    )
    return with_groups_df.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0").alias(
            "fingerprint"
        ),
        when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id")).alias(
            "component_id"
        ),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicates` group, preserving all columns.

    If several rows share that id, one is kept per fingerprint. Rows with a null ``doc_id`` belong to no group and are
    deduplicated by text.
    """
    canonical_df = near_duplicates(documents, shingle_words, max_distance).filter(
        col("doc_id") == col("component_id")
    )
    canonical_keys_df = canonical_df.groupBy("doc_id", "fingerprint").agg(
        F.min("text_hash").alias("text_hash")
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    keyed_df = with_document_key(documents, struct("*").alias("row"))
    deduplicated_df = keyed_df.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter(col("copy") == 1)
    should_keep = col("fingerprint").isNotNull() | col("doc_id").isNull()
    return (
        deduplicated_df.join(canonical_keys_df, DOCUMENT_KEY, "left")
        .filter(should_keep)
        .select("row.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group (three-word shingles, Hamming distance up to 2)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(documents, shingle_words=3, max_distance=2).drop("text_hash")
