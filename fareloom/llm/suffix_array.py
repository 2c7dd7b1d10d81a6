"""Substring deduplication (Lee et al., 2022) with a sparse suffix array over minimisers (Roberts et al., 2004).

A *window* is a sequence of ``min_words`` consecutive words. Its *anchor* (minimiser) is the n-gram of ``anchor_words``
words in it with the smallest hash, so identical windows have the same anchor at the same offset. Only suffixes that
start at an anchor are indexed, about one in eighteen, and every duplicate window is still found:

1. A suffix whose windows all match those of an earlier suffix in its batch is marked as a duplicate immediately.
   Remaining suffixes whose anchor occurs only once are filtered out too, before any words are shuffled.
2. The rest are sorted, each with the left and right context that its windows cover.
3. Adjacent suffixes are compared to find their longest common prefix (LCP), and these matches are extended to the left
   until they fill a window. Every occurrence of a window after the first in the corpus is a duplicate.
4. The suffixes of a frequent anchor are salted and sorted in several tasks. Each task emits only its first occurrence
   of a window, in groups of adjacent windows. If a group's *core*, the words common to all its windows, also occurs in
   another group, an aggregation finds the first occurrence of each window.
5. Overlapping duplicate windows are merged into passages of any length.

Words are compared by 32-bit hashes and anchors by 64-bit hashes, so a hash collision extends about one in four billion
matches by an extra word.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.arrays import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    concat_ranges,
    split_text_batches,
)
from fareloom.llm.shuffling import checkpoint, salted_join
from fareloom.llm.tables import (
    DOCUMENT_KEY,
    document_text,
    read_corpus_table,
    with_document_key,
)

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CONTEXT_WORDS_PER_BATCH = 1 << 20

_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
_ANCHOR_SCHEMA = f"{_KEY_SCHEMA}, position int, anchor bigint, start int, stop int"
_SUFFIX_SCHEMA = f"{_KEY_SCHEMA}, position int, anchor bigint, occurrences bigint, before binary, after binary"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, start int, stop int, core bigint, windows array<struct<start: int, window: bigint>>"
_SPAN_REMOVAL_SCHEMA = "text string, removed_words bigint, removed_spans array<struct<start: bigint, stop: bigint>>"


class _Suffixes(NamedTuple):
    """The indexed suffixes of a batch of texts. ``place`` is an offset into ``words``, ``position`` into the text."""

    words: np.ndarray
    row: np.ndarray
    place: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    words_before: np.ndarray
    words_after: np.ndarray


def _extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (hashes + words) * _HASH_MULTIPLIER


def _extract_sparse_suffixes(
    texts: pa.Array, min_words: int, anchor_words: int
) -> _Suffixes:
    hashes_by_text = [
        np.fromiter(
            map(xxhash.xxh32_intdigest, text.as_buffer().to_pybytes().split()), "<u4"
        )
        for text in texts
    ]
    lengths = np.array([len(words) for words in hashes_by_text])
    text_offsets = lengths_to_offsets(lengths)
    words = np.concatenate([*hashes_by_text, np.zeros(anchor_words, "<u4")])
    anchors = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(anchor_words):
        anchors = _extend_hashes(anchors, words[offset : offset + len(anchors)])

    # Pack the offset into the low 32 bits so the sliding minimum breaks ties leftmost. Its width doubles at each step.
    minimisers = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    width, max_context = 1, min_words - anchor_words
    while step := min(width, max_context + 1 - width):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width = width + step
    window_starts = concat_ranges(
        text_offsets[:-1], np.maximum(lengths - min_words + 1, 0)
    )
    anchor_offsets, first_windows, window_counts = np.unique(
        minimisers[window_starts].view(np.int64) & 0xFFFFFFFF, True, return_counts=True
    )
    rows = np.searchsorted(text_offsets, anchor_offsets, side="right") - 1
    words_before = anchor_offsets - window_starts[first_windows]
    positions = (anchor_offsets - text_offsets[rows]).astype(np.int32)
    return _Suffixes(
        words,
        rows,
        anchor_offsets,
        positions,
        anchors[anchor_offsets].view(np.int64),
        words_before,
        max_context - words_before + window_counts - 1,
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
    )


def _union_batches(*batches: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Union batches with different schemas by column name, filling missing columns with null."""
    return (
        pa.concat_tables(map(pa.table, batches), promote_options="default")
        .combine_chunks()
        .to_batches()
    )


def _extract_contexts(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(
        words[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _rank_by_corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Return each suffix's dense rank by document and position. Suffixes from duplicate rows get equal ranks."""
    keys = np.stack(
        [batch[name].to_numpy() for name in ("position", *reversed(DOCUMENT_KEY))]
    )
    order = np.lexsort(keys)
    ranks = np.empty(len(batch), np.int64)
    ranks[order] = lengths_to_offsets(
        (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _is_repeat_occurrence(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(len(group_ids), ranks.max(initial=0))
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the (``start``, ``stop``) spans duplicated within a batch, and the anchors of all other suffixes."""
    for batch in split_text_batches(batches):
        suffixes = _extract_sparse_suffixes(batch["text"], min_words, anchor_words)
        anchors = _build_keyed_batch(
            batch, suffixes.row, position=suffixes.position, anchor=suffixes.anchor
        )
        span_lengths, is_duplicate = (
            suffixes.words_before + anchor_words + suffixes.words_after,
            np.zeros(len(anchors), bool),
        )
        group_ids = anchors["anchor"].dictionary_encode().indices.to_numpy()
        candidates = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        for indices in (
            candidates[chunk]
            for chunk in slice_by_size(
                span_lengths[candidates], _CONTEXT_WORDS_PER_BATCH
            )
        ):
            spans = _extract_contexts(
                suffixes.words,
                suffixes.place[indices] - suffixes.words_before[indices],
                span_lengths[indices],
            )
            group_ids = spans.dictionary_encode().indices.to_numpy()
            is_duplicate[indices] = _is_repeat_occurrence(
                group_ids, _rank_by_corpus_order(anchors.take(indices))
            )

        continues_span = (
            is_duplicate[1:]
            & is_duplicate[:-1]
            & (suffixes.row[1:] == suffixes.row[:-1])
        )
        is_span_start = is_duplicate & ~np.append(False, continues_span)
        is_span_end = is_duplicate & ~np.append(continues_span, False)
        starts = suffixes.position - suffixes.words_before
        start = starts[is_span_start].astype(np.int32)
        stop = (starts + span_lengths)[is_span_end].astype(np.int32)
        yield from _union_batches(
            anchors.filter(~is_duplicate),
            _build_keyed_batch(
                batch, suffixes.row[is_span_start], start=start, stop=stop
            ),
        )


def _extract_suffix_contexts(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``wanted`` suffixes with their left and right context, ordered outwards from the anchor."""
    for batch in split_text_batches(batches):
        suffixes = _extract_sparse_suffixes(batch["text"], min_words, anchor_words)
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        positions, occurrences = pc.list_flatten(batch["wanted"]).flatten()
        indices = np.searchsorted(
            suffixes.row << 32 | suffixes.position, rows << 32 | positions.to_numpy()
        )
        anchor_offsets = suffixes.place[indices]
        words_before = suffixes.words_before[indices]
        words_after = suffixes.words_after[indices]
        for chunk in slice_by_size(
            words_before + words_after, _CONTEXT_WORDS_PER_BATCH
        ):
            yield _build_keyed_batch(
                batch,
                rows[chunk],
                position=positions[chunk],
                anchor=suffixes.anchor[indices[chunk]],
                occurrences=occurrences[chunk],
                before=_extract_contexts(
                    suffixes.words[::-1],
                    len(suffixes.words) - anchor_offsets[chunk],
                    words_before[chunk],
                ),
                after=_extract_contexts(
                    suffixes.words,
                    anchor_offsets[chunk] + anchor_words,
                    words_after[chunk],
                ),
            )


def _compute_prefix_hashes(
    contexts: pa.Array, max_context: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix hashes and lengths of the contexts.

    Row n holds the hash of each context's first n words, and is only valid for contexts with at least n words.
    """
    data, offsets = to_bytes_and_offsets(contexts)
    lengths = np.diff(offsets) // 4
    words = np.zeros((len(contexts), max_context), np.uint32)
    words[np.arange(max_context) < lengths[:, None]] = data.view("<u4")
    hashes = np.ones((max_context + 1, len(contexts)), np.uint64)
    for i in range(max_context):
        hashes[i + 1] = _extend_hashes(hashes[i], words[:, i])
    return hashes, lengths


def _group_unresolved_windows(
    batch: pa.RecordBatch,
    is_unresolved: np.ndarray,
    left_hashes: np.ndarray,
    right_hashes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's unresolved ``windows`` in small groups, with a ``core`` hash of the words they share.

    Row n of ``is_unresolved`` refers to the windows that start n words before the anchor.
    """
    anchors = batch["anchor"].to_numpy()
    positions = batch["position"].to_numpy()
    max_context = len(is_unresolved) - 1

    def hash_spans(
        rows: np.ndarray, left_len: np.ndarray | int, right_len: np.ndarray | int
    ) -> np.ndarray:
        return anchors[rows] ^ _extend_hashes(
            left_hashes[left_len, rows].byteswap(), right_hashes[right_len, rows]
        ).view(np.int64)

    for group_offsets in np.array_split(
        np.arange(max_context + 1, dtype=np.int32), isqrt(max_context) + 1
    ):
        window_rows, offset_indices = np.nonzero(is_unresolved[group_offsets].T)
        left_len, (rows, window_counts) = group_offsets[offset_indices], np.unique(
            window_rows, return_counts=True
        )
        windows = {
            "start": positions[window_rows] - left_len,
            "window": hash_spans(window_rows, left_len, max_context - left_len),
        }
        window_lists = to_list_array(
            pa.record_batch(windows).to_struct_array(),
            lengths_to_offsets(window_counts),
        )
        yield _build_keyed_batch(
            batch,
            rows,
            core=hash_spans(rows, group_offsets[0], max_context - group_offsets[-1]),
            windows=window_lists,
        )


def _match_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes and yield duplicate (``start``, ``stop``) spans and groups of unresolved windows.

    A window is unresolved if it is the first occurrence in a batch that contains only some of its anchor's suffixes.
    See :func:`_group_unresolved_windows`.
    """
    max_context = min_words - anchor_words
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        positions = batch["position"].to_numpy()
        (left_hashes, words_before), (right_hashes, words_after) = (
            _compute_prefix_hashes(batch[side], max_context)
            for side in ("before", "after")
        )
        lcp = np.minimum(
            (right_hashes[1:, 1:] == right_hashes[1:, :-1]).sum(axis=0),
            np.minimum(words_after[1:], words_after[:-1]),
        )
        lcp[anchors[1:] != anchors[:-1]] = -1
        anchor_ids = lengths_to_offsets(lcp < 0)
        ranks = _rank_by_corpus_order(batch)
        is_partial_group = (
            np.bincount(anchor_ids)[anchor_ids] < batch["occurrences"].to_numpy()
        )

        is_duplicate, is_unresolved = np.zeros((2, max_context + 1, len(batch)), bool)
        for left_len in range(max_context + 1):
            right_len = max_context - left_len
            rows = np.flatnonzero(
                (words_before >= left_len) & (words_after >= right_len)
            )
            run_ids = lengths_to_offsets(lcp < right_len)[rows].astype(np.uint64)
            _, window_ids = np.unique(
                left_hashes[left_len, rows] ^ run_ids, return_inverse=True
            )
            is_duplicate[left_len, rows] = _is_repeat_occurrence(
                window_ids, ranks[rows]
            )
            is_unresolved[left_len, rows] = (
                is_partial_group[rows] & ~is_duplicate[left_len, rows]
            )

        # All windows of a suffix contain its anchor, so its duplicate windows form one contiguous span.
        rows = np.flatnonzero(is_duplicate.any(axis=0))
        start = (
            positions[rows] - max_context + is_duplicate[::-1, rows].argmax(axis=0)
        ).astype(np.int32)
        stop = (
            positions[rows] - is_duplicate[:, rows].argmax(axis=0) + min_words
        ).astype(np.int32)
        yield from _union_batches(
            _build_keyed_batch(batch, rows, start=start, stop=stop),
            *_group_unresolved_windows(batch, is_unresolved, left_hashes, right_hashes),
        )


def _find_duplicate_windows(window_groups_df: DataFrame) -> DataFrame:
    """Return the document key and ``start`` of each unresolved window with an earlier occurrence in another task."""
    shared_cores_df = checkpoint(
        window_groups_df.groupBy("core").count().filter(col("count") > 1),
        "shared-cores",
    )
    windows_df = salted_join(window_groups_df, shared_cores_df, "core", "count").select(
        *DOCUMENT_KEY, inline("windows")
    )
    windows_df = checkpoint(windows_df, "undecided-windows")
    corpus_position = struct(*DOCUMENT_KEY, "start")
    earliest_df = windows_df.groupBy("window").agg(
        F.min(corpus_position).alias("first"), count("*").alias("rivals")
    )
    earliest_df = checkpoint(earliest_df.filter(col("rivals") > 1), "first-windows")
    return (
        salted_join(windows_df, earliest_df, "window", "rivals")
        .filter(corpus_position > col("first"))
        .select(*DOCUMENT_KEY, "start")
    )


def _find_duplicate_spans(
    texts_df: DataFrame, min_words: int, anchor_words: int, sorted_together: int
) -> DataFrame:
    """Return the duplicate spans of each affected document as ``stretches`` of word positions, which may overlap."""
    window_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    anchors_and_spans_df = checkpoint(
        texts_df.mapInArrow(partial(_extract_anchors, **window_kwargs), _ANCHOR_SCHEMA),
        "anchors",
    )
    anchors_df = anchors_and_spans_df.filter(col("anchor").isNotNull()).drop(
        "start", "stop"
    )
    anchor_counts_df = anchors_df.groupBy("anchor").agg(count("*").alias("occurrences"))
    shared_anchors_df = checkpoint(
        anchor_counts_df.filter(col("occurrences") > 1), "shared-anchors"
    )
    by_document = salted_join(
        anchors_df, shared_anchors_df, "anchor", "occurrences"
    ).groupBy(*DOCUMENT_KEY)
    candidates_df = checkpoint(
        by_document.agg(collect_set(struct("position", "occurrences")).alias("wanted")),
        "wanted",
    )

    salt = pmod(
        xxhash64("doc_id", "position"), ceil(col("occurrences") / sorted_together)
    )
    matches_df = checkpoint(
        texts_df.join(candidates_df, DOCUMENT_KEY)
        .mapInArrow(partial(_extract_suffix_contexts, **window_kwargs), _SUFFIX_SCHEMA)
        .repartition("anchor", salt)
        .sortWithinPartitions("anchor", "after")
        .mapInArrow(partial(_match_adjacent_suffixes, **window_kwargs), _MATCH_SCHEMA),
        "matches",
    )

    cross_task_df = _find_duplicate_windows(
        matches_df.filter(col("core").isNotNull())
    ).withColumn("stop", col("start") + min_words)
    in_batch_df, adjacent_df = (
        df.filter(col("start").isNotNull()).select(*cross_task_df.columns)
        for df in (anchors_and_spans_df, matches_df)
    )
    duplicates_df = in_batch_df.union(adjacent_df).union(cross_task_df)
    spans_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "stop")).alias("stretches")
    )
    return checkpoint(spans_df, "stretches")


def _remove_spans(text: str, starts: np.ndarray, stops: np.ndarray) -> dict:
    """Remove word spans from a text. Return the remaining text, the removed word count and the character spans."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (code_points != ord(" ")) & (
        (code_points < ord("\t")) | (code_points > ord("\r"))
    )
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(
        -1, 2
    )
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    char_starts = word_bounds[starts, 0].tolist()
    char_stops = word_bounds[stops - 1, 1].tolist()
    remaining_text = "".join(
        text[start:stop]
        for start, stop in zip([0, *char_stops], [*char_starts, len(text)])
    )
    return {
        "text": remaining_text,
        "removed_words": int((stops - starts).sum()),
        "removed_spans": list(zip(char_starts, char_stops)),
    }


def _remove_spans_batch(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    starts, stops = (
        column.to_numpy() for column in pc.list_flatten(stretches).flatten()
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(stretches).fill_null(0).to_numpy()
    )
    results = (
        (
            _remove_spans(text.as_py(), starts[low:high], stops[low:high])
            if high > low
            else None
        )
        for text, low, high in zip(texts, offsets, offsets[1:])
    )
    return pa.array(
        results,
        pa.struct(
            {
                "text": pa.string(),
                "removed_words": pa.int64(),
                "removed_spans": spans_type,
            }
        ),
    )


def cut_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int | None = None,
    sorted_together: int = 1024,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position within the document. Words are split on ASCII whitespace and
    compared exactly. ``anchor_words`` (a third of ``min_words`` by default) and ``sorted_together`` (the number of
    suffixes per anchor sent to one task) affect performance but not the result.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``removed_words``, ``removed_spans`` (``start``
    and ``stop`` as zero-based character offsets into the original text) and the full input row, nested in the struct
    ``original`` to avoid name collisions. Whitespace around a removed passage is preserved. Null, empty and short texts
    pass through unchanged, as do rows with a null ``doc_id``. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    anchor_words = anchor_words or max(1, min_words // 3)
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs at least one word and at most min_words")
    texts_df = with_document_key(
        documents.filter(col("doc_id").isNotNull()), document_text().alias("text")
    )
    spans_df = _find_duplicate_spans(texts_df, min_words, anchor_words, sorted_together)
    with_spans_df = with_document_key(documents, struct("*").alias("original")).join(
        spans_df, DOCUMENT_KEY, "left"
    )
    text = col("original.text").cast("string")
    affected_text = when(col("stretches").isNotNull(), make_valid_utf8(text))
    # Mark the UDF nondeterministic, or Spark re-evaluates it in a second Python worker when the result is filtered.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, _SPAN_REMOVAL_SCHEMA
    ).asNondeterministic()
    return with_spans_df.withColumn(
        "cut", remove_spans_udf(affected_text, "stretches")
    ).select(
        "doc_id",
        coalesce("cut.text", text).alias("text"),
        coalesce("cut.removed_words", lit(0)).alias("removed_words"),
        coalesce("cut.removed_spans", array()).alias("removed_spans"),
        "original",
    )


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply :func:`cut_repeated_passages` and return the documents with their original columns.

    Documents left with no words by the removal are dropped. ``n_chars``, if present, is recomputed for modified texts.
    """
    deduplicated_df = cut_repeated_passages(documents, min_words)
    is_unchanged = col("removed_words") == 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("original.n_chars")).otherwise(length("text")),
        )
    return (
        deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate passages of 50 or more words removed, along with the removed spans."""
    return cut_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=50
    ).drop("original")
