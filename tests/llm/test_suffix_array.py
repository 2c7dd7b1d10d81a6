"""Test repeated passage removal against a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest
import regex

from fareloom.llm import suffix_array
from tests.llm.samples import (
    sort_rows,
    make_documents,
    edge_case_documents,
    prose,
    read_rows,
    words,
)
from tests.plans import physical_plan


def reference_span_removals(rows, min_words: int) -> list[tuple]:
    seen, removals = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        matches = list(regex.finditer(r"[^\x20\x09-\x0D]+", text))
        tokens = [word[0] for word in matches]
        duplicate_mask = [False] * len(matches)
        spans = []
        for start in range(len(tokens) - min_words + 1):
            if (window := " ".join(tokens[start : start + min_words])) in seen:
                duplicate_mask[start : start + min_words] = [True] * min_words
            seen.add(window)
        for is_duplicate, run in groupby(
            range(len(matches)), duplicate_mask.__getitem__
        ):
            if is_duplicate and (indices := list(run)):
                spans.append((matches[indices[0]].start(), matches[indices[-1]].end()))
        remaining_text = text
        for start, stop in reversed(spans):
            remaining_text = remaining_text[:start] + remaining_text[stop:]
        removals[doc_id, text] = (remaining_text, sum(duplicate_mask), spans)
    return sort_rows(
        (doc_id, *removals.get((doc_id, text), (text, 0, []))) for doc_id, text in rows
    )


def collect_span_removals(result_df) -> list[tuple]:
    return sort_rows(
        (r.doc_id, r.text, r.removed_words, list(map(tuple, r.removed_spans)))
        for r in result_df.collect()
    )


def test_removes_passages_at_min_length_and_keeps_shorter_ones(spark):
    min_length_passage = " ".join(words(50, "fifty", "bb"))
    short_passage = " ".join(words(49, "short", "cc"))
    rows = [
        (i, f"{prose(i % 70, i)} a{i} {min_length_passage} b{i} {short_passage} c{i}")
        for i in range(100, 400)
    ]
    rows += [
        (7, min_length_passage.replace(" ", "\n  ")),
        (8, min_length_passage.upper()),
        (9, "ho " * 500),
        *edge_case_documents(1000),
        (None, min_length_passage),
    ]
    actual = collect_span_removals(
        suffix_array.cut_repeated_passages(
            make_documents(spark, rows), sorted_together=64
        )
    )
    assert actual == reference_span_removals(rows, 50)
    removed_counts = {doc_id: count for doc_id, _, count, _ in actual if count}
    assert removed_counts == {9: 499} | dict.fromkeys(range(100, 400), 50)


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "sorted_together"),
    [(9, 2, 16), (8, 4, 1024), (7, 7, 2)],
)
def test_small_vocabulary_texts_match_brute_force(
    spark, set_setting, min_words, anchor_words, sorted_together
):
    set_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(min_words)
    rows = [
        (i, " ".join(rng.choices("aébé", k=rng.randrange(120))))
        for i in rng.sample(range(-99, 99), 60)
    ]
    result_df = suffix_array.cut_repeated_passages(
        make_documents(spark, rows), min_words, anchor_words, sorted_together
    )
    expected = reference_span_removals(rows, min_words)
    assert collect_span_removals(result_df) == expected
    assert sum(len(spans) for *_, spans in expected) > 60


def test_drop_repeated_passages_preserves_schema_and_updates_length(spark):
    passage = prose(60, "passage")
    rows = [
        (1, passage, "aa", 5),
        (2, f" {passage}\n"),
        (3, f"Né {passage}", "bb", 0),
        (4, None),
        (5, ""),
    ]
    input_df = make_documents(spark, rows)
    result_df = suffix_array.drop_repeated_passages(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
    assert sort_rows(
        result_df.select("doc_id", "text", "lang", "n_chars", "original")
    ) == [
        (1, passage, "aa", 5, "extra"),
        (3, "Né ", "bb", 3, "extra"),
        (4, None, None, None, "extra"),
        (5, "", None, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert suffix_array.cut_repeated_passages(make_documents(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        suffix_array.cut_repeated_passages(
            make_documents(spark, []), min_words=5, anchor_words=6
        )


def test_sample_corpus_matches_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    assert collect_span_removals(
        suffix_array.repeated_passages(spark, medium_data)
    ) == reference_span_removals(rows, 50)
