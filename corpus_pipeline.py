"""Build training sequences from raw documents: language and quality filtering, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages except the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm import language, packing, quality, simhash, suffix_array
from fareloom.llm.shuffling import checkpoint
from fareloom.llm.tables import read_corpus_table
from fareloom.llm.tokenizing import read_tokenizer, resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` labels.

    The filter uses only the text, so rows with a null ``lang`` or ``doc_id`` can pass, and duplicate rows are kept or
    dropped together. If no row has a language label, all rows are dropped.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    The filter uses only the text, and scores null or empty text as plain prose. With no labels, all rows are kept.
    """
    model = quality.fit_quality_model(
        quality.compute_document_statistics(docs),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return quality.filter_by_quality(docs, model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest ID in each group of near-duplicates.

    Null and blank texts form one group. Rows with a null ``doc_id`` are deduplicated only among themselves, by exact match.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents left with no words.

    ``n_chars`` is updated to match. Null texts, short texts and rows with a null ``doc_id`` pass through unchanged.
    Duplicate rows are not matched against each other.
    """
    return suffix_array.drop_repeated_passages(docs, min_words=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences with IDs. Null or empty text yields only the end token."""
    return packing.pack(
        docs,
        read_tokenizer(resolve_tokenizer_path(packing.WORD_TOKENIZER_FILE)),
        end_id=1,
        max_length=2048,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
