"""CLI commands for the corpus operators. Each reads Parquet from ``--source`` and writes Parquet to ``--output``."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fareloom.cli import build_parser
from fareloom.commands.options import OUTPUT_OPTION, command, option, required
from fareloom.llm import (
    byte_bpe,
    chat,
    cross_entropy,
    cross_polytope,
    language,
    packing,
    pivot_table,
    quality,
    simhash,
    suffix_array,
)
from fareloom.llm.tokenizing import read_tokenizer
from fareloom.sources.folders import validate_no_path_overlap, write_output

_IO_OPTIONS = [
    required("--source", "the Parquet file or folder to read"),
    OUTPUT_OPTION,
]
_DROP_OPTION = option(
    "--drop",
    "write the documents that stay instead of the findings",
    action="store_true",
)
_RANKS_OPTION = required("--ranks", "a .tiktoken file of byte-level tokens")
_SEARCH_OPTIONS = [
    required("--queries", "the vectors to search for"),
    option("-k", "results per query", type=int, default=10),
]


def _read_source(
    spark: SparkSession, args: Namespace, path: str | None = None
) -> DataFrame:
    validate_no_path_overlap(spark, [path or args.source], [args.output])
    return spark.read.parquet(path or args.source)


@command(
    *_IO_OPTIONS,
    _DROP_OPTION,
    option(
        "--max-distance", "the most bits in which copies differ", type=int, default=2
    ),
)
def near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Cluster near-duplicate documents."""
    transform = simhash.drop_near_duplicates if args.drop else simhash.near_duplicates
    write_output(
        transform(_read_source(spark, args), max_distance=args.max_distance),
        args.output,
    )


@command(
    *_IO_OPTIONS,
    _DROP_OPTION,
    option(
        "--min-words", "the length of the shortest passage to cut", type=int, default=50
    ),
)
def repeated_passages(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate passages from documents."""
    transform = (
        suffix_array.drop_repeated_passages
        if args.drop
        else suffix_array.cut_repeated_passages
    )
    write_output(transform(_read_source(spark, args), args.min_words), args.output)


@command(
    *_IO_OPTIONS,
    _DROP_OPTION,
    option(
        "--wanted", "the languages that stay with --drop; by default all", nargs="+"
    ),
)
def identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language classifier on documents with a lang label and apply it to all documents."""
    documents = _read_source(spark, args)
    model = language.fit_language_model(documents)
    if args.drop:
        write_output(
            language.filter_by_language(documents, model, args.wanted), args.output
        )
    else:
        write_output(language.identify_languages(documents, model), args.output)


@command(
    *_IO_OPTIONS,
    _DROP_OPTION,
    required("--labels", "rows of doc_id and a quality of 0 or 1"),
)
def score_quality(spark: SparkSession, args: Namespace) -> None:
    """Train a quality model on labelled documents and score all documents."""
    documents = _read_source(spark, args)
    model = quality.fit_quality_model(
        quality.compute_document_statistics(documents),
        _read_source(spark, args, args.labels),
    )
    scored = documents.withColumn(
        "score", quality.quality_score(model, quality.text_statistics())
    )
    write_output(
        quality.filter_by_quality(documents, model) if args.drop else scored,
        args.output,
    )


@command(
    *_IO_OPTIONS,
    _RANKS_OPTION,
    required("--target", "an SQL condition that picks the target documents"),
    option("--order", "the tokens in an n-gram", type=int, default=2),
)
def score_likeness(spark: SparkSession, args: Namespace) -> None:
    """Score documents by cross-entropy difference between the target and full-corpus models."""
    documents = _read_source(spark, args)
    definition = byte_bpe.load_tiktoken_definition(args.ranks)
    models = cross_entropy.fit_ngram_models(
        documents, expr(args.target), definition, args.order
    )
    write_output(cross_entropy.score_documents(documents, models), args.output)


@command(*_IO_OPTIONS, _RANKS_OPTION)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode text as byte-level token ids with offsets."""
    write_output(
        byte_bpe.encode(
            _read_source(spark, args), byte_bpe.load_tiktoken_definition(args.ranks)
        ),
        args.output,
    )


@command(*_IO_OPTIONS, _RANKS_OPTION)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode byte-level token ids to text."""
    write_output(
        byte_bpe.decode(
            _read_source(spark, args), byte_bpe.load_tiktoken_definition(args.ranks)
        ),
        args.output,
    )


@command(
    *_IO_OPTIONS,
    required("--tokenizer", "a JSON file of the tokenizers library"),
    required("--end-id", "the id that ends a document", type=int),
    option(
        "--max-length", "the tokens in the longest sequence", type=int, default=2048
    ),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Pack documents into training sequences, partitioned by length bucket."""
    sequences = packing.pack(
        _read_source(spark, args),
        read_tokenizer(args.tokenizer),
        args.end_id,
        args.max_length,
    )
    write_output(sequences, args.output, partition_by=["bucket"])


@command(*_IO_OPTIONS)
def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Rebuild conversations from their event log, and render them with a loss mask."""
    write_output(chat.format_chats(_read_source(spark, args)), args.output)


@command(*_IO_OPTIONS, *_SEARCH_OPTIONS)
def nearest_neighbours(spark: SparkSession, args: Namespace) -> None:
    """Find approximate nearest neighbours by Euclidean distance."""
    index = cross_polytope.build_index(_read_source(spark, args), k=args.k)
    write_output(
        cross_polytope.find_nearest_neighbours(
            index, _read_source(spark, args, args.queries), args.k
        ),
        args.output,
    )


@command(
    *_IO_OPTIONS,
    *_SEARCH_OPTIONS,
    option("--scale", "components become floor(scale * x)", type=int, default=256),
)
def top_products(spark: SparkSession, args: Namespace) -> None:
    """Run an exact top-k maximum inner product search."""
    vectors, queries = (
        pivot_table.quantize(_read_source(spark, args, path), args.scale)
        for path in (args.source, args.queries)
    )
    write_output(
        pivot_table.find_top_inner_products(
            pivot_table.build_pivot_table(vectors), queries, args.k
        ),
        args.output,
    )


COMMANDS = (
    identify_languages,
    score_quality,
    score_likeness,
    near_duplicates,
    repeated_passages,
    encode,
    decode,
    pack,
    format_chats,
    nearest_neighbours,
    top_products,
)


def build_corpus_parser() -> ArgumentParser:
    return build_parser(
        "fareloom.llm",
        "Prepare training data for language models with Spark.",
        COMMANDS,
    )
