"""The corpus operators as jobs from Parquet to Parquet. A job writes a new folder and replaces nothing."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgersieve.llm import cleaning
from ledgersieve.llm.language_id import identify_languages, train_language_model
from ledgersieve.llm.neighbours import VectorIndex
from ledgersieve.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from ledgersieve.llm.sharding import write_shards
from ledgersieve.llm.substring_dedup import remove_repeated_passages
from ledgersieve.llm.token_store import write_token_store
from ledgersieve.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ledgersieve.session import build_session
from ledgersieve.sources.storage import SMALL_ROW_GROUP_OPTIONS, exists, read_table

# A job returns the table to write, or nothing if it has a file format of its own.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def filter_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each row of page_id, url and the label bad."""
    places = [
        (verdict, place.partition("/"))
        for verdict in (ALLOW, BLOCK)
        for place in getattr(options, verdict)
    ]
    return classify_urls(
        pages,
        [
            Rule(verdict, host.lower(), f"/{path}")
            for verdict, (host, _, path) in places
        ],
    )


def label_languages(documents: DataFrame, options: Namespace) -> DataFrame:
    """Give each document its language and spans, by a model learned from documents that have a lang."""
    labelled = (
        read_table(documents.sparkSession, options.labelled)
        if options.labelled
        else documents
    )
    return identify_languages(documents, train_language_model(labelled))


def drop_near_duplicates(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return cleaning.drop_near_duplicates(documents)


def cut_bytes(documents: DataFrame, options: Namespace) -> DataFrame:
    """Cut the byte strings that occurred before out of the documents."""
    return cleaning.remove_duplicate_substrings(documents, options.length)


def cut_passages(documents: DataFrame, options: Namespace) -> DataFrame:
    """List the words that each document keeps without the passages of earlier documents."""
    return remove_repeated_passages(documents, options.length)


def decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop the documents that hold an item of a benchmark."""
    return cleaning.drop_contaminated(
        documents, read_table(documents.sparkSession, options.benchmark)
    )


def find_neighbours(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Find the nearest rows of vec_id and embedding for each query."""
    index = VectorIndex.build(embeddings)
    queries = read_table(embeddings.sparkSession, options.queries)
    return index.search(
        queries, options.k, index.calibrate(queries, options.k, options.recall).visits
    )


def shard(documents: DataFrame, options: Namespace) -> None:
    """Write the documents as shards, with all copies of a text in one."""
    write_shards(documents, options.out, options.capacity, options.shards)


def pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Tokenise the documents and fill training sequences with them."""
    pieces = tokenize_and_chunk(
        documents, options.tokenizer, options.capacity, options.end_id
    )
    return assemble_sequences(pack_chunks(pieces, options.capacity))


def store_tokens(documents: DataFrame, options: Namespace) -> None:
    """Tokenise the documents into an entropy-coded store."""
    write_token_store(documents, options.out, options.tokenizer, options.end_id)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, each with a source and an output folder."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgersieve.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Job) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument("source", help="a Parquet file, folder or glob")
        command.add_argument("out", help="a folder that does not exist yet")
        command.set_defaults(job=job)
        return command

    urls = add(filter_urls)
    for verdict in (ALLOW, BLOCK):
        urls.add_argument(
            f"--{verdict}",
            action="append",
            default=[],
            metavar="HOST/PATH",
            help="may be repeated",
        )
    add(label_languages).add_argument(
        "--labelled", help="the documents to learn from; by default the source"
    )
    add(drop_near_duplicates)
    add(cut_bytes).add_argument(
        "--length", type=int, default=100, help="the shortest repeat, in bytes"
    )
    add(cut_passages).add_argument(
        "--length", type=int, default=50, help="the shortest repeat, in words"
    )
    add(decontaminate).add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    search = add(find_neighbours)
    search.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )
    search.add_argument("--k", type=int, default=5, help="neighbours per query")
    search.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="the share of the true neighbours to find",
    )
    size = add(shard).add_mutually_exclusive_group(required=True)
    size.add_argument("--capacity", type=int, help="bytes of text per shard")
    size.add_argument("--shards", type=int, help="the number of even shards")
    packing = add(pack)
    packing.add_argument(
        "--capacity", type=int, default=1024, help="tokens per sequence"
    )
    for command in (packing, add(store_tokens)):
        command.add_argument(
            "--tokenizer",
            required=True,
            help="a vocabulary file of the tokenizers library",
        )
        command.add_argument(
            "--end-id", type=int, required=True, help="the id that ends each document"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. An output path that is taken is refused before any work is done."""
    options = build_parser().parse_args(arguments)
    spark = build_session()
    if exists(spark, options.out):
        raise FileExistsError(f"{options.out} exists already")
    result = options.job(read_table(spark, options.source), options)
    if result is not None:
        result.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(options.out)
