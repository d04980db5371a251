"""The corpus operators as commands, each from one Parquet table to a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import (
    chat,
    corpus,
    embeddings,
    mixing,
    pieces,
    quality,
    scoring,
    sharding,
    simhash,
    substrings,
    token_counts,
)
from quotemill.session import build_session
from quotemill.workspace import scratch_scope


def filter_quality(docs: DataFrame, options: argparse.Namespace) -> None:
    """Remove each host's boilerplate lines, and the short, repetitive or depleted documents."""
    rules = quality.QualityRules(host=options.host, line_share=options.line_share)
    corpus.write_table(quality.filter_documents(docs, rules), options.output)


def drop_near_duplicates(docs: DataFrame, options: argparse.Namespace) -> None:
    """Keep one document of each group of copies and near copies."""
    kept = simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )
    corpus.write_table(kept, options.output)


def remove_repeats(docs: DataFrame, options: argparse.Namespace) -> None:
    """Cut out the passages that occur more than once."""
    corpus.write_table(substrings.remove_repeats(docs, options.window), options.output)


def group_embeddings(vectors: DataFrame, options: argparse.Namespace) -> None:
    """Find the groups of embeddings that point the same way."""
    corpus.write_table(
        embeddings.group_similar_vectors(vectors, options.threshold), options.output
    )


def mix(docs: DataFrame, options: argparse.Namespace) -> None:
    """Give the documents a training order; without weights, dominant sources are held back."""
    weights = {
        None if name == "*" else name: float(share) for name, share in options.weight
    }
    mixed = mixing.mix_sources(
        docs, weights or mixing.tempered_weights(docs), options.documents
    )
    corpus.write_table(mixed, options.output)


def encode(docs: DataFrame, options: argparse.Namespace) -> None:
    """Turn the texts into SentencePiece ids."""
    corpus.write_table(
        pieces.encode(docs, options.model, keep=options.keep), options.output
    )


def count_tokens(docs: DataFrame, options: argparse.Namespace) -> None:
    """Count each document's byte-pair tokens."""
    corpus.write_table(
        token_counts.count_tokens(docs, options.tokenizer), options.output
    )


def score(docs: DataFrame, options: argparse.Namespace) -> None:
    """Score the documents with a language model that is trained on a table of good ones."""
    model = scoring.train_model(
        docs.sparkSession.read.parquet(options.training), options.width
    )
    corpus.write_table(scoring.score_documents(docs, model), options.output)


def shard(docs: DataFrame, options: argparse.Namespace) -> None:
    """Write the documents as shards of near equal bytes."""
    sharding.write_shards(sharding.assign_shards(docs, options.shards), options.output)


def format_chats(records: DataFrame, options: argparse.Namespace) -> None:
    """Turn prompts, instructions and messages into training text with loss spans."""
    corpus.write_table(chat.format_chats(records), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable) -> Callable:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        added.add_argument("input", help="Parquet table to read")
        added.add_argument("output", help="new folder for the result")
        return added.add_argument

    option = command(filter_quality)
    rules = quality.QualityRules()
    option("--host", default=rules.host, help="column that names the host")
    option(
        "--line-share",
        type=float,
        default=rules.line_share,
        help="most that may share a line",
    )

    option = command(drop_near_duplicates)
    option("--shingle-words", type=int, default=3, help="words in a shingle")
    option(
        "--max-distance", type=int, default=3, help="most differing bits of near copies"
    )

    option = command(remove_repeats)
    option("--window", type=int, default=35, help="fewest words of a repeated passage")

    option = command(group_embeddings)
    option("--threshold", type=float, default=0.95, help="least cosine of a link")

    option, pair = command(mix), ("SOURCE", "WEIGHT")
    option(
        "--weight",
        nargs=2,
        action="append",
        default=[],
        metavar=pair,
        help="* is all others",
    )
    option("--documents", type=int, help="length of the mix; small sources then repeat")

    option = command(encode)
    option("--model", required=True, help="SentencePiece .model file")
    option(
        "--keep", nargs="+", default=["doc_id"], help="columns to keep beside the ids"
    )

    option = command(count_tokens)
    option("--tokenizer", required=True, help="tokenizer.json file")

    option = command(score)
    option(
        "--training", required=True, help="Parquet table of the documents to learn from"
    )
    option("--width", type=int, default=16, help="size of the network's state")

    option = command(shard)
    option("--shards", type=int, required=True, help="number of shards")

    command(format_chats)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or else in a new one."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.action(spark.read.parquet(options.input), options)
