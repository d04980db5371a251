"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
Each operator documents how it handles nulls, empty or long texts, ties and duplicate rows.
Every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import corpus, mixing, pieces, quality, simhash, stages, substrings
from quotemill.session import build_session
from quotemill.workspace import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or heavily stripped documents."""
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 35 words and drop documents left empty."""
    return substrings.remove_repeats(docs, window=35)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and interleave the documents in training order."""
    return mixing.mix_documents(docs, mixing.tempered_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's round-trip-checked SentencePiece ids and its position in the mix."""
    model_path = corpus.tokenizer_file(pieces.DEFAULT_MODEL)
    positioned_docs = corpus.with_file_position(docs)
    return pieces.encode(
        positioned_docs, model_path, keep=["doc_id", "source", "position"]
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    return stages.run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "pipeline"))


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline in a persistent folder and show a per-stage report."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--folder", required=True, help="lasting folder for the stages' results"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    stages.run_stages(spark, STAGES, options.tables, options.folder)
    stages.stage_report(spark, options.folder).show(truncate=False)


if __name__ == "__main__":
    main()
