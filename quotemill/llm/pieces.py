"""SentencePiece encoding using a relational lattice, and the corresponding decoding.

Each distinct word in the corpus is segmented once: its substrings are joined to the piece table,
the resulting edges are grouped by word, and the Viterbi algorithm finds the best path. With the
weights from `PieceModel.piece_table`, that path exactly matches the SentencePiece library's output.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.lambdas import let
from quotemill.llm import corpus, lexicon
from quotemill.llm.batches import list_parent_indices, to_python_values, slices
from quotemill.llm.piece_model import (
    LABEL,
    LENGTH_WEIGHT,
    POSITION_WEIGHT,
    PieceModel,
    split_words,
)
from quotemill.session import session_settings

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "ids array<int>, n_tokens bigint, round_trip boolean"
_WORDS_PER_PARTITION = 5000
_PARTITIONS_PER_TASK = 8
_SLICE_BYTES = 2**20
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def encode(
    docs: DataFrame,
    model_path: str,
    frequent_words: int = lexicon.MAX_FREQUENT_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's full text, returning ``ids``, ``n_tokens`` and a ``round_trip`` check.

    No BOS or EOS token is added. Null and empty texts produce no ids. Ties between merges with
    equal scores go to the leftmost. Duplicate rows and rows with a null id are encoded normally,
    only the columns in ``keep`` are passed through, and empty input returns an empty result.

    Token ids for up to ``frequent_words`` words are broadcast; the rest are looked up with a join.
    Words over 64 bytes are merged directly, as their lattice rows would be too large. Neither
    affects the result. The model file is read on the driver, so executors do not need it.
    """
    model = PieceModel.load(model_path)
    split = partial(split_words, joined_bytes=model.joined_bytes())
    valid_text = F.make_valid_utf8(corpus.text_bytes().cast("string")).cast("binary")
    texts = docs.select(
        corpus.row_key(), valid_text.alias("text"), F.struct(*keep).alias("kept")
    )

    word_counts = lexicon.count_words(texts, split)
    word_counts = word_counts.filter(F.octet_length("word") <= lexicon.MAX_WORD_BYTES)
    dictionary = segment_words(corpus.stored(word_counts, "words"), model)
    frequent = lexicon.get_frequent_words(dictionary, frequent_words).drop_columns(
        "count"
    )
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)

    rare_words = texts.drop("kept").mapInArrow(
        partial(_extract_rare_words, split=split, frequent=frequent),
        f"key {corpus.KEY_TYPE}, place int, word binary",
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    rare_words = (
        rare_words.join(dictionary, "word")
        .groupBy("key")
        .agg(ordered_ids.alias("rare"))
    )
    # With no rare words, Spark would eliminate the join and run two Python workers per task.
    compressed = texts.mapInArrow(_compress_texts, texts.schema).repartition("key")
    encoded = corpus.join_results(
        compressed, corpus.stored(rare_words, "rare-words")
    ).mapInArrow(
        partial(_assemble_token_ids, split=split, frequent=frequent, model=model),
        f"{texts.select('kept').schema.toDDL()}, {_ENCODED_SCHEMA}",
    )
    return encoded.select("kept.*", *encoded.columns[1:])


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    This is the exact inverse of `encode`, except that U+2581, SentencePiece's whitespace marker,
    decodes to a space. Control tokens, null ids and out-of-range ids produce no text, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    piece_bytes = PieceModel.load(model_path).spellings()

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode_ids(batch[rows], piece_bytes) for rows in slices(batch, 2**20)
            )

    return F.make_valid_utf8(decode_batches(ids).cast("string"))


def segment_words(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    """Add best-path ``ids`` to distinct, non-empty ``word, count`` rows and materialize them."""
    spark = word_counts.sparkSession
    max_piece_length = max(map(len, model.ids))
    num_partitions = word_counts.count() // _WORDS_PER_PARTITION + 1
    num_tasks = max(
        num_partitions // _PARTITIONS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    word = F.col("word").cast("string")
    lookahead = F.lit(f"(?s)(?=(.{{2,{max_piece_length}}})).")
    starts = F.posexplode_outer(F.regexp_extract_all(word, lookahead, 1)).alias(
        "start", "ahead"
    )
    substrings = (
        word_counts.repartition(num_partitions, "word")
        .select("*", starts)
        .withColumn("shift", F.col("start") * POSITION_WEIGHT)
        .withColumn("length", F.explode_outer(F.sequence(F.lit(2), F.length("ahead"))))
        .withColumn("piece", F.left("ahead", "length"))
    )
    # Safe to broadcast: the piece table's size depends on the model, not the corpus.
    piece_table = F.broadcast(spark.createDataFrame(model.piece_table()))
    # Always keep the first substring so that a word with no edges still has a row.
    edges = substrings.join(piece_table, "piece", "left")
    edges = edges.filter("weights IS NOT NULL OR coalesce(start + length, 2) = 2")
    weights = F.transform("weights", lambda weight: weight + F.col("shift")).alias(
        "weights"
    )
    edge = F.struct("start", F.expr("start + length").alias("end"), weights)
    edge = F.when(F.col("weights").isNotNull(), edge)
    lattices = edges.groupBy("word", "count").agg(F.collect_list(edge).alias("edges"))

    ids = let(
        _viterbi_path(F.col("edges"), word),
        lambda labels: _path_to_ids(labels, word, model),
    )
    segmented = lattices.select("word", "count", ids.alias("ids"))
    # A partition's lattices use little memory, so avoid falling back to sort-based aggregation.
    with session_settings(
        spark, {_AGG_FALLBACK_THRESHOLD_KEY: str(4 * _WORDS_PER_PARTITION)}
    ):
        return corpus.stored(segmented.coalesce(num_tasks), "word-pieces")


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the piece ids for every document, with a round-trip decoding check."""
    path = model_path or corpus.tokenizer_file(DEFAULT_MODEL)
    return encode(corpus.read_table(spark, data_dir), path)


def _viterbi_path(edges: Column, word: Column) -> Column:
    """Return the Viterbi path's labels, tracking the best path to each end position in ``word``.

    A path is a sorted array of its edges' weights and labels, so the best path is the minimum
    array. Single-character steps add nothing to it. The last label marks the end of the word.
    """

    def append_best_path(paths: Column, end: Column) -> Column:
        def extend_path(edge: Column) -> Column:
            # Inside a lambda, flatten is much faster than concat.
            return F.sort_array(
                F.flatten(F.array(paths[edge["start"]], edge["weights"]))
            )

        incoming = F.filter(edges, lambda edge: edge["end"] == end)
        best = F.least(
            F.element_at(paths, -1), F.array_min(F.transform(incoming, extend_path))
        )
        return F.array_append(paths, best)

    initial_path = F.array(LABEL + F.length(word) * POSITION_WEIGHT)
    paths = F.aggregate(
        F.sequence(F.lit(1), F.length(word)), F.array(initial_path), append_best_path
    )
    return F.filter(F.element_at(paths, -1), lambda value: value >= LABEL)


def _path_to_ids(labels: Column, word: Column, model: PieceModel) -> Column:
    """Convert a path to token ids, including the single characters between its pieces."""

    def extract_byte(label: Column, weight: int) -> Column:
        return F.shiftright(label, weight.bit_length() - 1).bitwiseAND(255).cast("int")

    def encode_gap_and_piece(label: Column, index: Column) -> Column:
        prev = F.get(labels, index - 1)
        start = extract_byte(label, POSITION_WEIGHT)
        prev_end = F.nvl(
            extract_byte(prev, POSITION_WEIGHT) + extract_byte(prev, LENGTH_WEIGHT),
            F.lit(0),
        )
        gap_ids = F.transform(
            F.sequence(prev_end + 1, start),
            lambda pos: _encode_character(F.substring(word, pos, 1), model),
        )
        piece_ids = F.array(label.bitwiseAND(LENGTH_WEIGHT - 1).cast("int"))
        return F.when(prev_end == start, piece_ids).otherwise(
            F.flatten(F.array_append(gap_ids, piece_ids))
        )

    return let(
        F.flatten(F.transform(labels, encode_gap_and_piece)),
        lambda ids: F.slice(ids, 1, F.size(ids) - 1),
    )


def _encode_character(character: Column, model: PieceModel) -> Column:
    """Return a character's id as an array, using byte fallback if it is out of vocabulary."""
    alphabet = [piece for piece in model.ids if len(piece) == 1]
    char_ids = F.from_json(
        F.lit(str([[model.ids[char]] for char in alphabet])), "array<array<int>>"
    )
    byte_ids = F.from_json(F.lit(str(model.byte_ids)), "array<int>")
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    fallback_ids = F.transform(
        hex_bytes, lambda byte: byte_ids[F.conv(byte, 16, 10).cast("int")]
    )
    return F.coalesce(
        F.get(char_ids, F.instr(F.lit("".join(alphabet)), character) - 1), fallback_ids
    )


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], split: partial, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the words that need a dictionary join, numbered in order within each document."""
    for batch in batches:
        for rows in slices(batch["text"], _SLICE_BYTES):
            word_lists = split(batch["text"][rows])
            words = word_lists.flatten()
            is_rare = (
                lexicon.lookup_word_indices(frequent.value, words) < 0
            ) & ~_is_too_long(words)
            doc_indices = list_parent_indices(word_lists)[is_rare]
            positions = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ).astype(np.int32)
            keys = batch["key"][rows].take(doc_indices)
            yield pa.record_batch(
                {"key": keys, "place": positions, "word": words.filter(is_rare)}
            )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before shuffling, since the shuffle codec compresses prose poorly."""
    compress = zstandard.ZstdCompressor(1).compress
    for batch in (batch[rows] for batch in batches for rows in slices(batch["text"])):
        compressed = pa.array(
            map(compress, to_python_values(batch["text"])), pa.binary()
        )
        yield pa.record_batch(
            {"key": batch["key"], "text": compressed, "kept": batch["kept"]}
        )


def _decompress_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded batch slices, each with its decompressed texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, num_bytes = [], 0
        for end, compressed in enumerate(batch["text"], 1):
            texts.append(decompress(compressed.as_buffer()))
            num_bytes += len(texts[-1])
            if num_bytes >= _SLICE_BYTES or end == len(batch):
                yield batch[end - len(texts) : end], pa.array(texts, pa.binary())
                texts, num_bytes = [], 0


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    split: partial,
    frequent: Broadcast,
    model: PieceModel,
) -> Iterator[pa.RecordBatch]:
    """Concatenate the token ids of each document's frequent, rare and oversized words."""
    pair_ranks = cache(model.pair_ranks)
    id_list_type = pa.list_(pa.int32())
    piece_bytes = model.spellings()
    for batch, texts in _decompress_texts(batches):
        word_lists = split(texts)
        words = word_lists.flatten()
        indices, is_long = lexicon.lookup_word_indices(
            frequent.value, words
        ), _is_too_long(words)
        long_word_ids = [
            model.merged(word.as_py().decode(), pair_ranks())
            for word in words.filter(is_long)
        ]
        id_sources = [
            frequent.value["ids"],
            batch["rare"].flatten(),
            pa.array(long_word_ids, id_list_type),
        ]
        indices[(indices < 0) & ~is_long] = len(id_sources[0]) + np.arange(
            len(id_sources[1])
        )
        indices[is_long] = (
            len(id_sources[0]) + len(id_sources[1]) + np.arange(len(long_word_ids))
        )

        ids_by_word = pa.concat_arrays(
            [source.cast(id_list_type) for source in id_sources]
        ).take(indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(_decode_ids(ids, piece_bytes), texts),
            }
        )


def _decode_ids(id_lists: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    """Decode lists of ids to bytes, stripping the leading space added during encoding."""
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(piece_bytes)))
    offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
    pieces = piece_bytes.take(valid_ids).fill_null(b"")
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _is_too_long(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > lexicon.MAX_WORD_BYTES
