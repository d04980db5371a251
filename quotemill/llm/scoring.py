"""Score documents with a GRU language model trained on the corpus itself.

The network predicts symbols: one per common word, and one per shape bucket (a hash of the first
letters and last character) for all other words. Within a bucket, word probabilities come from exact
corpus counts. The vocabulary is therefore open and grows with the corpus, while the network size
stays fixed.

Training runs for one epoch, split into several passes. In each pass, every task trains a replica of
the network on the next subset of its documents, and Spark averages the replicas' parameters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import corpus, gru, lexicon
from quotemill.llm.batches import build_list_array, slices
from quotemill.workspace import materialize

SMOOTHING = 0.1

# Texts are lowercased first, so no word can collide with the end-of-document token.
_END_TOKEN = b"END"
_CLASSES, _MEMBERS = 32, 32
_NUM_COMMON_WORDS = 256
_NUM_SHAPE_BUCKETS = _CLASSES * _MEMBERS - _NUM_COMMON_WORDS
_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, base double, score double, rare array<binary>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word ``counts`` of its training data.

    ``frequent`` is the bounded subset of the counts that is broadcast to tasks. ``mass`` is the
    smoothed word count per symbol, including mass for one unknown word in each shape bucket.
    """

    counts: DataFrame
    frequent: Broadcast
    tokens: int
    distinct: int
    mass: np.ndarray
    network: gru.Network


def train_model(
    docs: DataFrame,
    hidden_size: int = 16,
    passes: int = 4,
    learning_rate: float = 0.02,
    seed: int = 0,
    frequent_words: int = lexicon.MAX_FREQUENT_WORDS,
) -> LanguageModel:
    """Train on all tokens in ``docs``: ASCII-lowercased words plus one end token per document.

    ``hidden_size`` is the size of the GRU state. With empty input, all shape buckets are equally
    likely. The network depends slightly on how ``docs`` is partitioned; the counts do not.
    """
    assigned_pass = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", corpus.text_bytes()), F.lit(passes)
    )
    texts = docs.select(corpus.text_bytes().alias("text"), assigned_pass.alias("share"))
    word_counts = corpus.stored(lexicon.count_words(texts, _tokenize), "word-counts")
    frequent = lexicon.get_frequent_words(word_counts, frequent_words)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)

    token_counts, distinct_counts = _count_symbols(
        word_counts, frequent.value[:_NUM_COMMON_WORDS]
    )
    is_shape = np.arange(len(token_counts)) >= _NUM_COMMON_WORDS
    mass = np.maximum(token_counts + SMOOTHING * (distinct_counts + is_shape), 1e-9)
    network = gru.Network.initial(mass.reshape(_CLASSES, _MEMBERS), hidden_size, seed)
    for pass_index in range(passes):
        pass_texts = texts.filter(F.col("share") == pass_index).select("text")
        network = _train_averaged_epoch(
            pass_texts, network, frequent, learning_rate * (1 - pass_index / passes)
        )
    return LanguageModel(
        word_counts,
        frequent,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        mass,
        network,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's full-text log10 probability ``score`` and a unigram ``base_score``.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training. Null
    and empty texts contain only the end token. Long texts are scored in full without resetting the
    hidden state. Duplicate rows and rows with a null id are scored normally, extra columns are
    ignored, and empty input returns an empty result.
    """
    score_fn = partial(
        _score_batches, network=model.network, frequent=model.frequent, mass=model.mass
    )
    df = docs.select(F.col("doc_id").cast("long"), corpus.text_bytes().alias("text"))
    df = df.mapInArrow(score_fn, f"doc_id bigint, {_SCORE_SCHEMA}")
    # Keep the session's large Arrow batches so that more sequences are scored in parallel.
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()), "scores")

    # Tasks scored rare words as unknown. Correct the scores of those seen in training.
    word_correction = F.log10(1 + F.col("count") / SMOOTHING)
    corrections = (
        df.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(word_correction).alias("gain"))
    )
    correction = F.coalesce("gain", F.lit(0))
    total_mass = model.tokens + SMOOTHING * (model.distinct + 1)
    return df.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + correction - F.col("n_tokens") * math.log10(total_mass)).alias(
            "base_score"
        ),
        (F.col("score") + correction).alias("score"),
    )


def is_held_out() -> Column:
    """Return true for the 10% holdout set, selected by a checksum of the id; false for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the documents that are not ``held_out``."""
    docs = corpus.read_table(spark, data_dir)
    scores = score_documents(docs, train_model(docs.filter(~is_held_out())))
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def _count_symbols(word_counts: DataFrame, common_words: pa.RecordBatch) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""

    @F.arrow_udf("smallint")
    def to_symbol(words: pa.Array) -> pa.Array:
        return pa.array(
            _words_to_symbols(words, lexicon.lookup_word_indices(common_words, words))
        )

    totals = np.zeros((2, _CLASSES * _MEMBERS), np.int64)
    for symbol, *counts in (
        word_counts.groupBy(to_symbol("word"))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        totals[:, symbol] = counts
    return totals


def _train_averaged_epoch(
    texts: DataFrame, network: gru.Network, frequent: Broadcast, learning_rate: float
) -> gru.Network:
    """Train one replica of ``network`` per partition and average them, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = gru.Trainer(network, learning_rate)
        for batch in batches:
            for token_lists, _, symbols in _read(batch["text"], frequent.value):
                trainer.learn(symbols, token_lists.value_lengths().to_numpy())
        if trainer.tokens:
            params = build_list_array(trainer.values, np.array([len(trainer.values)]))
            yield pa.record_batch({"tokens": [float(trainer.tokens)], "values": params})

    replicas = texts.mapInArrow(train_partition, "tokens double, values array<float>")
    weighted_mean = F.sum(F.col("tokens") * F.col("col")) / F.sum("tokens")
    means = (
        replicas.select("tokens", F.posexplode("values"))
        .groupBy("pos")
        .agg(weighted_mean.alias("mean"))
    )
    means, params = means.toArrow(), network.flat()
    params[means["pos"].to_numpy()] = means["mean"].to_numpy()
    return network.viewing(params)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    network: gru.Network,
    frequent: Broadcast,
    mass: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's scores, treating only frequent words as known, and its rare words."""
    log_counts = np.log10(np.append(frequent.value["count"].to_numpy(), 0) + SMOOTHING)
    for batch in batches:
        chunks, rare_words = [], []
        for token_lists, word_indices, symbols in _read(batch["text"], frequent.value):
            sum_by_doc = partial(
                np.add.reduceat, indices=token_lists.offsets.to_numpy()[:-1]
            )
            lengths = token_lists.value_lengths().to_numpy()
            num_known = sum_by_doc(word_indices >= 0, dtype=np.int64)
            log_sums = sum_by_doc(log_counts[word_indices]), sum_by_doc(
                np.log10(mass)[symbols]
            )
            chunks.append((symbols, lengths.astype(np.int64), num_known, *log_sums))
            rare_words.append(
                build_list_array(
                    token_lists.flatten().filter(word_indices < 0), lengths - num_known
                )
            )
        symbols, lengths, num_known, word_log_mass, symbol_log_mass = map(
            np.concatenate, zip(*chunks)
        )
        log_likelihoods = gru.log_likelihoods(network, symbols, lengths) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": num_known,
                "base": word_log_mass,
                "score": log_likelihoods + word_log_mass - symbol_log_mass,
                "rare": pa.concat_arrays(rare_words),
            }
        )


def _read(
    texts: pa.Array, frequent: pa.RecordBatch
) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
    """Yield the tokens, their indices in ``frequent`` and their symbols for each slice of texts."""
    for rows in slices(texts, lexicon.SLICE_BYTES):
        token_lists = _tokenize(texts[rows])
        encoded = token_lists.flatten().dictionary_encode()
        word_indices = lexicon.lookup_word_indices(frequent, encoded.dictionary)
        codes = encoded.indices.to_numpy()
        yield token_lists, word_indices[codes], _words_to_symbols(
            encoded.dictionary, word_indices
        )[codes]


def _tokenize(texts: pa.Array) -> pa.ListArray:
    lowercased = pc.ascii_lower(texts.view(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, _END_TOKEN.decode(), " ")
    )
    return pc.ascii_split_whitespace(terminated).view(pa.list_(pa.binary()))


def _words_to_symbols(words: pa.Array, word_indices: np.ndarray) -> np.ndarray:
    """Map common words to their frequent-word index and all others to a hashed shape bucket."""
    if not len(words):
        return np.empty(0, np.int16)
    data = np.frombuffer(words.buffers()[2], np.uint8)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
        : len(words) + 1
    ]
    first, last = offsets[:-1], offsets[1:] - 1
    shape_hash = np.where(data[last] < ord("a"), data[last], 0).astype(np.int64)
    for i in range(3):
        shape_hash = shape_hash * 257 + data[np.minimum(first + i, last)]
    shape_hash = _NUM_COMMON_WORDS + shape_hash % 1_000_003 % _NUM_SHAPE_BUCKETS
    return np.where(
        (word_indices >= 0) & (word_indices < _NUM_COMMON_WORDS),
        word_indices,
        shape_hash,
    ).astype(np.int16)
