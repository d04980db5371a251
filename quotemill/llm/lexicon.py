"""Corpus word counts, and a size-limited table of frequent words to broadcast.

The vocabulary grows with the corpus, so it cannot be broadcast, and frequent words are hot keys
that would skew a plain join. Jobs therefore look up frequent words in a bounded broadcast table
and join only the remaining words, which contain no hot keys.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import slices

MAX_WORD_BYTES = 64
MAX_FREQUENT_WORDS = 2**19
SLICE_BYTES = 2**22


def count_words(
    texts: DataFrame, split: Callable[[pa.Array], pa.ListArray]
) -> DataFrame:
    """Tokenize the binary ``text`` column with ``split`` and return the ``count`` per ``word``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            for row_slice in slices(column, SLICE_BYTES):
                counts = pc.value_counts(split(column[row_slice]).flatten())
                yield pa.record_batch(counts.flatten(), names=["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_frequent_words(word_counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Return up to ``limit`` words of at most `MAX_WORD_BYTES`, in descending order of frequency.

    ``word_counts`` should be materialized. The frequency cutoff comes from a log-scale histogram
    of the counts, which has at most about a thousand rows.
    """
    word_counts = word_counts.filter(F.octet_length("word") <= MAX_WORD_BYTES)
    bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(word_counts.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (key for (key, _), total in zip(histogram, running_totals) if total > limit), -1
    )
    table = word_counts.filter(bucket > cutoff).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table], schema=table.schema
    )


def lookup_word_indices(frequent: pa.RecordBatch, words: pa.Array) -> np.ndarray:
    """Return each word's row index in ``frequent``, or -1 if it is not found."""
    # Build the hash table from the batch's distinct words, which are the much smaller side.
    encoded = words.dictionary_encode()
    matches = pc.index_in(frequent["word"], encoded.dictionary)
    row_indices = np.full(len(encoded.dictionary), -1, np.int32)
    row_indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return row_indices[encoded.indices.to_numpy()]
