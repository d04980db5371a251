"""Exact substring deduplication: remove passages that occur more than once in a corpus.

1. Recompression assigns each sliding window of words an anchor, a high-level symbol shared by
   identical windows. About a dozen adjacent windows share an anchor and are shuffled as one row.
2. Only windows whose anchor occurs more than once are candidates. Their text is grouped by anchor
   and compared directly, so the result is exact and unaffected by hash collisions.
3. Candidates count as duplicates unless that comparison proves them unique. Identical passages can
   therefore be combined before the shuffle, and no result has to be joined back to the many
   documents that contain a common passage.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm import corpus
from quotemill.llm.batches import make_batch_udf, to_python_values, slices
from quotemill.llm.recompression import MAX_WINDOW, find_window_anchors
from quotemill.operators.lookup import LookupTable

# DuckDB SQL equivalent of `repeated_passage_digests`.
REPEATED_PASSAGE_DIGESTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
        AS ending_here
    FROM words
), judged AS (
    SELECT *, place >= 35 AND count(*) OVER (PARTITION BY ending_here) > 1 AS repeated FROM windows
), covered AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_WINDOW_RANGE_SCHEMA = f"key {corpus.KEY_TYPE}, first int, windows int"
_PASSAGE_SCHEMA = (
    f"bucket bigint, passage binary, copies int, key {corpus.KEY_TYPE}, first int"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WHITE_SPACE = list(b" \t\n\v\f\r")
_ROWS_PER_BATCH = 10_000


def remove_repeats(
    docs: DataFrame, window: int = 35, bucket_rows: int = 4096
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    All occurrences are removed, within and across documents, so no copy of a duplicate row is kept.
    Duplicates are detected on the original input. The remaining text keeps its whitespace, and
    ``n_chars`` is updated if present. Rows that lose all their words are dropped. Null, empty and
    short texts are unchanged, long texts are searched in full, and rows with a null id are treated
    like any other. Extra columns pass through, and empty input returns an empty result.

    ``bucket_rows`` limits how many distinct passages a task compares at once. It does not affect
    the result: windows of a more frequent anchor are bucketed individually by their own hash.
    """
    rows = corpus.join_results(
        corpus.to_keyed_rows(docs), repeated_spans(docs, window, bucket_rows)
    )
    fully_removed = (F.size("spans") == 1) & (F.get("spans", 0)["start"] == 0)
    fully_removed &= F.get("spans", 0)["end"] == _word_count("row.text")
    text = F.when(F.col("spans").isNotNull(), corpus.text_bytes("row.text"))
    return corpus.restore_documents(
        rows.filter(F.col("spans").isNull() | ~fully_removed),
        make_batch_udf(_remove_spans, "binary")(text, "spans"),
    )


def repeated_spans(
    docs: DataFrame, window: int = 35, bucket_rows: int = 4096
) -> DataFrame:
    """Return the ``key`` and duplicate ``spans`` (word offsets) of each document that has any."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW}")
    texts = docs.select(corpus.row_key(), corpus.text_bytes().alias("text"))
    candidates = _find_candidates(texts, window, bucket_rows)
    unique_ranges = (
        texts.join(candidates.hint("shuffle_hash"), "key")
        .mapInArrow(partial(_extract_passages, window=window), _PASSAGE_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_unique_windows, window=window), _WINDOW_RANGE_SCHEMA)
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "windows")).alias("cleared"))
    )
    spans = make_batch_udf(
        partial(_compute_duplicate_spans, window=window), _SPANS_TYPE
    )("stretches", "cleared")
    spans_df = candidates.join(unique_ranges, "key", "left").select(
        "key", spans.alias("spans")
    )
    return corpus.stored(spans_df, "repeated-spans").filter(F.size("spans") > 0)


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of 35+ words and hash the remainder."""
    docs = corpus.read_table(spark, data_dir)
    rows = corpus.join_results(corpus.to_keyed_rows(docs), repeated_spans(docs))
    spans = F.coalesce("spans", F.array())
    remaining_words_udf = make_batch_udf(
        _get_remaining_words, "count bigint, words binary"
    )
    rows = rows.select(
        "key.doc_id",
        remaining_words_udf(corpus.text_bytes("row.text"), spans).alias("kept"),
        F.aggregate(
            spans, F.lit(0), lambda n, span: n + span["end"] - span["start"]
        ).alias("cut"),
    )
    return rows.select(
        "doc_id",
        (F.col("kept.count") + F.col("cut")).alias("n_words"),
        F.col("cut").cast("long").alias("n_removed"),
        F.sha2("kept.words", 256).alias("kept_sha256"),
    )


def _find_candidates(texts: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Collect the window ranges (``stretches``) with a shared anchor for each ``key``.

    A range's anchor is set to null if it occurs more than ``bucket_rows`` times.
    """
    anchors = texts.mapInArrow(
        partial(_extract_anchor_ranges, window=window),
        f"{_WINDOW_RANGE_SCHEMA}, anchor bigint",
    )
    anchors = corpus.stored(anchors, "anchors")
    counts = anchors.groupBy("anchor").count().filter("count > 1")
    shared = counts.select("anchor", (F.col("count") > bucket_rows).alias("crowded"))
    anchor = F.when(~F.col("crowded"), F.col("anchor")).alias("anchor")
    window_range = F.struct("first", "windows", anchor)
    candidates = LookupTable.of(corpus.stored(shared, "shared-anchors")).join(
        anchors, ["anchor"]
    )
    candidates = candidates.groupBy("key").agg(
        F.collect_set(window_range).alias("stretches")
    )
    return corpus.stored(candidates, "suspects")


def _extract_anchor_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each range of consecutive windows with the same anchor."""
    for batch in (
        batch[rows] for batch in batches for rows in slices(batch["text"], 2**19)
    ):
        texts = to_python_values(batch["text"])
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        anchors, occurrences = find_window_anchors(np.concatenate(hashes), window)

        bounds = np.cumsum([0, *map(len, hashes)])
        starts = np.union1d(np.flatnonzero(np.diff(occurrences)) + 1, bounds)
        doc_idx = np.searchsorted(bounds, starts[:-1], "right") - 1
        sizes = np.minimum(starts[1:], bounds[doc_idx + 1] - window + 1) - starts[:-1]
        starts, doc_idx, sizes = (
            values[sizes > 0] for values in (starts[:-1], doc_idx, sizes)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "first": (starts - bounds[doc_idx]).astype(np.int32),
                "windows": sizes.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract candidate passages, deduplicated within each batch and counted in ``copies``."""
    for batch in (
        batch[rows] for batch in batches for rows in slices(batch["text"], 2**23)
    ):
        passage_counts, locations = Counter(), {}
        for row, (text, window_ranges) in enumerate(
            zip(batch["text"], batch["stretches"])
        ):
            words = text.as_py().split()
            for window_range in window_ranges.as_py():
                for start, passage_key in _assign_buckets(
                    words, window, **window_range
                ):
                    passage_counts[passage_key] += 1
                    locations[passage_key] = row, start
        (buckets, passages), (rows, starts) = zip(*locations), zip(*locations.values())
        yield pa.record_batch(
            {
                "bucket": pa.array(buckets, pa.int64()),
                "passage": pa.array(passages, pa.binary()),
                "copies": pa.array(passage_counts.values(), pa.int32()),
                "key": batch["key"].take(list(rows)),
                "first": pa.array(starts, pa.int32()),
            }
        )


def _assign_buckets(
    words: list[bytes], window: int, first: int, windows: int, anchor: int | None
) -> Iterator[tuple[int, tuple[int, bytes]]]:
    """Bucket a range as one passage by its anchor, or each window by hash if the anchor is null."""
    if anchor is not None:
        yield first, (anchor, b" ".join(words[first : first + windows + window - 1]))
        return
    for start in range(first, first + windows):
        passage = b" ".join(words[start : start + window])
        yield start, (xxh3_64_intdigest(passage) - 2**63, passage)


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find the ranges of windows that occur only once. Passages must be sorted by bucket."""

    def iter_rows():
        for batch in batches:
            buckets, counts = (
                batch[name].to_numpy().tolist() for name in ("bucket", "copies")
            )
            locations = zip(repeat(batch), range(len(batch)))
            yield from zip(
                buckets, to_python_values(batch["passage"]), counts, locations
            )

    def iter_unique_ranges():
        for _, members in groupby(iter_rows(), itemgetter(0)):
            passage_counts, locations = Counter(), {}
            for _, passage, count, location in members:
                passage_counts[passage] += count
                locations[passage] = location
            for passage, offset, length in _find_unique_ranges(passage_counts, window):
                batch, row = locations[passage]
                yield batch["key"][row], batch["first"][row].as_py() + offset, length

    for chunk in batched(iter_unique_ranges(), _ROWS_PER_BATCH):
        keys, starts, lengths = zip(*chunk)
        yield pa.record_batch(
            [
                pa.array(keys),
                pa.array(starts, pa.int32()),
                pa.array(lengths, pa.int32()),
            ],
            names=["key", "first", "windows"],
        )


def _find_unique_ranges(
    passage_counts: Counter, window: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the passage, offset and length of each run of unique windows in one bucket."""
    if min(passage_counts.values()) > 1:
        return
    windows, window_counts = {}, Counter()
    for passage in passage_counts:
        words = passage.split()
        starts = range(len(words) - window + 1)
        windows[passage] = [
            b" ".join(words[start : start + window]) for start in starts
        ]
        window_counts.update(windows[passage])
    for passage in (passage for passage, count in passage_counts.items() if count == 1):
        offset = 0
        for is_unique, run in groupby(
            window_counts[ngram] == 1 for ngram in windows[passage]
        ):
            length = len(list(run))
            if is_unique:
                yield passage, offset, length
            offset += length


def _compute_duplicate_spans(
    suspects: list[dict], cleared: list[dict] | None, window: int
) -> list[tuple[int, int]]:
    """Merge candidate windows (``suspects``) not proven unique (``cleared``) into word spans."""
    is_duplicate = np.zeros(
        max(entry["first"] + entry["windows"] for entry in suspects), bool
    )
    for window_ranges, flag in ((suspects, True), (cleared or (), False)):
        for entry in window_ranges:
            is_duplicate[entry["first"] : entry["first"] + entry["windows"]] = flag
    starts = np.flatnonzero(is_duplicate)
    new_span = np.diff(starts, prepend=-window - 1) > window
    return list(
        zip(
            starts[new_span].tolist(), (starts[np.roll(new_span, -1)] + window).tolist()
        )
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace from ``text``."""
    in_word = np.isin(np.frombuffer(text, np.uint8), _WHITE_SPACE, invert=True)
    offsets = np.append(np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text))
    starts = [0, *(offsets[span["end"]] for span in spans)]
    ends = [*(offsets[span["start"]] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def _get_remaining_words(text: bytes, spans: list[dict]) -> tuple[int, bytes]:
    words = (_remove_spans(text, spans) if spans else text).split()
    return len(words), b" ".join(words)


def _word_count(text: str) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
