"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at ``floor(j / w)`` and due at
``ceil((j + 1) / w)``. Each slot takes the released block with the earliest deadline. In every
prefix of the mix, each source is then less than one block away from its exact share.

`pfair` computes the schedule, and documents are joined to slots by their rank within their source.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from quotemill.llm import corpus, pfair
from quotemill.operators.segments import with_row_numbers
from quotemill.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | DataFrame

SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    blocks: int | None = None,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of the mix with their ``position`` and the other `SCHEDULE_COLUMNS`.

    ``weights`` is keyed by ``source``; the key None pools all unlisted sources, including null.
    To scale to any number of sources, pass a DataFrame of ``source`` and integer ``weight``, where
    null is an ordinary source and duplicate entries are summed. Sources with no weight or no rows
    are excluded. Weights use exact arithmetic, with floats read as their printed decimal value.
    The output ``weight`` column holds each source's normalized weight.

    Each source's rows are shuffled by ``seed`` and split into blocks of ``block_size``, measured in
    rows or by ``size``, such as a token count; a row belongs to the block in which it starts. The
    mix has ``blocks`` blocks, and an exhausted source starts its next ``epoch``. By default the mix
    ends just before that happens, so no row is used twice.

    Deadline ties are broken by source sort order; sources with equal weight in a weights DataFrame
    are ordered directly after the first of them. Null ids and null, empty or long texts get no
    special treatment, ``size`` is clamped to at least 1, and rows are not deduplicated. Other
    columns pass through unless they collide with a schedule column. Empty input returns no rows.
    """
    scheduled = _schedule_documents(docs, weights, blocks, block_size, size, seed)
    cols = [name for name in docs.columns if name.lower() not in SCHEDULE_COLUMNS]
    return scheduled.select(
        *(F.col("row")[name].alias(name) for name in cols), *SCHEDULE_COLUMNS
    )


def mix_documents(docs: DataFrame, weights: Weights, seed: int = 0) -> DataFrame:
    """Return the rows of `mix_sources` sorted by position, with exactly the columns of ``docs``."""
    return (
        _schedule_documents(docs, weights, None, 1, None, seed)
        .orderBy("position")
        .select("row.*")
    )


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a row count ``weight`` per ``source``, downweighting larger-than-average sources.

    A source with ``k > 1`` times the mean row count gets ``k ** exponent`` times the mean.
    The mean includes all sources, however small; rows with a null source count as one source.
    """
    counts = corpus.stored(
        docs.groupBy(_source_column().alias("source")).count(), "source-sizes"
    )
    mean = counts.agg(F.avg("count")).first()[0] or 1.0
    tempered = F.bround(mean * (F.col("count") / mean) ** exponent)
    return counts.select(
        "source", F.least("count", tempered).cast("long").alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training order using `tempered_weights`, with one document per block."""
    docs = corpus.read_table(spark, data_dir)
    return mix_sources(docs, tempered_weights(docs)).select(
        "doc_id", "source", *SCHEDULE_COLUMNS
    )


def compute_period_slots(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period of the earliest-deadline-first schedule."""
    groups = [pfair.SourceGroup(share, 1) for share in shares]
    slots = [[] for _ in shares]
    for source, *_, slot in pfair.turns(groups, [0] * len(groups), 0, sum(shares)):
        slots[source].append(slot)
    return slots


def _schedule_documents(
    docs: DataFrame,
    weights: Weights,
    blocks: int | None,
    block_size: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    """Assign documents to schedule slots, nesting their original columns in the ``row`` struct."""
    if block_size < 1 or not _are_valid_weights(weights):
        raise ValueError(
            "blocks need a size, and weights must be finite, not negative and, in a table, whole"
        )
    stream, kinds = _build_streams(docs, weights)
    rows, ranges = _rank_within_streams(
        docs, stream, F.lit(1) if size is None else size, seed
    )
    totals = (
        ranges.groupBy("stream").agg(F.sum("size").alias("total")).join(kinds, "stream")
    )
    sources = with_row_numbers(totals, ["kind"], ["stream"], "member")
    sources = corpus.stored(
        sources.withColumn("member", F.col("member") - 1), "sources"
    )

    # Safe to collect: each kind is one source group, and groups are few even with many sources.
    aggs = (
        F.count("*").alias("size"),
        F.min("total").alias("least"),
        F.min("stream").alias("by"),
    )
    stats = sources.groupBy("kind").agg(*aggs).orderBy("by").drop("by").collect()
    shares = _get_stream_shares(weights, [row.kind for row in stats])
    groups = [pfair.SourceGroup(share, row.size) for share, row in zip(shares, stats)]
    period = pfair.schedule_period(groups)
    targets = [
        (row.kind, group, shares[group] / period) for group, row in enumerate(stats)
    ]
    sources = sources.join(
        _broadcast_rows(docs, "kind long, team long, weight double", targets), "kind"
    )

    start, total, quota = map(F.col, ("start", "total", "wanted"))
    ends = (
        pfair.deadline(row.least // block_size, share, period)
        for share, row in zip(shares, stats)
    )
    num_slots = min(ends, default=0) if blocks is None or not groups else blocks
    slots = corpus.stored(
        pfair.build_schedule(docs.sparkSession, groups, num_slots), "slots"
    )
    if blocks is None:
        missing = sources.withColumn("block", _integer_divide(total, F.lit(block_size)))
        blocks = (
            slots.join(missing, ["team", "member", "block"])
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    quotas = [
        (i, -(-share * blocks // period) * block_size) for i, share in enumerate(shares)
    ]
    sources = sources.join(
        _broadcast_rows(docs, "team long, wanted long", quotas), "team"
    )
    offsets = ranges.drop("size").join(sources, "stream")
    return (
        rows.join(offsets, ["stream", "range"])
        .withColumn("start", F.col("offset") + start)
        .where(start < quota)
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), _integer_divide(quota - start - 1, total))),
        )
        .withColumn("start", start + F.col("epoch") * total)
        .withColumn("block", _integer_divide(start, F.lit(block_size)))
        .join(slots.hint("shuffle_hash"), ["team", "member", "block"])
        .where(F.col("slot") < blocks)
        .withColumn("position", F.col("slot") * block_size + start % block_size)
    )


def _are_valid_weights(weights: Weights) -> bool:
    if isinstance(weights, DataFrame):
        return weights.where(
            "weight IS NULL OR weight < 0 OR weight % 1 != 0"
        ).isEmpty()
    return all(0 <= weight < math.inf for weight in weights.values())


def _build_streams(docs: DataFrame, weights: Weights) -> tuple[Column, DataFrame]:
    """Return the ``stream`` join key and a table of the ``kind`` of each stream with nonzero weight.

    Streams sort in source order. The kind is the weight if ``weights`` is a DataFrame, and
    otherwise the source's index in `_sort_source_names`.
    """
    if isinstance(weights, DataFrame):
        # The prefixes make the join key null-safe and sort the null source last.
        stream = F.coalesce(F.concat(F.lit("0"), _source_column()), F.lit("1"))
        kind = F.sum(F.col("weight").cast("long")).alias("kind")
        return stream, weights.groupBy(stream.alias("stream")).agg(kind).where(
            F.col("kind") > 0
        )
    names = _sort_source_names(weights)
    name_indices = [
        (name, index) for index, name in enumerate(names) if name is not None
    ]
    by_name = F.create_map(*map(F.lit, chain(*name_indices))).cast(
        "map<string, bigint>"
    )
    stream = F.coalesce(
        by_name[_source_column()], F.lit(names.index(None) if None in names else None)
    )
    kinds = [(index, index) for index, name in enumerate(names) if weights[name]]
    return stream, _broadcast_rows(docs, "stream long, kind long", kinds)


def _get_stream_shares(weights: Weights, kinds: list[int]) -> list[int]:
    if isinstance(weights, DataFrame):
        return kinds
    names = _sort_source_names(weights)
    return _to_integer_weights([weights[names[kind]] for kind in kinds])


def _sort_source_names(weights: Mapping[str | None, float]) -> list[str | None]:
    return sorted(weights, key=lambda name: (name is None, name))


def _rank_within_streams(
    docs: DataFrame, stream: Column, size: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``start`` within its key range, and each range's ``size`` and ``offset``.

    Each stream is split into shuffle key ranges so that a large source is ranked by many tasks.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", corpus.text_bytes())
    range_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    rows = docs.select(
        stream.alias("stream"),
        shuffle_key.alias("key"),
        F.shiftright(shuffle_key, 64 - range_bits).alias("range"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        F.struct("*").alias("row"),
    ).where(F.col("stream").isNotNull())

    sizes = rows.groupBy("stream", "range").agg(F.sum("size").alias("size"))
    sizes = corpus.stored(sizes, "ranges")

    def prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    ranges = sizes.withColumn(
        "offset", prefix_sum(Window.partitionBy("stream").orderBy("range"))
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    range_window = Window.partitionBy("stream", "range").orderBy("key", tiebreaker)
    return (
        rows.select("stream", "range", prefix_sum(range_window).alias("start"), "row"),
        ranges,
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _broadcast_rows(df: DataFrame, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return F.broadcast(df.sparkSession.createDataFrame(pa.table(values, schema)))


def _source_column() -> Column:
    return F.col("source").cast("string")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
