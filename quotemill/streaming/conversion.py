"""Convert live prices to the common currency using the rate with the nearest publish time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import micros_between, period_number
from quotemill.operators.asof import asof_join
from quotemill.operators.lookup import LookupTable
from quotemill.operators.tickers import accepted_tickers
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import PAIRS
from quotemill.streaming.deltas import DeltaTable
from quotemill.streaming.job import MicroBatch, StreamJob
from quotemill.streaming.replay import run_unordered_stream
from quotemill.workspace import materialize

_PRICE_SCHEMA = (
    "msg_offset bigint, symbol string, quote_asset string, last_price decimal(20,8)"
)
_PRICE_LOG_SCHEMA = (
    f"{_PRICE_SCHEMA}, feed_id bigint, published_at timestamp, base_asset string"
)
_CONVERTED_SCHEMA = f"{_PRICE_SCHEMA}, match struct<gap: bigint, rate_offset: bigint, rate: decimal(20,8)>"


class LiveConversion(StreamJob):
    """Joins each price to the rate ticker from the same feed with the nearest publish time.

    A price and its rate may arrive in different micro-batches. Each batch is therefore unioned with
    logged messages from the same and adjacent time windows, and every match involving a new message
    is stored. Reads select the nearest match per price, so a price appears immediately, with a null
    rate if unmatched, and is updated when a closer rate arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pairs: DataFrame,
        currency: str = COMMON_CURRENCY,
        tolerance: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, folder)
        self._pairs = LookupTable.of(
            pairs.select("symbol", "base_asset", "quote_asset")
        )
        self._currency = currency
        self._tolerance = tolerance
        self._period = period_number("published_at", tolerance)
        self._log = DeltaTable(
            spark, f"{folder}/prices", _PRICE_LOG_SCHEMA, cluster=self._period
        )
        self._converted = DeltaTable(
            spark, f"{folder}/converted", _CONVERTED_SCHEMA, self._nearest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep accepted tickers with a positive last price."""
        return accepted_tickers(stream_df, ["last_price"]).filter(
            F.col("last_price") > 0
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Log the prices of listed pairs and convert every price that the batch can affect."""
        new_df = materialize(self._pairs.join(batch_df, ["symbol"]), "listed")
        periods_df = new_df.select(
            F.explode(F.sequence(self._period - 1, self._period + 1))
        )
        logged_df = self._log.before(batch, periods_df).withColumn(
            "is_new", F.lit(False)
        )
        candidates_df = new_df.withColumn("is_new", F.lit(True)).unionByName(logged_df)
        self._converted.add(self._new_matches(candidates_df), batch)
        self._log.add(new_df, batch)

    def result(self) -> DataFrame:
        """Return prices quoted in other currencies, with their rate and converted price if matched."""
        common_price = F.col("last_price").cast("double") * F.col("rate").cast("double")
        converted_df = self._converted.read().select(
            "*", "match.rate_offset", "match.rate"
        )
        return converted_df.drop("match").withColumn("common_price", common_price)

    def _new_matches(self, prices_df: DataFrame) -> DataFrame:
        is_common_currency = F.col("quote_asset") == self._currency
        # The as-of join breaks ties by greatest value, so invert the bits to prefer the lowest offset.
        priority = F.bitwise_not("msg_offset").alias("priority")
        rates_df = prices_df.filter(is_common_currency).select(
            "feed_id",
            F.col("base_asset").alias("quote_asset"),
            "published_at",
            F.struct(priority, "last_price", "published_at", "is_new").alias("offer"),
        )
        join_keys = ["feed_id", "quote_asset"]
        matched_df = asof_join(
            prices_df.filter(~is_common_currency),
            rates_df,
            join_keys,
            "published_at",
            self._tolerance,
            nearest=True,
        )
        match = F.struct(
            F.abs(micros_between("published_at", "offer.published_at")).alias("gap"),
            F.bitwise_not("offer.priority").alias("rate_offset"),
            F.col("offer.last_price").alias("rate"),
        )
        matched_df = matched_df.filter(F.col("is_new") | F.col("offer.is_new"))
        return matched_df.withColumn("match", F.when(F.col("offer").isNotNull(), match))

    @staticmethod
    def _nearest(matches_df: DataFrame) -> DataFrame:
        price_columns = [name for name in matches_df.columns if name != "match"]
        return matches_df.groupBy(price_columns).agg(F.min("match").alias("match"))


def stream_common_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert recorded prices to the common currency at rates published within a minute of them."""
    job_factory = partial(LiveConversion, pairs=PAIRS.read(spark, data_dir))
    return run_unordered_stream(job_factory, spark, data_dir)
