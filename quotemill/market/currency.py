"""Currency conversion and triangular cross-rate checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import period_start
from quotemill.operators.asof import asof_join
from quotemill.operators.daily import filter_valid_prices
from quotemill.operators.lookup import join_lookup
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import HISTORY, PAIRS
from quotemill.workspace import materialize


def convert_prices(
    history: DataFrame,
    pairs: DataFrame,
    currency: str = COMMON_CURRENCY,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Convert each listed pair's prices to ``currency`` using an as-of join on exchange rates.

    The rate comes from a pair that prices the quote asset in ``currency``, falling back to the
    inverse pair. Rows with no rate within ``max_age`` get a null rate and converted price.
    """
    price = F.col("last_price")
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    quoted = pairs.select(
        quote.alias("base_asset"), F.lit(True).alias("is_quoted")
    ).distinct()
    listed = materialize(
        pairs.drop("replaced_by").join(quoted, "base_asset", "left"), "pairs"
    )
    deduped = (
        filter_valid_prices(history)
        .groupBy("symbol", "close_time")
        .agg(F.max(price).alias("last_price"))
    )
    observations = materialize(join_lookup(deduped, listed, ["symbol"]), "observations")

    in_currency = quote == currency
    is_rate_source = F.when(in_currency, F.col("is_quoted")).otherwise(base == currency)
    rates = observations.filter(is_rate_source).select(
        F.when(in_currency, base).otherwise(quote).alias("quote_asset"),
        "close_time",
        F.when(in_currency, price).alias("direct"),
        F.when(~in_currency, price).alias("reverse"),
    )
    prices = observations.select("symbol", "close_time", quote, price)
    joined = asof_join(
        prices.filter(~in_currency), rates, ["quote_asset"], "close_time", max_age
    )
    rate = F.coalesce(
        F.col("direct").cast("double"), 1 / F.col("reverse").cast("double")
    )
    return (
        joined.select(*prices.columns, rate.alias("rate"))
        .unionByName(prices.filter(in_currency).withColumn("rate", F.lit(1.0)))
        .withColumn("common_price", price * F.col("rate"))
    )


def find_pair_triangles(pairs: DataFrame) -> DataFrame:
    """Find triangles made up of a direct pair A/C and two legs A/B and B/C.

    The search for the intermediate asset starts from whichever of A and C has the lower degree.
    This avoids a quadratic self-join on hub assets such as the common currency.
    """
    edges = pairs.filter(F.col("base_asset") != F.col("quote_asset"))
    edges = edges.select("symbol", "base_asset", "quote_asset")
    first_legs = edges.toDF("first_leg", "a", "b")
    second_legs = edges.toDF("second_leg", "b", "c")
    endpoints = F.stack(
        F.lit(2), "base_asset", F.lit(True), "quote_asset", F.lit(False)
    )
    degrees = edges.select(endpoints.alias("asset", "is_base")).groupBy("asset")
    degrees = degrees.agg(F.count_if("is_base"), F.count_if(~F.col("is_base")))
    degrees = materialize(degrees.toDF("asset", "from_a", "into_c"), "degrees")
    direct = edges.toDF("direct_symbol", "a", "c")
    for join_key, degree in (("a", "from_a"), ("c", "into_c")):
        branching = degrees.filter(F.col(degree) > 1).select(
            F.col("asset").alias(join_key), degree
        )
        direct = join_lookup(direct, branching, [join_key])
    start_at_a = F.col("from_a") <= F.col("into_c")
    forward = (
        direct.filter(start_at_a).join(first_legs, "a").join(second_legs, ["b", "c"])
    )
    backward = (
        direct.filter(~start_at_a).join(second_legs, "c").join(first_legs, ["a", "b"])
    )
    return forward.unionByName(backward).select(
        "direct_symbol", "first_leg", "second_leg"
    )


def compute_implied_prices(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare the direct price with the product of the two leg prices, per triangle and hour."""
    hourly = (
        filter_valid_prices(history)
        .groupBy("symbol", period_start("close_time", timedelta(hours=1)))
        .agg(F.max(F.struct("close_time", "last_price"))["last_price"])
    )
    implied = F.col("first_price").cast("double") * F.col("second_price").cast("double")
    return (
        find_pair_triangles(pairs)
        .join(
            hourly.toDF("direct_symbol", "hour_start", "direct_price"), "direct_symbol"
        )
        .join(
            hourly.toDF("first_leg", "hour_start", "first_price"),
            ["first_leg", "hour_start"],
        )
        .join(
            hourly.toDF("second_leg", "hour_start", "second_price"),
            ["second_leg", "hour_start"],
        )
        .select(
            "direct_symbol",
            "first_leg",
            "second_leg",
            "hour_start",
            "direct_price",
            implied.alias("implied_price"),
            (implied / F.col("direct_price")).alias("ratio"),
        )
    )


def common_currency_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored prices to the common currency using point-in-time rates (no look-ahead)."""
    return convert_prices(HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir))


def triangular_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's hourly price with the cross rate implied through a third asset."""
    return compute_implied_prices(
        HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir)
    )
