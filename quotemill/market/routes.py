"""Value each asset in the common currency using the shortest path through traded pairs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.daily import filter_valid_prices
from quotemill.operators.graphs import resolve_chains
from quotemill.operators.lookup import LookupTable
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import HISTORY, PAIRS
from quotemill.workspace import materialize


def find_conversion_routes(
    history: DataFrame, pairs: DataFrame, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Return each asset's ``hops`` to ``currency``, first pair on the route and ``common_value``.

    Ties between shortest routes are broken by the smallest first symbol. Unreachable assets get
    nulls.
    """
    edges = materialize(_build_rate_edges(history, pairs, currency), "links")
    routes = _find_shortest_routes(_contract_chains(edges), currency)
    assets = pairs.select(
        F.explode(F.array("base_asset", "quote_asset")).alias("asset")
    ).distinct()
    return assets.join(routes, "asset", "left").select(
        "asset",
        F.col("route.hops").cast("int").alias("hops"),
        "route.via_symbol",
        "route.common_value",
    )


def _build_rate_edges(history: DataFrame, pairs: DataFrame, currency: str) -> DataFrame:
    """Build one edge per ``(asset, neighbour)`` from the minimum symbol and its latest ``rate``."""
    latest_price = F.max(F.struct("close_time", "last_price"))["last_price"].cast(
        "double"
    )
    prices = (
        filter_valid_prices(history).groupBy("symbol").agg(latest_price.alias("price"))
    )
    base = F.col("base_asset")
    quote = F.col("quote_asset")
    price = F.col("price")
    both_directions = F.stack(F.lit(2), base, quote, price, quote, base, 1 / price)
    return (
        pairs.filter(base != quote)
        .join(prices, "symbol")
        .select("symbol", both_directions.alias("asset", "neighbour", "rate"))
        .filter(F.col("asset") != currency)
        .groupBy("asset", "neighbour")
        .agg(
            F.min("symbol").alias("via_symbol"),
            F.min_by("rate", "symbol").alias("rate"),
        )
    )


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Contract paths through degree-2 assets into single edges with a ``length`` in hops.

    A chain of n pairs then takes O(log n) iterations instead of O(n).
    """
    chain_nodes = (
        edges.groupBy(F.col("asset").alias("neighbour"))
        .agg(F.count("*"), F.min("neighbour"), F.max("neighbour"))
        .toDF("neighbour", "exits", "one", "other")
        .filter(F.col("exits") == 2)
    )
    next_hop = F.when(F.col("one") == F.col("asset"), F.col("other")).otherwise(
        F.col("one")
    )
    joined_edges = LookupTable.store(chain_nodes, "corridors").join(
        edges, ["neighbour"], "left"
    )
    # An edge with no next hop points to a nonexistent edge, which terminates its chain.
    successors = joined_edges.select(
        F.struct("asset", "neighbour").alias("node"),
        F.struct(F.col("neighbour").alias("asset"), next_hop.alias("neighbour")).alias(
            "target"
        ),
        F.col("rate").alias("factor"),
    )
    symbols = edges.select(F.struct("asset", "neighbour").alias("node"), "via_symbol")
    return (
        resolve_chains(successors)
        .join(symbols, "node")
        .select(
            "node.asset",
            F.col("target.asset").alias("neighbour"),
            "via_symbol",
            F.col("steps").alias("length"),
            F.col("factor").alias("rate"),
        )
    )


def _find_shortest_routes(edges: DataFrame, currency: str) -> DataFrame:
    """Find shortest routes by relaxing edges outward from ``currency`` until no route improves.

    Every later candidate is longer than the shortest route updated in the current iteration. Routes
    up to that length are therefore settled, so they and their assets' edges are pruned from later
    iterations.
    """
    edges = materialize(edges, "long-links")
    seed = F.struct(
        F.lit(0).cast("long").alias("hops"),
        F.lit(None).cast("string").alias("via_symbol"),
        F.lit(1.0).alias("common_value"),
    )
    source = edges.sparkSession.range(1).select(
        F.lit(currency).alias("asset"), seed.alias("route")
    )
    frontier = LookupTable.of(source)
    unsettled = source.limit(0)
    settled = [source]
    hops = F.col("route.hops")
    candidate_route = F.struct(
        (hops + F.col("length")).alias("hops"),
        "via_symbol",
        (F.col("rate") * F.col("route.common_value")).alias("common_value"),
    )
    # On a tie over the same edge, prefer the new candidate: the neighbour's value has changed.
    sort_key = F.struct("route.hops", "route.via_symbol", ~F.col("changed"))
    while True:
        candidates = frontier.renamed("neighbour", "route").join(edges, ["neighbour"])
        best = (
            unsettled.withColumn("changed", F.lit(False))
            .union(candidates.select("asset", candidate_route, F.lit(True)))
            .groupBy("asset")
            .agg(F.min_by(F.struct("route", "changed"), sort_key).alias("best"))
            .select("asset", "best.*")
        )
        best = LookupTable.store(
            best, "routes", nearest=F.min(F.when(F.col("changed"), hops))
        )
        routes = best.table.drop("changed")
        min_changed_hops = best.measures["nearest"]
        if min_changed_hops is None:
            return reduce(DataFrame.union, settled, routes)
        frontier = LookupTable(
            best.table.filter("changed").drop("changed"), best.measures
        )
        unsettled = routes.filter(hops > min_changed_hops)
        settled.append(routes.filter(hops <= min_changed_hops))
        joined_edges = LookupTable(settled[-1], best.measures).join(
            edges, ["asset"], "left"
        )
        edges = materialize(
            joined_edges.filter(F.col("route").isNull()).drop("route"), "long-links"
        )


def asset_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed asset's unit value in the common currency and its conversion route."""
    return find_conversion_routes(
        HISTORY.read(spark, data_dir), PAIRS.read(spark, data_dir)
    )
