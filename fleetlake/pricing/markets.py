"""Price comparisons across competitors, sales channels and regions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    grouping_id,
    ln,
    struct,
    try_divide,
    when,
)

from fleetlake.functions.columns import alias_columns
from fleetlake.functions.times import midnight, week_start
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.packing import PackedTextColumns
from fleetlake.pricing.quotes import (
    PACKED_OFFER_TEXTS,
    OFFER_TIMES,
    OWN_BRAND,
    select_best_quotes,
    filter_euro_quotes,
    in_window,
    exclude_deleted,
    rental_days,
    station_code,
)

MARKET_KEY = (
    "pickup_station",
    "pickup_date_time",
    "length_of_rent",
    "mapped_crs",
    "point_of_sales",
)


def compute_market_positions(quotes: DataFrame) -> DataFrame:
    """Return the company's price, rank and cheapest competitor in each market it serves.

    A seller's price is the minimum over the best euro quotes of its offers. Aggregating first
    limits each window partition to one row per seller, regardless of the market's quote count.
    """
    best_quotes = select_best_quotes(
        filter_euro_quotes(quotes).where(col("competitor").isNotNull())
    )
    seller_prices = best_quotes.groupBy(*MARKET_KEY, "competitor").agg(
        F.min("final_price").alias("price")
    )
    price = col("price")
    is_competitor = col("competitor") != OWN_BRAND
    own_price = F.min(when(~is_competitor, price)).over(Window.partitionBy(*MARKET_KEY))
    cheapest_competitor = F.min(when(is_competitor, struct("price", "competitor")))
    return (
        seller_prices.withColumn("own_price", own_price)
        .where(col("own_price").isNotNull())
        .groupBy(*MARKET_KEY)
        .agg(
            F.min("own_price").alias("own_price"),
            count_if(is_competitor).alias("rivals"),
            cheapest_competitor["price"].alias("rival_price"),
            cheapest_competitor["competitor"].alias("cheapest_rival"),
            (1 + count_if(price < col("own_price"))).alias("own_rank"),
        )
    )


def compute_weekly_price_index(positions: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute the price index per country and pickup week.

    The index is 100 times the geometric mean of own price divided by the lowest competitor price.
    A station with active branch rows in several countries counts once in each.
    """
    comparable_markets = positions.dropna(subset=["rival_price", "pickup_date_time"])
    with_country = lookup_join(
        comparable_markets.withColumn("brnc_code", station_code()),
        _branch_countries(branches),
        ["brnc_code"],
    )
    log_ratio = ln(col("own_price") / col("rival_price"))
    return with_country.groupBy(
        "country", week_start("pickup_date_time").alias("week_start")
    ).agg(
        count("*").alias("markets"),
        count_if(col("own_rank") == 1).alias("cheapest_markets"),
        (100 * exp(avg(log_ratio))).alias("price_index"),
    )


def compute_channel_parity(quotes: DataFrame) -> DataFrame:
    """Compare GDS and non-GDS prices with the same shop time, per seller and point of sale."""
    product_key = PackedTextColumns(
        "product", [name for name in PACKED_OFFER_TEXTS.columns if name != "channel"]
    )
    is_gds = col("channel") == "GDS"
    gds_price = col("gds_price")
    other_price = col("other_price")
    price_pairs = (
        product_key.pack(filter_euro_quotes(quotes))
        .where(col("shop_date_time").isNotNull())
        .groupBy(product_key.name, *OFFER_TIMES, "shop_date_time")
        .agg(
            F.min(when(is_gds, col("price"))).alias("gds_price"),
            F.min(when(~is_gds, col("price"))).alias("other_price"),
        )
        .where(gds_price.isNotNull() & other_price.isNotNull())
    )
    by_seller = product_key.unpack(price_pairs).groupBy("competitor", "point_of_sales")
    return by_seller.agg(
        count("*").alias("pairs"),
        count_if(gds_price > other_price).alias("gds_dearer"),
        count_if(gds_price < other_price).alias("gds_cheaper"),
        count_if(gds_price == other_price).alias("same_price"),
        avg(gds_price / other_price).alias("mean_ratio"),
    )


def compute_region_rollup(quotes: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up quote counts and mean daily rates over the branch hierarchy.

    The levels are pool (depth 3), region (2), country (1) and grand total (0). Quotes are
    pre-aggregated so that the join and the rollup process one row per station. A station with
    several active branch rows is assigned to the (country, region, pool) that sorts first.
    """
    is_own = col("competitor") == OWN_BRAND
    daily_rate = col("price") / col("days")
    station_totals = (
        filter_euro_quotes(quotes)
        .withColumn("days", rental_days())
        .where(col("days") > 0)
        .groupBy("pickup_station")
        .agg(
            count("*").alias("quotes"),
            count_if(is_own).alias("own_quotes"),
            F.sum(when(is_own, daily_rate)).alias("own_rates"),
            count_if(~is_own).alias("rival_quotes"),
            F.sum(when(~is_own, daily_rate)).alias("rival_rates"),
        )
        .withColumn("brnc_code", station_code())
    )
    hierarchy = {
        "country": "brnc_country_code_iso",
        "region_code": "brnc_region_code",
        "pool_code": "brnc_pool_code",
    }
    branch_lookup = top_n_per_key(
        exclude_deleted(branches).select("brnc_code", *alias_columns(hierarchy)),
        ["brnc_code"],
        [asc_nulls_last(level) for level in hierarchy],
    )
    aggregates = {
        "quotes": F.sum("quotes"),
        "stations": count("pickup_station"),
        "own_rate": try_divide(F.sum("own_rates"), F.sum("own_quotes")),
        "rival_rate": try_divide(F.sum("rival_rates"), F.sum("rival_quotes")),
    }
    depth = len(hierarchy) - bit_count(grouping_id())
    return (
        lookup_join(station_totals, branch_lookup, ["brnc_code"])
        .rollup(*hierarchy)
        .agg(depth.alias("depth"), *alias_columns(aggregates))
        .select("depth", *hierarchy, *aggregates)
    )


def compute_monitoring_coverage(
    quotes: DataFrame, branches: DataFrame, monitoring: DataFrame, run_date: date
) -> DataFrame:
    """Count recent quotes per monitored country, rental length and class, including zero counts."""

    def get_watch_list(list_name: str, **columns: str) -> DataFrame:
        entries = monitoring.where(col("list_name") == list_name)
        return (
            entries.select(alias_columns({"country": "ycpr_country", **columns}))
            .dropna()
            .distinct()
        )

    join_keys = ["country", "rental_days", "crs"]
    monitored = get_watch_list("lor", rental_days="ycpr_lor").join(
        get_watch_list("crs", crs="ycpr_crs"), "country"
    )
    recent_counts = (
        quotes.where(
            in_window(run_date) & (col("pickup_date_time") >= midnight(run_date))
        )
        .groupBy(
            "pickup_station",
            "length_of_rent",
            col("mapped_crs").alias("crs"),
            "competitor",
        )
        .agg(count("*").alias("quotes"), F.max("shop_date_time").alias("last_seen"))
        .withColumns({"brnc_code": station_code(), "rental_days": rental_days()})
    )
    coverage = (
        lookup_join(
            recent_counts, _branch_countries(branches), ["brnc_code"], how="inner"
        )
        .groupBy(*join_keys)
        .agg(
            F.sum("quotes").alias("quotes"),
            count_distinct("competitor").alias("sellers"),
            count_distinct("brnc_code").alias("stations"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return monitored.join(coverage, join_keys, "left").fillna(
        0, ["quotes", "sellers", "stations"]
    )


def _branch_countries(branches: DataFrame) -> DataFrame:
    country = col("brnc_country_code_iso").alias("country")
    return exclude_deleted(branches).select("brnc_code", country).distinct()
