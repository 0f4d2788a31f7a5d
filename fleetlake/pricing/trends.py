"""Price trends over time and outlier detection within peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, lit, struct

from fleetlake.functions.times import date_of
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    previous,
    row_number,
)
from fleetlake.operators.quantiles import compute_distribution, median
from fleetlake.plans.scratch import materialize
from fleetlake.pricing.quotes import (
    PACKED_OFFER_TEXTS,
    PACKED_OFFER_KEY,
    filter_euro_quotes,
    rental_days,
    unpack_offers,
)

PEER_KEY = ("pickup_station", "mapped_scrs", "length_of_rent")


def compute_price_periods(quotes: DataFrame) -> DataFrame:
    """Return one row per offer and run of consecutive observations with the same price.

    An observation is an offer's lowest euro price at one shop time. Only the first observation of
    each period is kept; the start of the next period determines its end and observation count.
    """
    observations = (
        PACKED_OFFER_TEXTS.pack(filter_euro_quotes(quotes))
        .where(col("shop_date_time").isNotNull())
        .groupBy(*PACKED_OFFER_KEY, col("shop_date_time").alias("valid_from"))
        .agg(F.min("price").alias("price"))
    )
    period_starts = (
        OrderedGroups.of(observations, PACKED_OFFER_KEY, ["valid_from"])
        .scan(
            previous_price=previous("price"),
            number=row_number(),
            last=group_sum(lit(1)),
        )
        .where(~col("price").eqNullSafe(col("previous_price")))
        .scan(next=lead_value(struct("valid_from", "number")))
        .rows
    )
    periods = period_starts.select(
        *PACKED_OFFER_KEY,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "price",
        "previous_price",
        (coalesce("next.number", col("last") + 1) - col("number")).alias(
            "observations"
        ),
    )
    return unpack_offers(periods)


def compute_lead_time_curve(quotes: DataFrame) -> DataFrame:
    """Compute mean and exact median daily rates by seller, vehicle size and full weeks to pickup."""
    group_keys = ["competitor", "mapped_scrs", "lead_week"]
    lead_days = datediff(date_of("pickup_date_time"), date_of("shop_date_time"))
    rates = (
        filter_euro_quotes(quotes)
        .where((lead_days >= 0) & (rental_days() > 0))
        .withColumn("lead_week", floor(lead_days / 7).cast("int"))
        .withColumn("rate", col("price") / rental_days())
    )
    return (
        compute_distribution(rates, group_keys, "rate")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("quotes"),
            (F.sum(col("rate") * col("frequency")) / F.sum("frequency")).alias(
                "mean_rate"
            ),
            median("rate").alias("median_rate"),
        )
    )


def find_price_outliers(
    quotes: DataFrame, factor: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find euro quotes more than ``factor`` times above or below their peer group's median.

    Peers share station, vehicle size and rental length. Only groups whose minimum or maximum price
    is an outlier are joined back, so the join does not shuffle quotes as long as those are few.
    """
    euro_quotes = filter_euro_quotes(quotes).select(
        *PEER_KEY, "competitor", "shop_date_time", "price"
    )
    peer_median = col("peer_median")
    groups_with_outliers = materialize(
        compute_distribution(euro_quotes, PEER_KEY, "price")
        .groupBy(*PEER_KEY)
        .agg(
            median("price").alias("peer_median"),
            F.sum("frequency").alias("peer_count"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .where(col("peer_count") >= min_peers)
        .where(
            (col("highest") > factor * peer_median)
            | (peer_median > factor * col("lowest"))
        )
        .drop("lowest", "highest")
    )
    return lookup_join(
        euro_quotes, groups_with_outliers, PEER_KEY, how="inner", match_nulls=True
    ).where(
        (col("price") > factor * peer_median) | (peer_median > factor * col("price"))
    )
