"""Shared definitions for pricing jobs: offer key, channel, final price and quote ranking.

A quote is a single rental price observed at a seller. An offer is the product being priced,
identified by the ``OFFER_KEY`` columns using null-safe equality.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnan, struct, substring, when

from fleetlake.functions.text import whole_number
from fleetlake.functions.times import midnight
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.operators.packing import PackedTextColumns

OWN_BRAND = "Ownbrand"
WINDOW_DAYS = 16
MAX_EURO_PRICE = 1_000_000

OFFER_KEY = (
    "pickup_station",
    "return_station",
    "pickup_date_time",
    "return_date_time",
    "length_of_rent",
    "competitor",
    "broker",
    "protection",
    "channel",
    "original_vehicle_category",
    "original_crs",
    "mapped_scrs",
    "mapped_fmod",
    "mapped_crs",
    "tariff_type",
    "payment_type",
    "customer_no",
    "point_of_sales",
    "original_mileage",
    "mapped_mileage",
)

OFFER_TIMES = ("pickup_date_time", "return_date_time")
PACKED_OFFER_TEXTS = PackedTextColumns(
    "offer_texts", [name for name in OFFER_KEY if name not in OFFER_TIMES]
)
PACKED_OFFER_KEY = (PACKED_OFFER_TEXTS.name, *OFFER_TIMES)
QUOTE_RANKING_COLUMNS = ("created_at", "shop_date_time", "final_price")


def channel() -> Column:
    """Return ``GDS`` for prices shopped through a global distribution system, else ``No GDS``."""
    return when(substring("shop_detail", 6, 3) == "GDS", "GDS").otherwise("No GDS")


def final_price() -> Column:
    """Return the converted price, falling back to the original price if it is null or 0."""
    converted_price = col("converted_price")
    return when(converted_price != 0, converted_price).otherwise(col("original_price"))


def rental_days() -> Column:
    return whole_number("length_of_rent", "int")


def station_code() -> Column:
    """Parse the pickup station as an integer branch code."""
    return whole_number("pickup_station", "int")


def exclude_deleted(dimension: DataFrame) -> DataFrame:
    """Filter soft-deleted rows out of a dimension table and drop the deletion flag."""
    return dimension.where(col("sys_deleted_flg") == 0).drop("sys_deleted_flg")


def in_window(run_date: date) -> Column:
    """Check whether the partition date is in the mart's lookback window ending on ``run_date``."""
    return col("folder_date").between(
        run_date - timedelta(days=WINDOW_DAYS - 1), run_date
    )


def is_upcoming(run_date: date) -> Column:
    """Check whether pickup is on or after the day before ``run_date``, to cover all time zones."""
    return col("pickup_date_time") >= midnight(run_date - timedelta(days=1))


def filter_euro_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a valid euro price and add the ``price`` and ``channel`` columns."""
    price = col("converted_price")
    is_valid_price = (
        (col("converted_currency") == "EUR") & (price > 0) & (price < MAX_EURO_PRICE)
    )
    return quotes.where(is_valid_price).withColumns(
        {"price": price, "channel": channel()}
    )


def select_best_quotes(
    quotes: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select one quote per offer by latest load time, then latest shop time, then lowest price.

    Returns ``OFFER_KEY``, ``QUOTE_RANKING_COLUMNS`` and ``extra_columns``. The extra columns also
    break any remaining ties, so the result is deterministic.
    """
    return unpack_offers(select_packed_best_quotes(quotes, extra_columns))


def select_packed_best_quotes(
    quotes: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``select_best_quotes``, but keep ``PACKED_OFFER_KEY`` for downstream joins by offer."""
    derived_columns = {"channel": channel(), "final_price": final_price()}
    packed_quotes = PACKED_OFFER_TEXTS.pack(quotes.withColumns(derived_columns))
    order_by = [
        desc("created_at"),
        desc("shop_date_time"),
        "final_price",
        *extra_columns,
    ]
    return top_n_per_key(
        packed_quotes.select(*PACKED_OFFER_KEY, *QUOTE_RANKING_COLUMNS, *extra_columns),
        PACKED_OFFER_KEY,
        order_by,
    )


def unpack_offers(df: DataFrame) -> DataFrame:
    """Expand the packed key into the ``OFFER_KEY`` columns and place them first."""
    non_key_columns = [name for name in df.columns if name not in PACKED_OFFER_KEY]
    return PACKED_OFFER_TEXTS.unpack(df).select(*OFFER_KEY, *non_key_columns)


def quote_ranking_key() -> Column:
    """Build a sort key matching ``select_best_quotes``; the best quote has the largest value."""
    price = final_price()
    return struct("created_at", "shop_date_time", price.isNull(), ~isnan(price), -price)
