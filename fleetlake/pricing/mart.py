"""The 52-column competitor price mart and its monitored subset."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, substring, when

from fleetlake.functions import times
from fleetlake.functions.columns import ColumnOrName, alias_columns
from fleetlake.functions.text import whole_number
from fleetlake.pricing.quotes import (
    OWN_BRAND,
    select_best_quotes,
    channel,
    final_price,
    is_upcoming,
    exclude_deleted,
    rental_days,
    station_code,
)

COUNTRY_COLUMN = "brnc_handover_country"

# Countries whose local time is far enough behind that yesterday's pickups may still be upcoming.
LATE_COUNTRIES = ("US", "CA")

# Class codes that end in C although their vehicles are not electric.
CONVENTIONAL_C_CLASSES = (
    "CCCC",
    "FCCC",
    "PCCC",
    "CDHC",
    "SFAC",
    "SPAC",
    "LFAC",
    "XFAC",
)

# Vehicle-group type codes that are always classified as cars and buses.
CAR_AND_BUS_TYPES = ("P", "B", "M")

# Column order of the published schema.
MART_COLUMNS = """
    ycpr_protection_flg_string ycpr_protection_own ycpr_protection_competitors ycpr_competitor
    ycpr_broker ycpr_shop_datm ycpr_shop_week ycpr_shop_dtid ycpr_date_diff ycpr_shop_detail
    ycpr_gds ycpr_final_price ycpr_final_currency ycpr_vehicle_category_original ycpr_crs_original
    ycpr_sample_vehicle_original ycpr_scrs_mapped ycpr_fmod_mapped ycpr_crs_mapped vhcl_electric
    ycpr_vehicle_type ycpr_rental_days ycpr_rental_days_string ycpr_handover_datm
    ycpr_handover_date ycpr_handover_week_date ycpr_handover_week ycpr_handover_month
    ycpr_handover_day ycpr_handover_dtid ycpr_return_datm ycpr_return_dtid brnc_handover_code
    brnc_handover_name brnc_handover_country brnc_handover_region_code brnc_handover_region
    brnc_handover_pool_code brnc_handover_pool brnc_return_code brnc_one_way ycpr_tariff_type
    ycpr_payment_type ycpr_customer_number ycpr_mileage_original ycpr_mileage_mapped
    ycpr_posl_country_code ycpr_domestic_inbound ycpr_rate_level ycpr_own_plan_string
    ycpr_record_sequence ycpr_current_timestamp
""".split()

# Mart columns copied unchanged from a quote column.
_PASSTHROUGH_COLUMNS = {
    "ycpr_protection_flg_string": "protection",
    "ycpr_broker": "broker",
    "ycpr_shop_detail": "shop_detail",
    "ycpr_vehicle_category_original": "original_vehicle_category",
    "ycpr_crs_original": "original_crs",
    "ycpr_sample_vehicle_original": "original_sample_vehicle",
    "ycpr_scrs_mapped": "mapped_scrs",
    "ycpr_fmod_mapped": "mapped_fmod",
    "ycpr_rental_days_string": "length_of_rent",
    "ycpr_tariff_type": "tariff_type",
    "ycpr_payment_type": "payment_type",
    "ycpr_customer_number": "customer_no",
    "ycpr_mileage_mapped": "mapped_mileage",
    "ycpr_rate_level": "rate_level",
    "ycpr_own_plan_string": "own_plan",
}

_BEST_QUOTE_DETAIL_COLUMNS = (
    "shop_detail",
    "original_sample_vehicle",
    "rate_level",
    "own_plan",
    "converted_currency",
    "original_currency",
)


def build_full_mart(
    quotes: DataFrame,
    branches: DataFrame,
    vehicle_groups: DataFrame,
    run_date: date,
    run_time: datetime,
) -> DataFrame:
    """Select the best quote for each upcoming offer and enrich it with reporting columns.

    Past pickups are filtered out before the only shuffle; the exact cutoff depends on the branch's
    country and is applied after the join. Duplicate active dimension keys cause join fan-out.
    """
    best_quotes = select_best_quotes(
        quotes.where(is_upcoming(run_date)), _BEST_QUOTE_DETAIL_COLUMNS
    )
    is_today_or_later = col("pickup_date_time") >= times.midnight(run_date)
    upcoming = _with_branch(best_quotes, branches).where(
        is_today_or_later | col("brnc_country_code_iso").isin(*LATE_COUNTRIES)
    )
    columns = {
        **_PASSTHROUGH_COLUMNS,
        **_label_columns(col("final_price")),
        **_calendar_columns(run_date),
        **_branch_columns(),
        "ycpr_record_sequence": lit(1),
        "ycpr_current_timestamp": lit(run_time.isoformat()).cast("timestamp_ntz"),
    }
    ordered_columns = {name: columns[name] for name in MART_COLUMNS}
    return _with_vehicle_group(upcoming, vehicle_groups).select(
        alias_columns(ordered_columns)
    )


def build_monitored_mart(mart: DataFrame, monitoring: DataFrame) -> DataFrame:
    """Return mart rows whose rental length and class are both monitored in the branch's country.

    Duplicate watch-list entries produce duplicate output rows.
    """

    def get_watch_list(
        list_name: str, source_column: str, mart_column: str
    ) -> DataFrame:
        entries = monitoring.where(col("list_name") == list_name)
        return entries.select(
            alias_columns({COUNTRY_COLUMN: "ycpr_country", mart_column: source_column})
        )

    lengths = get_watch_list("lor", "ycpr_lor", "ycpr_rental_days")
    classes = get_watch_list("crs", "ycpr_crs", "ycpr_crs_mapped")
    return (
        mart.join(lengths, lengths.columns)
        .join(classes, classes.columns)
        .select(mart.columns)
    )


def derive_quote_labels(quotes: DataFrame, vehicle_groups: DataFrame) -> DataFrame:
    """Derive the mart's price, protection, channel and vehicle labels for each quote."""
    return _with_vehicle_group(quotes, vehicle_groups).select(
        alias_columns(_label_columns(final_price()))
    )


def derive_quote_dates(quotes: DataFrame, run_date: date) -> DataFrame:
    """Derive the mart's date keys and calendar labels for each quote."""
    return quotes.select(alias_columns(_calendar_columns(run_date)))


def derive_quote_locations(quotes: DataFrame, branches: DataFrame) -> DataFrame:
    """Derive the mart's branch, region and pool columns for each quote."""
    return _with_branch(quotes, branches).select(alias_columns(_branch_columns()))


def _with_branch(quotes: DataFrame, branches: DataFrame) -> DataFrame:
    return quotes.withColumn("brnc_code", station_code()).join(
        exclude_deleted(branches), "brnc_code", "left"
    )


def _with_vehicle_group(quotes: DataFrame, vehicle_groups: DataFrame) -> DataFrame:
    return quotes.join(
        exclude_deleted(vehicle_groups), col("mapped_crs") == col("vhgr_crs"), "left"
    )


def _label_columns(price: Column) -> dict[str, ColumnOrName]:
    is_own = col("competitor") == OWN_BRAND
    protection_label = when(whole_number("protection") == 1, "Inclusive").otherwise(
        "Exclusive"
    )
    return {
        "ycpr_competitor": "competitor",
        "ycpr_crs_mapped": "mapped_crs",
        "ycpr_gds": channel(),
        "ycpr_protection_own": when(~is_own, "Competitors").otherwise(protection_label),
        "ycpr_protection_competitors": when(is_own, OWN_BRAND).otherwise(
            protection_label
        ),
        "ycpr_final_price": price.try_cast("decimal(10,2)"),
        "ycpr_final_currency": coalesce("converted_currency", "original_currency"),
        "vhcl_electric": _drive_label(col("mapped_crs")),
        "ycpr_vehicle_type": _vehicle_type(col("mapped_crs"), col("vhgr_type_code")),
        "ycpr_rental_days": rental_days(),
        "ycpr_mileage_original": whole_number("original_mileage"),
    }


def _drive_label(class_code: Column) -> Column:
    """Return ``E`` for electric, ``H`` for hybrid and ``O`` for other vehicles."""
    fuel_code = substring(class_code, 4, 1)
    is_electric_c = (fuel_code == "C") & ~class_code.isin(*CONVENTIONAL_C_CLASSES)
    is_electric = class_code.endswith("E") | is_electric_c
    return when(is_electric, "E").when(fuel_code == "H", "H").otherwise("O")


def _vehicle_type(class_code: Column, type_code: Column) -> Column:
    """Classify a vehicle as car/bus or van/truck. Type T is a truck only for class code ``P``."""
    is_car_or_bus = type_code.isin(*CAR_AND_BUS_TYPES) | (
        (type_code == "T") & (class_code != "P")
    )
    return when(is_car_or_bus, "C&B").otherwise("V&T")


def _calendar_columns(run_date: date) -> dict[str, ColumnOrName]:
    shop_col = "shop_date_time"
    pickup_col = "pickup_date_time"
    return_col = "return_date_time"
    return {
        "ycpr_shop_datm": shop_col,
        "ycpr_shop_week": times.week_label(shop_col),
        "ycpr_shop_dtid": times.date_key(shop_col),
        "ycpr_date_diff": datediff(lit(run_date), times.date_of(shop_col)),
        "ycpr_handover_datm": pickup_col,
        "ycpr_handover_date": times.date_of(pickup_col).cast("string"),
        "ycpr_handover_week_date": times.week_start(pickup_col).cast("timestamp_ntz"),
        "ycpr_handover_week": times.week_label(pickup_col),
        "ycpr_handover_month": times.month_label(pickup_col),
        "ycpr_handover_day": times.weekday_name(pickup_col),
        "ycpr_handover_dtid": times.date_key(pickup_col),
        "ycpr_return_datm": return_col,
        "ycpr_return_dtid": times.date_key(return_col),
    }


def _branch_columns() -> dict[str, ColumnOrName]:
    def format_label(code_col: str, name_col: str) -> Column:
        return concat(code_col, lit(" "), name_col)

    country = col("brnc_country_code_iso")
    point_of_sale = col("point_of_sales")
    is_monaco_sold_in_france = (country == "MC") & (point_of_sale == "FR")
    is_domestic = (point_of_sale == country) | is_monaco_sold_in_france
    is_round_trip = col("brnc_code") == whole_number("return_station", "int")
    return {
        "brnc_handover_code": "brnc_code",
        "brnc_handover_name": format_label("brnc_code", "brnc_name"),
        COUNTRY_COLUMN: country,
        "brnc_handover_region_code": "brnc_region_code",
        "brnc_handover_region": format_label("brnc_region_code", "brnc_region"),
        "brnc_handover_pool_code": "brnc_pool_code",
        "brnc_handover_pool": format_label("brnc_pool_code", "brnc_pool_name"),
        "brnc_return_code": "return_station",
        "brnc_one_way": when(is_round_trip, "N").otherwise("Y"),
        "ycpr_posl_country_code": point_of_sale,
        "ycpr_domestic_inbound": when(is_domestic, "Domestic").otherwise("Inbound"),
    }
