"""Tests for the price mart, pricing jobs, and the sketches and models built on quotes."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from fleetlake.pricing import jobs, mart, models, sketches
from fleetlake.pricing.quotes import select_best_quotes
from fleetlake.sources.tables import BRANCHES, PRICE_MONITORING, QUOTES, VEHICLE_GROUPS
from tests.records import (
    TODAY,
    make_branch,
    read_visible_files,
    make_df,
    make_quote,
    store,
    collect_sorted,
)

YESTERDAY = TODAY - timedelta(days=1)
SCORE_FROM = date(2025, 1, 5)
SAMPLE_BRANCHES = [make_branch(10, "DE"), make_branch(20, "US"), make_branch(30, "MC")]


def build_test_mart(spark, quotes, branches=SAMPLE_BRANCHES, vehicle_groups=()):
    return mart.build_full_mart(
        make_df(spark, QUOTES.schema, quotes),
        make_df(spark, BRANCHES.schema, branches),
        make_df(spark, VEHICLE_GROUPS.schema, vehicle_groups),
        TODAY,
        run_time=datetime(2025, 1, 8, 5),
    )


def test_mart_row_has_expected_derived_columns(spark):
    quote = make_quote(
        competitor="Rival",
        pickup_station="030",
        return_station="30",
        point_of_sales="FR",
        shop_detail="shop_GDS_1",
        mapped_crs="CDAH",
        converted_price=0.0,
        original_price=2.675,
        converted_currency=None,
        original_currency="USD",
        original_mileage="unlimited",
        shop_date_time=datetime(2024, 12, 30, 6),
    )
    branch = make_branch(
        30, "MC", brnc_name="Port", brnc_region_code=4, brnc_region="Coast"
    )
    (row,) = build_test_mart(
        spark, [quote], [branch], [("CDAH", "T", 0), ("CDAH", "V", 1)]
    ).collect()
    expected = {
        "ycpr_protection_own": "Competitors",
        "ycpr_protection_competitors": "Inclusive",
        "ycpr_shop_week": "2024_1",
        "ycpr_date_diff": 9,
        "ycpr_gds": "GDS",
        "ycpr_final_price": Decimal("2.68"),
        "ycpr_final_currency": "USD",
        "vhcl_electric": "H",
        "ycpr_vehicle_type": "C&B",
        "ycpr_handover_day": "Monday",
        "ycpr_return_dtid": 20250123,
        "brnc_handover_name": "30 Port",
        "brnc_handover_region": "4 Coast",
        "brnc_handover_pool": None,
        "brnc_one_way": "N",
        "ycpr_mileage_original": None,
        "ycpr_domestic_inbound": "Domestic",
        "ycpr_current_timestamp": datetime(2025, 1, 8, 5),
    }
    assert len(row) == 52
    assert {name: row[name] for name in expected} == expected


def test_best_quote_prefers_latest_load_then_latest_shop_time_then_lowest_price(spark):
    later = datetime(2025, 1, 7, 23)
    cases = {
        "loaded": [
            {"created_at": later, "converted_price": 900.0},
            {"shop_date_time": later},
        ],
        "seen": [{"shop_date_time": later, "converted_price": 900.0}, {}],
        "cheap": [{"converted_price": 0.0, "original_price": 99.0}, {}],
        "undated": [{}, {"created_at": None}],
        "unpriced": [{"converted_price": None}, {}],
        None: [{}, {"converted_price": math.nan}],
    }
    quotes = [
        make_quote(broker=broker, rate_level=outcome, **overrides)
        for broker, pair in cases.items()
        for outcome, overrides in zip(["wins", "loses"], pair)
    ]
    best_df = select_best_quotes(
        make_df(spark, QUOTES.schema, quotes * 2), ["rate_level"]
    )
    assert collect_sorted(best_df, "rate_level") == [("wins",)] * len(cases)


def test_previous_day_pickups_are_retained_only_in_lagging_time_zones(spark):
    quotes = [
        make_quote(pickup_station=station, pickup_date_time=datetime(2025, 1, day))
        for station in ("10", "20", "unknown")
        for day in (6, 7, 8)
    ]
    assert collect_sorted(
        build_test_mart(spark, quotes), mart.COUNTRY_COLUMN, "ycpr_handover_date"
    ) == [
        (None, "2025-01-08"),
        ("DE", "2025-01-08"),
        ("US", "2025-01-07"),
        ("US", "2025-01-08"),
    ]


@pytest.fixture
def daily_run(spark, tmp_path):
    """Return a function that publishes both marts for the given monitored countries.

    The marts are built from one quote per country.
    """
    quotes = [make_quote(pickup_station=station) for station in ("10", "20", "30")]
    stale_quote = make_quote(broker="old", folder_date=TODAY - timedelta(days=16))
    daily_path, full_path, limited_path = (
        str(tmp_path / name) for name in ("days", "full", "limited")
    )
    jobs.store_quotes_by_day(
        spark, store(tmp_path, QUOTES, [*quotes, stale_quote]), daily_path
    )
    session = spark.newSession()
    make_df(session, BRANCHES.schema, SAMPLE_BRANCHES).createTempView("branches")
    make_df(session, VEHICLE_GROUPS.schema, []).createTempView("vehicle_groups")

    def publish_marts(*countries):
        entries = [
            (name, country, 3, "CDMR")
            for country in countries
            for name in ("lor", "crs")
        ]
        make_df(session, PRICE_MONITORING.schema, entries).createOrReplaceTempView(
            "price_monitoring"
        )
        return jobs.publish_price_marts(
            session, TODAY, daily_path, full_path, limited_path
        )

    return publish_marts


def test_limited_mart_reflects_current_monitoring_lists(daily_run, tmp_path):
    assert daily_run("DE", "US", "US").metrics == {"full_rows": 3, "limited_rows": 5}
    assert collect_sorted(daily_run("MC").rows, mart.COUNTRY_COLUMN) == [("MC",)]
    assert [partition.name for partition in tmp_path.glob("limited/*=*")] == [
        f"{mart.COUNTRY_COLUMN}=MC"
    ]


def test_exports_one_complete_dataset_per_country(daily_run, tmp_path):
    session = daily_run("DE", "US", "US").rows.sparkSession
    for _ in range(2):
        result = jobs.export_countries(
            session, f"{tmp_path}/full", f"{tmp_path}/for_{{country}}"
        )
    totals = collect_sorted(result.rows, "country", "row_count", "price_cents")
    assert totals == [("DE", 1, 10_000), ("US", 4, 40_000)]
    assert session.read.parquet(f"{tmp_path}/for_DE").columns == mart.MART_COLUMNS


def test_stale_export_is_truncated_when_country_is_no_longer_monitored(
    daily_run, tmp_path
):
    emptied_counts = []
    for monitored_countries in (("DE", "US"), ("DE",), ("DE",)):
        session = daily_run(*monitored_countries).rows.sparkSession
        result = jobs.export_countries(
            session, f"{tmp_path}/full", f"{tmp_path}/for_{{country}}"
        )
        emptied_counts.append(result.metrics["emptied"])
    us_df = session.read.parquet(f"{tmp_path}/for_US")
    assert (emptied_counts, us_df.count(), us_df.columns) == (
        [0, 1, 0],
        0,
        mart.MART_COLUMNS,
    )


def test_relayout_by_shop_day_is_lossless_and_idempotent(spark, tmp_path):
    quotes = [
        make_quote(shop_date_time=datetime(2024, 12, 31)),
        make_quote(shop_date_time=None),
        make_quote(),
    ]
    source_path = store(tmp_path, QUOTES, quotes)
    target_path = str(tmp_path / "by_shop_day")
    for _ in range(2):
        report_df = jobs.relayout_by_shop_day(spark, source_path, target_path).rows
    assert collect_sorted(report_df) == [
        ("year=2024/month=12/day=31", 1, 1, 1),
        ("year=2025/month=01/day=07", 2, 0, 1),
    ]
    source_df = QUOTES.read(spark, source_path)
    assert collect_sorted(
        spark.read.parquet(target_path), *source_df.columns
    ) == collect_sorted(source_df)


def test_incremental_best_price_update_matches_full_rebuild(spark, tmp_path):
    quotes = [
        make_quote(broker="steady"),
        make_quote(broker="cheaper"),
        make_quote(broker="cheaper", folder_date=TODAY, converted_price=80.0),
        make_quote(broker="new", folder_date=TODAY),
        make_quote(broker="past", pickup_date_time=datetime(2025, 1, 6)),
    ]
    source_path = store(tmp_path, QUOTES, quotes)
    table_path = str(tmp_path / "best")
    jobs.store_best_prices(spark, YESTERDAY, source_path, table_path)
    update = jobs.update_best_prices(spark, TODAY, source_path, table_path)
    assert update.metrics == {"inserts": 1, "updates": 1, "deletes": 1}
    rebuild = jobs.store_best_prices(spark, TODAY, source_path, str(tmp_path / "fresh"))
    assert collect_sorted(spark.read.parquet(table_path)) == collect_sorted(
        rebuild.rows
    )

    table_snapshot = read_visible_files(table_path)
    assert jobs.update_best_prices(spark, TODAY, source_path, table_path).rows.isEmpty()
    assert read_visible_files(table_path) == table_snapshot


@pytest.fixture(scope="module")
def many_quotes():
    """Generate quotes with multiplicative price factors and noise; a third share one station."""
    rng = random.Random(5)
    vehicles = {"MCMR": "City", "CDMR": "Compact", "FDAR": "Saloon", "SVAR": "Van"}
    quotes = []
    for _ in range(20_000):
        size, (code, category) = rng.choice(list(enumerate(vehicles.items(), start=1)))
        days = rng.choice([1, 3, 7])
        competitor = rng.choice(["Ownbrand", "Rival", None])
        station = rng.choice([0, int(rng.paretovariate(0.8)), rng.randrange(10**9)])
        price = (
            30 * size * days * (1 if competitor else 0.8) * rng.lognormvariate(0, 0.05)
        )
        quotes.append(
            make_quote(
                pickup_station=str(station) if rng.random() < 0.99 else None,
                competitor=competitor,
                length_of_rent=str(days),
                mapped_crs=code if rng.random() < 0.95 else rng.choice([None, ""]),
                original_vehicle_category=category if rng.random() < 0.9 else None,
                original_sample_vehicle=f"Model {size}{rng.randrange(2000)}",
                converted_price=price,
                folder_date=TODAY
                - timedelta(days=rng.choice([0, 1, 5, 6, 16, 17, 21])),
            )
        )
    return quotes


def test_price_band_rank_error_is_within_one_percent(spark, many_quotes):
    prices_by_duration = defaultdict(list)
    for quote in many_quotes:
        prices_by_duration[quote["length_of_rent"]].append(quote["converted_price"])
    bands = sketches.estimate_price_bands(
        make_df(spark, QUOTES.schema, many_quotes)
    ).collect()
    assert len(bands) == len(prices_by_duration)
    for band in bands:
        sorted_prices = sorted(prices_by_duration[band.length_of_rent])
        assert band.quotes == len(sorted_prices)
        for percentile in (10, 50, 90):
            rank = sorted_prices.index(band[f"p{percentile}"]) / len(sorted_prices)
            assert rank == pytest.approx(percentile / 100, abs=0.01)


def test_distinct_offer_estimates_are_within_five_percent(spark, many_quotes):
    varying_columns = (
        "pickup_station",
        "length_of_rent",
        "mapped_crs",
        "original_vehicle_category",
    )

    def count_distinct_offers(competitor, end_date, window_days):
        competitor_quotes = [
            quote for quote in many_quotes if quote["competitor"] == competitor
        ]
        window_quotes = [
            quote
            for quote in competitor_quotes
            if 0 <= (end_date - quote["folder_date"]).days < window_days
        ]
        return len(set(map(itemgetter(*varying_columns), window_quotes)))

    counts = Counter(
        (quote["competitor"], quote["folder_date"]) for quote in many_quotes
    )
    estimates = sketches.estimate_distinct_offers(
        make_df(spark, QUOTES.schema, many_quotes)
    ).collect()
    assert {
        (row.competitor, row.folder_date): row.quotes for row in estimates
    } == counts
    for competitor, day, _, day_offers, window_offers in estimates:
        assert day_offers == pytest.approx(
            count_distinct_offers(competitor, day, 1), rel=0.05
        )
        assert window_offers == pytest.approx(
            count_distinct_offers(competitor, day, 16), rel=0.05
        )


def test_finds_all_frequent_stations_within_error_bounds(spark, many_quotes):
    counts = Counter(
        quote["pickup_station"] for quote in many_quotes if quote["pickup_station"]
    )
    total = counts.total()
    frequent_stations = sketches.find_frequent_stations(
        make_df(spark, QUOTES.schema, many_quotes)
    ).collect()
    required = {station for station, count in counts.items() if count >= 0.005 * total}
    assert len(required) > 5 and required <= {
        row.pickup_station for row in frequent_stations
    }
    for station, estimate, total_quotes in frequent_stations:
        assert total_quotes == total and counts[station] >= 0.003 * total
        assert estimate == pytest.approx(counts[station], abs=0.001 * total)


def override_scoring_quotes(quotes, **overrides):
    return [
        quote | overrides if quote["folder_date"] >= SCORE_FROM else quote
        for quote in quotes
    ]


def test_price_model_learns_factors_without_target_leakage(spark, many_quotes):
    def fit_predict(quotes):
        return models.predict_prices(make_df(spark, QUOTES.schema, quotes), SCORE_FROM)

    def collect_predictions(result):
        return [price for (price,) in collect_sorted(result.rows, "predicted_price")]

    result = fit_predict(many_quotes)
    assert result.metrics["model_error"] < 0.15 * result.metrics["baseline_error"]
    perturbed = fit_predict(override_scoring_quotes(many_quotes, converted_price=1.0))
    assert collect_predictions(perturbed) == pytest.approx(collect_predictions(result))


def test_vehicle_classifier_learns_without_label_leakage(spark, many_quotes):
    def fit_predict(quotes):
        return models.predict_vehicle_classes(
            make_df(spark, QUOTES.schema, quotes), SCORE_FROM
        )

    result = fit_predict(many_quotes)
    assert (
        result.metrics["model_accuracy"]
        > 0.9
        > 0.3
        > result.metrics["baseline_accuracy"]
    )
    perturbed = fit_predict(override_scoring_quotes(many_quotes, mapped_crs="XXXX"))
    assert collect_sorted(perturbed.rows.drop("unmapped")) == collect_sorted(
        result.rows.drop("unmapped")
    )


def test_models_predict_null_without_training_data_and_handle_unseen_values(spark):
    unseen_quote = make_quote(pickup_station=None, mapped_crs=None, original_crs="new")
    for training_dates, expected_price, expected_crs in [
        ([], None, None),
        ([date(2025, 1, 1)], 100, "CDMR"),
    ]:
        quotes_df = make_df(
            spark,
            QUOTES.schema,
            [unseen_quote, *[make_quote(folder_date=d) for d in training_dates]],
        )
        prediction = models.predict_prices(quotes_df, SCORE_FROM).rows.first()
        assert prediction.predicted_price == pytest.approx(expected_price)
        assert (
            models.predict_vehicle_classes(quotes_df, SCORE_FROM)
            .rows.first()
            .predicted_crs
            == expected_crs
        )


def test_models_outperform_baselines_on_sample_data(spark, samples):
    quotes_df = QUOTES.load(spark, str(samples / "sf0.01"))
    price_metrics = models.predict_prices(quotes_df, SCORE_FROM).metrics
    class_metrics = models.predict_vehicle_classes(quotes_df, SCORE_FROM).metrics
    assert price_metrics["model_error"] <= 0.5 * price_metrics["baseline_error"]
    assert class_metrics["model_accuracy"] >= class_metrics["baseline_accuracy"] + 0.4
