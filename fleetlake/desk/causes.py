"""Group outages by probable common cause using their descriptions, workstations and timing.

Outages are linked if they share a signal (a symptom or a host) within a burst: a time window in
which the signal occurs significantly more often than its baseline rate predicts. Multiple window
sizes are tested, so two outages of a rarely failing host are linked across hours, while a common
symptom needs many outages in a short time. No stop list is needed, and bursts are detected
regardless of history length. Consecutive outages with the same signal are also tested on their
exact gap, independently of window boundaries. Bursts that share an outage form one group.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    lower,
    nullif,
    percentile_approx,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
)

from fleetlake.desk.outages import get_latest_versions, utc_time, workstation
from fleetlake.functions.text import is_filled, strip
from fleetlake.functions.times import epoch_seconds, seconds_between
from fleetlake.operators.graphs import connected_components
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, previous
from fleetlake.plans.scratch import materialize, materialize_with_metrics

_HOST_PATTERN = r"(?:https?://|\bhost=)([a-z0-9-]++)"
_SYMPTOM_NOISE_PATTERN = (
    r"(?U)(?<!\S)(?:(?:at\s++)?https?://|[^\s=]*+=)\S*+|\([^()]*+\)"
)

# Minimum baseline period, so that an incident in a short history does not inflate its own baseline.
_MIN_HISTORY_SECONDS = 90 * 86_400
_MIN_WINDOW_SECONDS = 20
# Minimum effect size: with enough outages a slight rise is significant, yet most are unrelated.
_MIN_RATE_RATIO = 2


def assign_cause_groups(
    outages: DataFrame, max_window_seconds: int = 6 * 3600, max_p_value: float = 0.01
) -> DataFrame:
    """Return one row per outage with its ``cause_group``, the group's minimum outage number.

    ``max_window_seconds`` is the largest window size, and ``max_p_value`` is the significance
    threshold for a burst. Each row also includes its group's outage count, distinct service count,
    and the start time, service and symptom of the group's first outage.
    """
    features, metrics = materialize_with_metrics(
        get_latest_versions(
            outages,
            "cmdb_ci",
            begin_utc=utc_time("begin_time"),
            symptom=_extract_symptom(lower("short_description")),
            machines=_extract_hosts(lower("short_description")),
        ),
        # Use the 5th to 95th percentile range so outliers such as a mistyped year cannot skew it.
        central_seconds=seconds_between(
            percentile_approx("begin_utc", 0.05), percentile_approx("begin_utc", 0.95)
        ),
    )
    history_seconds = max((metrics["central_seconds"] or 0) / 0.9, _MIN_HISTORY_SECONDS)
    events = _extract_signal_events(features)
    rates = materialize(
        events.groupBy("clue").agg((count("*") / history_seconds).alias("rate"))
    )
    edges = _build_burst_edges(
        events, rates, max_window_seconds, max_p_value
    ).unionByName(
        _build_consecutive_edges(events, rates, max_window_seconds, max_p_value)
    )
    components = connected_components(edges).withColumnRenamed("node", "outage_number")
    members = materialize(
        features.join(components, "outage_number", "left").select(
            "outage_number",
            "cmdb_ci",
            "begin_utc",
            "symptom",
            coalesce("component", "outage_number").alias("cause_group"),
        )
    )
    first_outage = F.min(struct("begin_utc", "outage_number", "cmdb_ci", "symptom"))
    group_stats = members.groupBy("cause_group").agg(
        count("*").alias("group_outages"),
        count_distinct(nullif("cmdb_ci", lit(""))).alias("group_services"),
        first_outage["begin_utc"].alias("first_begin"),
        first_outage["cmdb_ci"].alias("first_service"),
        first_outage["symptom"].alias("first_symptom"),
    )
    return lookup_join(members, group_stats, ["cause_group"])


def _extract_symptom(description: Column) -> Column:
    """Extract the description's words, removing URLs, parameters, parentheticals and numbers."""
    cleaned = regexp_replace(description, _SYMPTOM_NOISE_PATTERN, " ")
    return nullif(trim(regexp_replace(cleaned, r"[^\p{L}\p{M}]++", " ")), lit(""))


def _extract_hosts(description: Column) -> Column:
    """Return the distinct hosts from the description and the reported workstation."""
    mentioned_hosts = regexp_extract_all(
        coalesce(description, lit("")), lit(_HOST_PATTERN)
    )
    hosts = array_append(mentioned_hosts, lower(strip(workstation())))
    return array_distinct(F.filter(hosts, is_filled))


def _extract_signal_events(features: DataFrame) -> DataFrame:
    """Return one row per dated outage and signal (``clue``), with its start in epoch seconds."""
    symptom_key = array_join(array_sort(array_distinct(split("symptom", " "))), " ")
    signals = array_append(
        transform("machines", lambda host: concat(lit("machine "), host)),
        concat(lit("symptom "), symptom_key),
    )
    signal = explode(signals).alias("clue")
    event_time = epoch_seconds("begin_utc").alias("second")
    return materialize(features.select("outage_number", event_time, signal).dropna())


def _build_burst_edges(
    events: DataFrame, rates: DataFrame, max_window_seconds: int, max_p_value: float
) -> DataFrame:
    """Build edges from each outage to the minimum outage number of every burst it belongs to.

    Window counts are partially aggregated before the shuffle, so common signals do not cause skew.
    """
    window_keys = ["clue", "width", "step"]
    windowed = events.select(
        "outage_number", "clue", inline(_sliding_windows(max_window_seconds))
    )
    candidates = (
        windowed.groupBy(*window_keys)
        .agg((count("*") - 1).alias("others"), F.min("outage_number").alias("least"))
        .where("others > 0")
    )
    is_burst = _is_burst(col("others"), col("width"), max_p_value)
    bursts = materialize(
        lookup_join(candidates, rates, ["clue"])
        .where(is_burst)
        .select(*window_keys, "least")
    )
    return lookup_join(windowed, bursts, window_keys, "inner").selectExpr(
        "outage_number AS a", "least AS b"
    )


def _build_consecutive_edges(
    events: DataFrame, rates: DataFrame, max_window_seconds: int, max_p_value: float
) -> DataFrame:
    """Build edges between consecutive events of a signal whose exact gap qualifies as a burst."""
    pairs = (
        OrderedGroups.of(events, ["clue"], ["second", "outage_number"])
        .scan(before=previous(struct("outage_number", "second")))
        .rows.withColumn("gap", col("second") - col("before.second"))
        .where(col("gap") <= max_window_seconds)
    )
    # Timestamps have second precision, so events with equal timestamps can be up to a second apart.
    is_burst = _is_burst(lit(1), greatest("gap", lit(1)), max_p_value)
    burst_pairs = lookup_join(pairs, rates, ["clue"]).where(is_burst)
    return burst_pairs.selectExpr("outage_number AS a", "before.outage_number AS b")


def _is_burst(observed: Column, seconds: Column, max_p_value: float) -> Column:
    """Test whether the event count, excluding the first, significantly exceeds the baseline."""
    expected = col("rate") * seconds
    # Chernoff bound on the probability that a Poisson count is at least ``observed``.
    log_p_bound = observed - expected - observed * log(observed / expected)
    return (observed >= _MIN_RATE_RATIO * expected) & (
        log_p_bound <= math.log(max_p_value)
    )


def _sliding_windows(max_window_seconds: int) -> Column:
    """Return the sliding windows that contain ``second``: two per width, with 50% overlap."""
    widths = [max_window_seconds]
    while widths[-1] // 3 >= _MIN_WINDOW_SECONDS:
        widths.append(widths[-1] // 3)

    def build_window(width: int, offset: int) -> Column:
        window_index = floor(2 * col("second") / width) - offset
        return struct(lit(width).alias("width"), window_index.alias("step"))

    return array(
        *(build_window(width, offset) for width in widths for offset in (0, 1))
    )
