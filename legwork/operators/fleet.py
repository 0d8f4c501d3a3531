"""Fleet aggregations over pings: the vehicle register, in-service vehicle counts and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.times import gap_exceeds, time_slot

SESSION_GAP_SECONDS = 600

_PLATE_COLUMNS = ("gosnum", "bortnum")
_HLL_PRECISION_BITS = 14


def to_register_rows(pings: DataFrame, is_new: bool) -> DataFrame:
    """Convert pings to the register schema. Plates are timestamped so later merges can keep the latest."""
    plate_exprs = (
        f"if({col} != '', struct(timestamp AS seen, {col} AS text), NULL) AS {col}"
        for col in _PLATE_COLUMNS
    )
    return pings.selectExpr(
        "uniqueid",
        "timestamp AS first_seen",
        "timestamp AS last_seen",
        "bus_id",
        *plate_exprs,
        f"{is_new} AS is_new",
    )


def merge_register(df: DataFrame) -> DataFrame:
    """Merge register rows and new observations into one row per vehicle. Duplicates do not affect the result."""
    return df.groupBy("uniqueid").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.expr("max(struct(last_seen, bus_id)).bus_id AS bus_id"),
        *(F.max(col).alias(col) for col in _PLATE_COLUMNS),
        F.bool_and("is_new").alias("is_new"),
    )


def flatten_register(register: DataFrame) -> DataFrame:
    """Replace the register's plate structs with their text values."""
    return register.withColumns({col: F.col(f"{col}.text") for col in _PLATE_COLUMNS})


def service_rollup(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up ping, vehicle and route counts and mean speed by city, vehicle type and day.

    `level` is the number of dimensions a row is grouped by. Pings are pre-aggregated by route,
    vehicle and day to limit the number of rows the rollup expands.
    """
    return (
        pings.groupBy("bus_id", "uniqueid", "day")
        .agg(
            F.count("*").alias("pings"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("speeds"),
        )
        .join(
            routes.selectExpr(
                "id AS bus_id", "city_id", "coalesce(type, 'unknown') AS route_type"
            ),
            "bus_id",
        )
        .rollup("city_id", "route_type", "day")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            F.sum("pings").alias("ping_count"),
            F.count_distinct("uniqueid").alias("vehicle_count"),
            F.count_distinct("bus_id").alias("route_count"),
            F.expr("try_divide(sum(speed_sum), sum(speeds)) AS speed_mean"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def peak_vehicles(pings: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Return the peak vehicle count in any time slot, and the earliest peak slot, per route and day.

    The peak is the fleet size the timetable requires. `vehicle_hours` sums the active slots of all vehicles.
    """
    minute_of_day = f"(hour(timestamp) * 60 + minute(timestamp)) DIV {slot_minutes} * {slot_minutes}"
    first_peak_slot = "min_by(slot, (-vehicles, slot))"
    return (
        pings.groupBy("bus_id", "day", F.expr(f"int({minute_of_day}) AS slot"))
        .agg(F.count_distinct("uniqueid").alias("vehicles"))
        .groupBy("bus_id", "day")
        .agg(
            F.max("vehicles").alias("peak_vehicles"),
            F.expr(
                f"CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, {first_peak_slot}) AS peak_start"
            ),
            F.expr(f"sum(vehicles) * {slot_minutes} / 60 AS vehicle_hours"),
        )
    )


def shared_trackers(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Find the days on which a tracker id reported from multiple cities or with multiple plates.

    Such an id is shared by several vehicles, so their tracks are interleaved and its legs are unreliable.
    """
    return (
        pings.groupBy(
            "uniqueid", "day", "bus_id", F.expr("nullif(trim(gosnum), '') AS plate")
        )
        .count()
        .join(routes.selectExpr("id AS bus_id", "city_id"), "bus_id", "left")
        .groupBy("uniqueid", "day")
        .agg(
            F.sum("count").alias("ping_count"),
            F.count_distinct("city_id").alias("city_count"),
            F.count_distinct("plate").alias("plate_count"),
        )
        .filter("city_count > 1 OR plate_count > 1")
    )


def build_daily_sketches(pings: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the ping count and a HyperLogLog `sketch` of vehicle ids (about 1% error) per city and day."""
    return (
        pings.groupBy("bus_id", "uniqueid", "day")
        .count()
        .join(routes.selectExpr("id AS bus_id", "city_id"), "bus_id")
        .groupBy("city_id", "day")
        .agg(
            F.sum("count").alias("ping_count"),
            F.hll_sketch_agg(F.xxhash64("uniqueid"), _HLL_PRECISION_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct vehicle counts using only the daily sketches."""
    week_window = (
        Window.partitionBy("city_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "city_id",
        "day",
        "ping_count",
        F.hll_sketch_estimate("sketch").alias("vehicles_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "vehicles_week"
        ),
    )


def build_partial_sessions(pings: DataFrame) -> DataFrame:
    """Aggregate pings to `uniqueid, started, ended, ping_count` in time slots too short to contain a session gap."""
    return (
        pings.groupBy(
            "uniqueid", F.expr(f"{time_slot('timestamp', SESSION_GAP_SECONDS)} AS slot")
        )
        .agg(
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
            F.count("*").alias("ping_count"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each vehicle's partial or complete sessions that overlap or are at most `SESSION_GAP_SECONDS` apart.

    The window processes only a few rows per vehicle per ten minutes, regardless of ping volume.
    """
    vehicle_window = Window.partitionBy("uniqueid").orderBy("started", "ended")
    is_session_start = F.expr(
        f"{gap_exceeds('reached', 'started', SESSION_GAP_SECONDS)} IS NOT FALSE"
    )
    return (
        sessions.withColumn(
            "reached",
            F.max("ended").over(
                vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("session", F.count_if(is_session_start).over(vehicle_window))
        .groupBy("uniqueid", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("ping_count").alias("ping_count"),
        )
        .drop("session")
    )
