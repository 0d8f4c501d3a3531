"""Read and write a timetable as a CSV feed with GTFS table and column names.

Each table is a folder of UTF-8 files with a header. Overlapping cities share stop ids, so a feed's
`stop_id` is `city:stop`. A `trip_id` is `vehicle:number`, and the vehicle is the trip's `block_id`.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from legwork.runtime.scratch import materialize
from legwork.runtime.session import run_concurrently

TABLE_SCHEMAS = {
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double",
    "routes": "route_id bigint, route_long_name string, route_type int",
    "calendar_dates": "service_id string, date string, exception_type int",
    "trips": (
        "trip_id string, route_id bigint, service_id string, direction_id int, block_id string, trip_short_name bigint"
    ),
    "stop_times": "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string",
}

# Maps each foreign key column to (referencing table, referenced table).
FOREIGN_KEYS = {
    "trip_id": ("stop_times", "trips"),
    "stop_id": ("stop_times", "stops"),
    "route_id": ("trips", "routes"),
    "service_id": ("trips", "calendar_dates"),
}

# GTFS route type codes for trams and trolleybuses. All other types default to bus.
_ROUTE_TYPE_EXPR = "CASE type WHEN 'tram' THEN 0 WHEN 'trolley' THEN 11 ELSE 3 END"

_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class TimetableFeed:
    spark: SparkSession
    folder: str

    def write(
        self, stop_times_df: DataFrame, stops_df: DataFrame, routes_df: DataFrame
    ) -> None:
        """Overwrite the feed from the materialized `stop_times_df`, including only referenced stops, routes and days."""
        trip_id = "concat(uniqueid, ':', trip)"
        service_id = "replace(string(service_day), '-')"
        stop_id = "concat(city_id, ':', stop_id)"
        format_coordinate = "format_string('%.7f', {})".format
        trips_df = materialize(stop_times_df.filter("stop_sequence = 1"))
        stop_keys_df = stop_times_df.select("city_id", "stop_id").distinct()
        route_keys_df = trips_df.selectExpr("bus_id AS id").distinct()
        tables = {
            "stops": stops_df.withColumnRenamed("id", "stop_id")
            .join(stop_keys_df, stop_keys_df.columns)
            .selectExpr(
                stop_id, "name", format_coordinate("lat"), format_coordinate("lon")
            ),
            "routes": routes_df.join(route_keys_df, "id").selectExpr(
                "id", "name", _ROUTE_TYPE_EXPR
            ),
            "calendar_dates": trips_df.select("service_day")
            .distinct()
            .selectExpr(service_id, service_id, "1"),
            "trips": trips_df.selectExpr(
                trip_id, "bus_id", service_id, "direction", "uniqueid", "trip"
            ),
            "stop_times": stop_times_df.sortWithinPartitions(
                "uniqueid", "trip", "stop_sequence"
            ).selectExpr(
                trip_id, "stop_sequence", stop_id, "arrival_time", "departure_time"
            ),
        }
        run_concurrently(
            self.spark, *(partial(self._write, name, df) for name, df in tables.items())
        )

    def read(self, name: str) -> DataFrame:
        # Use a non-default nullValue so that quoted empty strings aren't read as null.
        reader = self.spark.read.options(
            **_CSV_FORMAT, multiLine=True, mode="FAILFAST", nullValue="\0null"
        )
        return reader.schema(TABLE_SCHEMAS[name]).csv(f"{self.folder}/{name}")

    def stop_times(self) -> DataFrame:
        """Reconstruct the stop times passed to `write` from the feed files."""
        return (
            self.read("stop_times")
            .join(self.read("trips"), "trip_id")
            .selectExpr(
                "bigint(substring_index(stop_id, ':', 1)) AS city_id",
                "route_id AS bus_id",
                "direction_id AS direction",
                "to_date(service_id, 'yyyyMMdd') AS service_day",
                "block_id AS uniqueid",
                "trip_short_name AS trip",
                "stop_sequence",
                "bigint(substring_index(stop_id, ':', -1)) AS stop_id",
                "arrival_time",
                "departure_time",
            )
        )

    def _write(self, name: str, df: DataFrame) -> None:
        columns = (column.split()[0] for column in TABLE_SCHEMAS[name].split(", "))
        df.toDF(*columns).write.options(**_CSV_FORMAT).csv(
            f"{self.folder}/{name}", mode="overwrite"
        )
