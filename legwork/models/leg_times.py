"""Travel time prediction between stops.

A path seen in training uses its median travel time. An unseen path falls back to the median of its
distance band, then to the global median. Medians are used because outliers, such as an hour-long
layover at a terminus, would skew a mean.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions.geo import haversine_distance
from legwork.schemas import PATH_KEY
from legwork.sources.warehouse import Table, Warehouse

_MEDIANS_SCHEMA = (
    "city_id bigint, id_from bigint, id_to bigint, band bigint, seconds double"
)
_BANDS_PER_DOUBLING = 4


def _with_distance_band(legs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `band`, the log-scale bucket of the distance between the leg's stops; -1 if a stop is unknown."""
    for endpoint in ("from", "to"):
        positions = stops.selectExpr(
            "city_id", f"id AS id_{endpoint}", f"struct(lon, lat) AS stop_{endpoint}"
        )
        legs = legs.join(positions, ["city_id", f"id_{endpoint}"], "left")
    distance_metres = haversine_distance(
        "stop_from.lon", "stop_from.lat", "stop_to.lon", "stop_to.lat"
    )
    band_expr = f"coalesce(floor({_BANDS_PER_DOUBLING} * log2(1 + {distance_metres} / 100)), -1) AS band"
    return legs.selectExpr("* EXCEPT (stop_from, stop_to)", band_expr)


def _table(warehouse: Warehouse) -> Table:
    return warehouse.table("models/leg_times", _MEDIANS_SCHEMA)


@dataclass(frozen=True)
class LegTimeModel:
    """Median travel time model. `medians` has one row per path, one per distance band, and one global row."""

    medians: DataFrame

    @classmethod
    def fit(cls, legs: DataFrame, stops: DataFrame) -> "LegTimeModel":
        """Fit the model on legs whose origin and destination stops are known."""
        grouped = _with_distance_band(legs, stops).groupingSets(
            [PATH_KEY, ["band"], []], *PATH_KEY, "band"
        )
        return cls(grouped.agg(F.median("time_travelled").alias("seconds")))

    @classmethod
    def load(cls, warehouse: Warehouse) -> "LegTimeModel":
        return cls(_table(warehouse).read())

    def save(self, warehouse: Warehouse) -> None:
        _table(warehouse).overwrite(self.medians)

    def predict(self, legs: DataFrame, stops: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, using only each leg's city, origin and destination."""
        path_medians = self.medians.filter("city_id IS NOT NULL").selectExpr(
            *PATH_KEY, "seconds AS path_seconds"
        )
        band_medians = self.medians.filter("band IS NOT NULL").selectExpr(
            "band", "seconds AS band_seconds"
        )
        global_median = (
            self.medians.filter("city_id IS NULL AND band IS NULL")
            .select("seconds")
            .scalar()
        )
        prediction = F.coalesce(
            "path_seconds", "band_seconds", global_median, F.lit(0.0)
        )
        return (
            _with_distance_band(legs, stops)
            .join(path_medians, PATH_KEY, "left")
            .join(band_medians, "band", "left")
            .select(*legs.columns, prediction.alias("predicted_seconds"))
        )
