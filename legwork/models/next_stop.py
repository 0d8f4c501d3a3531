"""Next-stop prediction using a Markov chain with backoff to shorter contexts.

The previous stop indicates the vehicle's direction along its route. For an unseen context, the model
backs off to the route and current stop, and for an unseen route, to the current stop alone.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators import legs
from legwork.operators.sequences import OrderedGroups
from legwork.schemas import LEG_KEY, VEHICLE_DAY_KEY

_BACKOFF_KEYS = (
    ["city_id", "id_from", "bus_id", "id_before"],
    ["city_id", "id_from", "bus_id"],
    ["city_id", "id_from"],
)


def legs_in_context(matched: DataFrame, split: bool = False) -> DataFrame:
    """Detect legs and add `id_before`, the origin of the vehicle's previous leg. Use with `apply_per_vehicle_day`."""
    legs_df = legs.detect(matched, split).select(*LEG_KEY, "id_from", "id_to")
    lagged = OrderedGroups(VEHICLE_DAY_KEY, ["track", "bus_id"], split).with_previous(
        legs_df, ["id_from"]
    )
    return lagged.selectExpr(*legs_df.columns, "previous.id_from AS id_before")


@dataclass(frozen=True)
class NextStopModel:
    """Markov next-stop model. `transitions` counts how often each stop `id_to` followed each full context."""

    transitions: DataFrame

    @classmethod
    def fit(cls, legs_df: DataFrame) -> "NextStopModel":
        return cls(
            legs_df.groupBy(*_BACKOFF_KEYS[0], "id_to").agg(F.count("*").alias("times"))
        )

    def predict(self, legs_df: DataFrame) -> DataFrame:
        """Add `predicted_stop`; null if the current stop has no departures in the training data."""
        predictions, prediction_cols = legs_df, []
        for context_key in _BACKOFF_KEYS:
            prediction_cols.append(f"guess_{len(context_key)}")
            most_frequent_stops = (
                self.transitions.groupBy(*context_key, "id_to")
                .agg(F.sum("times").alias("times"))
                .groupBy(*context_key)
                .agg(F.expr(f"min_by(id_to, (-times, id_to)) AS {prediction_cols[-1]}"))
            )
            predictions = predictions.join(most_frequent_stops, context_key, "left")
        return predictions.select(
            *legs_df.columns, F.coalesce(*prediction_cols).alias("predicted_stop")
        )
