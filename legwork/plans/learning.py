"""Machine learning queries over the pings. Predictive models are trained on earlier days and applied to the latest."""

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.legs import load_network_index
from legwork.models import (
    abnormal_days,
    next_stop,
    route_recognition,
    route_shapes,
    traffic_states,
)
from legwork.models.holdout import hold_out_latest_day
from legwork.models.leg_times import LegTimeModel
from legwork.operators import legs
from legwork.operators.leg_statistics import BOTH_STOPS_KNOWN
from legwork.plans.common import apply_to_matched_pings, create_warehouse, route_zones
from legwork.runtime.scratch import materialize
from legwork.schemas import LEG_KEY
from legwork.sources.warehouse import Warehouse


def predict_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's legs with their actual and predicted travel times."""
    leg_times = apply_to_matched_pings(spark, data_dir, legs.detect).select(
        *LEG_KEY, "id_from", "id_to", "time_travelled"
    )
    train_df, holdout_df = hold_out_latest_day(
        materialize(leg_times.filter(BOTH_STOPS_KNOWN))
    )
    stops = Warehouse(spark, data_dir).stops.read()
    warehouse = create_warehouse(spark)
    LegTimeModel.fit(train_df, stops).save(warehouse)
    return LegTimeModel.load(warehouse).predict(holdout_df, stops)


def predict_next_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's legs with their actual and predicted destination stops."""
    legs_with_context = apply_to_matched_pings(
        spark, data_dir, next_stop.legs_in_context
    )
    train_df, holdout_df = hold_out_latest_day(
        materialize(legs_with_context.filter(BOTH_STOPS_KNOWN))
    )
    return next_stop.NextStopModel.fit(train_df).predict(holdout_df).drop("id_before")


def infer_ping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the route of each trace from the latest day and of each trace with an unknown route id."""
    source = Warehouse(spark, data_dir)
    known_routes = source.routes.read().selectExpr("id AS bus_id", "true AS known")
    train_df, holdout_df = hold_out_latest_day(
        materialize(route_recognition.count_pings_per_cell(source.pings()))
    )
    footprints = route_recognition.RouteFootprints.fit(
        train_df.join(known_routes, "bus_id", "left_semi")
    )
    predictions = footprints.predict(
        holdout_df.unionByName(train_df.join(known_routes, "bus_id", "left_anti"))
    )
    return predictions.join(known_routes, "bus_id", "left").selectExpr(
        *route_recognition.TRACE_KEY,
        "known IS NOT NULL AS known",
        "ping_count",
        "predicted_route"
    )


def cluster_traffic_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hourly route profiles into four traffic states, from 1 (congested) to 4 (free-flowing)."""
    return traffic_states.assign_states(
        traffic_states.build_hourly_profiles(Warehouse(spark, data_dir).pings())
    )


def detect_abnormal_vehicle_days(
    spark: SparkSession,
    data_dir: str,
    *,
    min_route_days: int = abnormal_days.MIN_ROUTE_DAYS
) -> DataFrame:
    """Score each vehicle-day on a route against that route's baseline and report which metric deviates."""
    source = Warehouse(spark, data_dir)
    daily_measures = materialize(
        abnormal_days.compute_daily_measures(source.pings(), load_network_index(source))
    )
    return abnormal_days.score_days(daily_measures, min_route_days)


def learn_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the polyline vertices of each route, per direction."""
    source = Warehouse(spark, data_dir)
    return route_shapes.learn_shapes(
        route_shapes.sample_trip_points(source.pings(), route_zones(source))
    )
