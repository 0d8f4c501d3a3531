"""Models are tested on days, trips or faults that they weren't trained on."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork import schemas
from legwork.models import (
    abnormal_days,
    route_recognition,
    route_shapes,
    traffic_states,
)
from legwork.models.holdout import hold_out_latest_day
from legwork.models.leg_times import LegTimeModel
from legwork.models.next_stop import NextStopModel
from legwork.operators import projection
from legwork.plans import learning
from legwork.runtime.scratch import materialize
from legwork.sources.warehouse import Warehouse
from tests.builders import (
    make_df,
    to_metres,
    make_network_index,
    make_ping,
    pings,
    make_road,
    stop,
)
from tests.support import (
    assert_same_rows,
    distances_to_segments,
    get_physical_plan,
    collect_rows,
)

TRAIN_TEST_SPLIT_SQL = """
    WITH known AS (SELECT * FROM legs WHERE id_from IS NOT NULL AND id_to IS NOT NULL),
         training AS (SELECT * FROM known WHERE day < (SELECT max(day) FROM known)),
         held_out AS (SELECT * FROM known WHERE day = (SELECT max(day) FROM known))"""


def assert_holds_out_the_latest_day(reference, predictions):
    *columns, prediction_column = predictions.column_names
    held_out = reference.query(
        f"{TRAIN_TEST_SPLIT_SQL} SELECT {', '.join(columns)} FROM held_out",
        legs=reference.result("detect_legs"),
    )
    assert_same_rows(predictions.drop_columns(prediction_column), held_out)


def test_leg_time_model_beats_global_median_baseline(spark, data_dir, plain):
    predictions = learning.predict_leg_times(spark, data_dir).toArrow()
    assert_holds_out_the_latest_day(plain, predictions)
    errors_sql = f"""{TRAIN_TEST_SPLIT_SQL}
        SELECT median(abs(time_travelled - predicted_seconds)), count(*) FILTER (predicted_seconds >= 0),
               median(abs(time_travelled - (SELECT median(time_travelled) FROM training))) FROM predicted"""
    error, valid_count, baseline = plain.row(errors_sql, predicted=predictions)
    assert error <= 0.6 * baseline and valid_count == predictions.num_rows


def test_saved_leg_time_model_falls_back_from_path_to_distance_to_global_median(
    spark, warehouse
):
    stops_df = make_df(
        spark, schemas.STOPS_SCHEMA, [stop(1, 0), stop(2, 500), stop(3, 4000)]
    )
    schema = "city_id bigint, id_from bigint, id_to bigint, time_travelled bigint"
    train_df = make_df(
        spark, schema, [(1, 1, 2, 50), (1, 1, 2, 60), (1, 1, 2, 9000), (1, 1, 3, 400)]
    )
    test_df = make_df(
        spark, schema, [(1, 1, 2, None), (1, 3, 1, None), (1, 8, 9, None)]
    )
    LegTimeModel.fit(train_df, stops_df).save(warehouse)
    predictions_df = LegTimeModel.load(warehouse).predict(test_df, stops_df)
    assert collect_rows(predictions_df, "id_from", "predicted_seconds") == [
        (1, 60),
        (3, 400),
        (8, 230),
    ]
    assert (
        collect_rows(
            LegTimeModel.fit(train_df.limit(0), stops_df).predict(test_df, stops_df),
            "predicted_seconds",
        )
        == [(0,)] * 3
    )


def test_next_stop_model_beats_most_frequent_successor_baseline(spark, data_dir, plain):
    predictions = learning.predict_next_stop(spark, data_dir).toArrow()
    assert_holds_out_the_latest_day(plain, predictions)
    accuracy_sql = f"""{TRAIN_TEST_SPLIT_SQL}, usual AS (
            SELECT city_id, id_from, first(id_to ORDER BY n DESC, id_to) AS usual_stop
            FROM (SELECT city_id, id_from, id_to, count(*) AS n FROM training GROUP BY ALL) GROUP BY ALL
        )
        SELECT count(*) FILTER (predicted_stop = id_to) / count(*), count(*) FILTER (usual_stop = id_to) / count(*)
        FROM predicted LEFT JOIN usual USING (city_id, id_from)"""
    accuracy, baseline = plain.row(accuracy_sql, predicted=predictions)
    assert accuracy >= baseline + 0.1


def test_next_stop_model_infers_direction_from_previous_stop(spark):
    schema = (
        "city_id bigint, bus_id bigint, id_before bigint, id_from bigint, id_to bigint"
    )
    train_rows = [(1, 7, 1, 2, 3)] * 2 + [(1, 7, 3, 2, 1)] + [(1, 8, None, 2, 5)] * 9
    cases = {
        (1, 7, 1, 2): 3,
        (1, 7, 3, 2): 1,
        (1, 7, None, 2): 3,
        (1, 9, 3, 2): 5,
        (2, 7, 1, 2): None,
    }
    predictions_df = NextStopModel.fit(make_df(spark, schema, train_rows)).predict(
        make_df(spark, schema, list(cases))
    )
    assert collect_rows(predictions_df.drop("id_to")) == [
        (*context, expected) for context, expected in cases.items()
    ]


def test_route_recognition_meets_accuracy_threshold_on_held_out_day(
    spark, data_dir, plain
):
    predictions = learning.infer_ping_routes(spark, data_dir).toArrow()
    traces_sql = """
        SELECT uniqueid, timestamp::DATE AS day, bus_id, id IS NOT NULL AS known, count(*) AS ping_count
        FROM telemetry LEFT JOIN routes ON id = bus_id
        WHERE id IS NULL OR timestamp::DATE = (SELECT max(timestamp)::DATE FROM telemetry) GROUP BY ALL"""
    assert_same_rows(
        predictions.drop_columns("predicted_route"), plain.query(traces_sql)
    )
    (accuracy,) = plain.row(
        "SELECT avg((predicted_route = bus_id)::INT) FROM inferred WHERE known",
        inferred=predictions,
    )
    assert accuracy >= 0.75 and predictions["predicted_route"].null_count == 0


def test_hub_threshold_does_not_change_predicted_route(spark, tiny_dir):
    cell_counts_df = materialize(
        route_recognition.count_pings_per_cell(Warehouse(spark, tiny_dir).pings())
    )
    train_df, test_df = hold_out_latest_day(cell_counts_df)
    footprints = route_recognition.RouteFootprints.fit(train_df)
    assert_same_rows(
        footprints.predict(test_df, hub_routes=1), footprints.predict(test_df)
    )


def test_route_recognition_uses_positions_and_ignores_label(spark):
    train_rows = [make_ping(0, 0, uniqueid=vehicle_id) for vehicle_id in "abc"] + [
        make_ping(0, 5000, bus_id=8),
        make_ping(1, bus_id=8, lon=0.0),
    ]
    test_rows = [
        make_ping(0, 5000),
        make_ping(0, uniqueid="no fix", bus_id=8, lon=0.0),
        make_ping(0, uniqueid="swapped", lat=120.0),
    ]
    footprints = route_recognition.RouteFootprints.fit(
        route_recognition.count_pings_per_cell(pings(spark, train_rows))
    )
    predictions_df = footprints.predict(
        route_recognition.count_pings_per_cell(pings(spark, test_rows))
    )
    assert collect_rows(predictions_df, "uniqueid", "predicted_route") == [
        ("a", 8),
        ("no fix", 7),
        ("swapped", 7),
    ]


def test_traffic_states_converge_are_ordered_and_beat_speed_quartile_baseline(
    spark, data_dir, plain
):
    hourly_profiles = learning.cluster_traffic_states(spark, data_dir).toArrow()
    profiles_sql = """
        SELECT bus_id, hour(timestamp)::INT AS hour, avg(speed) AS speed_mean, stddev_pop(speed) AS speed_sd,
               avg((speed <= 15)::INT) AS slow_share
        FROM telemetry WHERE speed BETWEEN 0 AND 120 GROUP BY ALL HAVING count(*) >= 20"""
    assert_same_rows(hourly_profiles.drop_columns("state"), plain.query(profiles_sql))
    features, states = (
        np.column_stack([hourly_profiles[name] for name in traffic_states.FEATURES]),
        hourly_profiles["state"].to_numpy() - 1,
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[states == state].mean(axis=0) for state in range(4)])
    quartiles = np.array_split(features[features[:, 0].argsort()], 4)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == states
    ).mean() >= 0.99
    assert ((features - centroids[states]) ** 2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


@pytest.mark.parametrize(
    "spreads, states",
    [([1.0] * 50 + [2.0, 3.0, 9.0], 4), ([0.1] * 7 + [0.7] * 3, 2), ([0.3] * 5, 1)],
)
def test_state_count_is_capped_by_distinct_profiles(spark, spreads, states):
    profile_rows = [(20.1, speed_sd, 0.1) for speed_sd in spreads]
    profiles_df = make_df(
        spark, "speed_mean double, speed_sd double, slow_share double", profile_rows
    )
    assert {
        state
        for (state,) in collect_rows(traffic_states.assign_states(profiles_df), "state")
    } == set(range(1, states + 1))


def test_injected_faults_are_flagged_with_reason(spark):
    rng = np.random.default_rng(2)
    # Each injected fault affects every third ping of one vehicle-day.
    faults = {
        "bad_speed_share": lambda n: make_ping(20 * n, 50 * n, speed=255),
        "off_network_share": lambda n: make_ping(20 * n, 50 * n, 200),
        "jump_share": lambda n: make_ping(20 * n, 9000),
        "repeat_share": lambda n: make_ping(20 * (n + 1), 50 * n),
        "speed_mean": lambda n: make_ping(20 * n, 50 * n, speed=110),
    }
    ping_rows = [
        (
            faults[name](n)
            if name in faults and n % 3 == 0
            else make_ping(20 * n, 50 * n, speed=int(rng.integers(40)))
        )
        | {"uniqueid": name}
        for name in [*faults, *map(str, range(20))]
        for n in range(90)
    ]
    ping_rows.append(make_ping(0, uniqueid="one ping", bus_id=99, speed=None))
    index = make_network_index(spark, [stop(1, 0)], [make_road(1, (0, 0), (9000, 0))])
    scored_df = abnormal_days.score_days(
        materialize(
            abnormal_days.compute_daily_measures(pings(spark, ping_rows), index)
        )
    )
    assert scored_df.count() == 26
    assert collect_rows(
        scored_df.where("compared_with != 'route'"), "uniqueid", "compared_with"
    ) == [("one ping", "all routes")]
    assert collect_rows(scored_df.where("abnormal"), "uniqueid", "reason") == [
        (name, name) for name in sorted(faults)
    ]


def test_all_vehicle_days_are_scored_and_anomaly_rate_is_low(spark, data_dir, plain):
    scored = learning.detect_abnormal_vehicle_days(spark, data_dir).toArrow()
    vehicle_days_sql = "SELECT bus_id, timestamp::DATE AS day, uniqueid, count(*) AS ping_count FROM telemetry GROUP BY ALL"
    assert_same_rows(
        scored.select(["bus_id", "day", "uniqueid", "ping_count"]),
        plain.query(vehicle_days_sql),
    )
    assert (
        scored["score"].null_count == 0
        and 0 < scored["abnormal"].to_numpy().mean() < 0.1
    )


def test_route_shape_recovers_undersampled_corner_and_ignores_detour(spark):
    rng, ping_rows = np.random.default_rng(4), []
    for trip in range(30):
        for ping_index, distance in enumerate(
            np.arange(rng.uniform(0, 200), 4000, 200)
        ):
            detour = 500 if trip == 0 and 600 < distance < 1400 else 0
            east, north = np.array(
                [min(distance, 2000), max(distance - 2000, 0) - detour]
            ) + rng.normal(0, 6, 2)
            ping_rows.append(
                make_ping(
                    30 * ping_index,
                    east,
                    north + (7000 if ping_index == trip else 0),
                    uniqueid=str(trip),
                )
            )
    trip_points_df = route_shapes.sample_trip_points(
        pings(spark, ping_rows), make_network_index(spark, [stop(1, 0)], []).route_zones
    )
    shape = collect_rows(
        route_shapes.learn_shapes(materialize(trip_points_df)),
        "position",
        "lon",
        "lat",
        "metres",
    )
    line = np.array([to_metres(lon, lat) for _, lon, lat, _ in shape])
    expected_line = np.array([0, 2000, 2000 + 2000j])
    assert (
        distances_to_segments(line, expected_line[:-1], expected_line[1:])
        .min(axis=1)
        .max()
        < 20
    )
    assert distances_to_segments(expected_line[1:2], line[:-1], line[1:]).min() < 30
    assert abs(line[0]) < 300 and shape[-1][3] == pytest.approx(4000, rel=0.1)


def test_route_shapes_fit_pings_of_held_out_day(spark, data_dir):
    source = Warehouse(spark, data_dir)
    zones_df = projection.route_zones(source.routes.read(), source.stops.read())
    train_df, test_df = hold_out_latest_day(
        source.pings().where(F.col("direction").isNotNull())
    )
    shapes_df = route_shapes.learn_shapes(
        materialize(route_shapes.sample_trip_points(train_df, zones_df))
    ).drop("city_id")
    vertices, points = (
        projection.project_in_bounds(df.join(zones_df, "bus_id")).toArrow().to_pandas()
        for df in (shapes_df, test_df)
    )
    lines = vertices.sort_values("position").groupby(["bus_id", "direction"])
    distances = []
    for key, held_out in points.groupby(["bus_id", "direction"]):
        line = (lines.get_group(key).x + 1j * lines.get_group(key).y).to_numpy()
        distances.extend(
            distances_to_segments(
                (held_out.x + 1j * held_out.y).to_numpy(), line[:-1], line[1:]
            ).min(axis=1)
        )
    assert np.median(distances) < 8 and np.percentile(distances, 85) < 30


def test_shape_refinement_does_not_reshuffle_trip_points(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    ping_rows = [
        make_ping(30 * n, 200 * n, uniqueid=vehicle_id)
        for n in range(6)
        for vehicle_id in "ab"
    ]
    trip_points_df = route_shapes.sample_trip_points(
        pings(spark, ping_rows), make_network_index(spark, [stop(1, 0)], []).route_zones
    )
    shape_df = route_shapes.learn_shapes(trip_points_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(shape_df)
    assert collect_rows(shape_df, "position", "round(metres)", "support") == [
        (n + 1, 200 * n, 2) for n in range(5)
    ]


def test_trip_points_are_deduplicated_across_midnight(spark):
    midnight = 16 * 3600
    trajectory = [
        (-5000, 200),
        (-4970, 0),
        (-700, 400),
        (-600, 0),
        (0, 0),
        (30, 200),
        (5000, 200),
        (5030, 0),
    ]
    ping_rows = [make_ping(midnight + second, east) for second, east in trajectory]
    trip_points_df = route_shapes.sample_trip_points(
        pings(spark, ping_rows), make_network_index(spark, [stop(1, 0)], []).route_zones
    )
    assert [
        count for _, count in collect_rows(trip_points_df.groupBy("trip").count())
    ] == [1, 2, 1]
