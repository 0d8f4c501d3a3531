"""Tests that plans for large and skewed data match the baseline results and use the expected physical operators."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from legwork import schemas
from legwork.jobs.legs import load_network_index
from legwork.operators import legs, pings, sequences
from legwork.operators.sequences import OrderedGroups, sorted_ranges
from legwork.runtime import files, scratch, sizing
from legwork.sources.warehouse import Warehouse
from tests.builders import DAY, overwrite_table, make_df, make_ping
from tests.support import QUERIES, assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "detect_legs",
        "leg_lengths",
        "off_network_episodes",
        "position_jumps",
        "route_trips",
        "route_stop_sequences",
        "stop_headways",
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, tiny_dir, tiny_plain, as_if_large, name
):
    assert_same_rows(QUERIES[name](spark, tiny_dir), tiny_plain.result(name))


@pytest.mark.parametrize(
    "name",
    [
        "simplify_trajectories",
        "match_pings_to_road_paths",
        "detect_abnormal_vehicle_days",
    ],
)
def test_queries_without_reference_sql_match_across_plans(
    spark, tiny_dir, request, name
):
    expected = QUERIES[name](spark, tiny_dir).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(QUERIES[name](spark, tiny_dir), expected)


def test_split_running_count_handles_partition_boundaries_duplicates_and_nulls(spark):
    choose = random.Random(1).choice
    rows = [
        (choose("aaaab"), choose([5] * 20 + list(range(30))), choose([1, 2, None]))
        for _ in range(600)
    ]
    ordered_groups = OrderedGroups(["key"], ["time", "value"], split=True)
    df = make_df(spark, "key string, time int, value int", rows)
    counted_df = ordered_groups.with_count(
        df, "run", "previous IS NULL OR NOT previous.value <=> value", carried=["value"]
    )
    expected = []
    for key in "ab":
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1], row[2] or 3),
        )
        run_starts = (
            previous is None or previous[2] != row[2]
            for previous, row in zip([None, *group], group)
        )
        expected += [
            (*row, run) for row, run in zip(group, accumulate(map(int, run_starts)))
        ]
    assert collect_rows(counted_df, "key", "time", "value", "run") == expected


def test_sorted_ranges_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 80_000, numPartitions=16).selectExpr("'same' AS key")
    sizes_df = (
        sorted_ranges(duplicates_df, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(collect_rows(sizes_df, "count")) <= (20_000,)


def test_broadcast_index_plan_shuffles_pings_once_without_python_udfs(
    spark, tiny_dir, settings
):
    settings({sizing.SMALL_INPUT_BYTES: 0})
    source = Warehouse(spark, tiny_dir)
    plan = get_physical_plan(
        legs.apply_per_vehicle_day(
            source.pings(), load_network_index(source), legs.detect
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert not [
        token
        for token in ("Cartesian", "NestedLoop", "SinglePartition", "Python", "gosnum")
        if token in plan
    ]


def test_non_broadcast_spatial_joins_share_one_ping_shuffle(
    spark, tiny_dir, as_if_large
):
    plan = get_physical_plan(QUERIES["nearest_stop"](spark, tiny_dir))
    salted_exchanges = re.findall(
        r"Exchange hashpartitioning\(city_id#\w+, cell#\w+, lane#\w+, 8\)", plan
    )
    assert "Broadcast" not in plan
    assert len(salted_exchanges) == 1 + 3


@pytest.mark.parametrize("name", ["nearest_stop", "road_speeds"])
def test_coordinate_projection_is_not_inlined_into_filters(spark, tiny_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, tiny_dir))
    assert "ATAN2" in plan and not re.search(r"Filter .*ATAN2", plan)


def test_road_speeds_use_one_spatial_join(spark, tiny_dir, settings):
    settings({sizing.SMALL_INPUT_BYTES: 0})
    plan = get_physical_plan(QUERIES["road_speeds"](spark, tiny_dir))
    assert len(re.findall(r"Join \[city_id#\w+, cell#", plan)) == 1


def test_skewed_groups_are_detected_in_one_pass(spark, as_if_large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = (
        spark.range(100)
        .selectExpr("greatest(id, 50) AS key")
        .mapInArrow(count_rows, "key long")
    )
    flagged_df = sizing.apply_by_group_size(
        df,
        ["key"],
        lambda subset_df, split: subset_df.withColumn("split", F.lit(split)),
    )
    assert rows_scanned.value == 100
    assert collect_rows(flagged_df.groupBy("split").count()) == [
        (False, 49),
        (True, 51),
    ]


def test_long_history_is_partitioned_by_day_and_carries_state_across_days(
    spark, as_if_large, settings, monkeypatch
):
    settings({sizing.MAX_GROUP_ROWS: 150})
    monkeypatch.delattr(sequences, "sorted_ranges")
    midnight = 16 * 3600
    ping_rows = [make_ping(600 * n) for n in range(400)] + [
        make_ping(midnight + 5 * 86_400 + n, 900 * n) for n in (-1, 0)
    ]
    history_df = make_df(spark, schemas.TELEMETRY_SCHEMA, ping_rows)
    assert collect_rows(pings.route_trips(history_df), "trip", "ping_count") == [
        (1, 400),
        (2, 2),
    ]
    jumps_df = pings.position_jumps(history_df)
    assert collect_rows(jumps_df, "hour(previous_timestamp)", "hour(timestamp)") == [
        (23, 0)
    ]
    assert re.search(
        r"windowspecdefinition\(uniqueid#\w+, day#", get_physical_plan(jumps_df)
    )


def test_day_filter_prunes_partitions(warehouse):
    overwrite_table(warehouse.telemetry, [make_ping(0), make_ping(86_400)])
    day_df = warehouse.pings([DAY])
    assert [f"day={DAY}" in path for path in day_df.inputFiles()] == [True]
    assert collect_rows(day_df, "day") == [(DAY,)]


def test_day_filter_is_pushed_down_on_unpartitioned_table(spark, tiny_dir):
    assert "PushedFilters: [IsNotNull(timestamp), Greater" in get_physical_plan(
        Warehouse(spark, tiny_dir).pings([DAY])
    )


def test_replace_days_rejects_unpartitioned_table(warehouse):
    overwrite_table(
        warehouse.table("telemetry", warehouse.telemetry.schema), [make_ping(0)]
    )
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.telemetry.replace_days(warehouse.pings())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_cleanup_removes_only_scratch_tables_created_in_scope(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.tidying(spark):
        scoped_dfs = [
            scratch.materialize(spark.range(3)),
            *scratch.materialize_all(spark.range(3), spark.range(4)),
        ]
        scoped_paths = [path for df in scoped_dfs for path in df.inputFiles()]
    assert existing_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_paths)


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    result_df = scratch.materialize_with_cleanup(spark, build)
    assert collect_rows(result_df) == [(1,), (2,)] and not files.exists(
        spark, intermediate_dfs[0].inputFiles()[0]
    )
