"""Tests that the generic joins match brute-force results and distribute skewed keys across tasks."""

import random
from datetime import timedelta

from legwork.operators import joins
from legwork.runtime import sizing
from tests.builders import START, make_df
from tests.support import max_task_row_fraction, get_physical_plan, collect_rows


def test_balanced_join_distributes_skewed_key_across_tasks(spark, as_if_large):
    left = (
        [("hub", n) for n in range(150)]
        + [("wide", 0), ("alone", 1)]
        + [("tall", n) for n in range(99)]
    )
    right = (
        [("hub", n) for n in range(120)]
        + [("tall", 5), ("other", 1)]
        + [("wide", n) for n in range(99)]
    )
    input_dfs = make_df(spark, "key string, a int", left), make_df(
        spark, "key string, b int", right
    )
    joined_df = joins.balanced_join(*input_dfs, ["key"], "a != b")
    assert collect_rows(joined_df) == sorted(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key and a != b
    )
    assert max_task_row_fraction(joined_df) < 0.3


def test_as_of_join_skips_events_with_same_owner(spark, either_plan):
    rng = random.Random(1)
    probes, events = (
        [
            (rng.choice(keys), rng.randrange(300), rng.choice("xxxxxxxxyz"))
            for _ in range(size)
        ]
        for keys, size in (("aaaaaabc", 400), ("aaaaaabd", 90))
    )
    input_dfs = (
        make_df(spark, "key string, time int, owner string", rows)
        for rows in (probes, events)
    )
    joined_df = joins.join_next_other_owner_event(*input_dfs, ["key"])
    expected = [
        (
            key,
            time,
            owner,
            min(
                (t for k, t, o in events if k == key and t >= time and o != owner),
                default=None,
            ),
        )
        for key, time, owner in probes
    ]
    assert collect_rows(joined_df) == sorted(expected)


def test_as_of_join_plan_has_no_join_operator(spark):
    df = make_df(
        spark,
        "key string, time int, owner string",
        [("a", n, str(n)) for n in range(50)],
    )
    assert "Join" not in get_physical_plan(
        joins.join_next_other_owner_event(df, df, ["key"])
    )


def test_interval_join_matches_nested_short_and_long_intervals_with_inclusive_bounds(
    spark, either_plan
):
    rng = random.Random(2)
    durations = [0, 1e-6, 1, 67, 68, 3000, 10**5, 10**8, -5] * 8
    starts = [START + timedelta(seconds=rng.uniform(0, 10**4)) for _ in durations]
    intervals = [
        (n % 2, n, start, start + timedelta(seconds=durations[n]))
        for n, start in enumerate(starts)
    ]
    points = [
        (interval[0], bound + timedelta(microseconds=offset))
        for interval in intervals
        for bound in interval[2:]
        for offset in (-1, 0, 1)
    ]
    intervals_df = make_df(
        spark,
        "key int, name int, started timestamp_ntz, ended timestamp_ntz",
        intervals,
    )
    joined_df = joins.interval_join(
        make_df(spark, "key int, moment timestamp_ntz", points),
        intervals_df,
        ["key"],
        "moment",
    )
    expected = [
        (ts, name)
        for key, ts in points
        for interval_key, name, start, end in intervals
        if interval_key == key and start <= ts <= end
    ]
    assert collect_rows(joined_df, "moment", "name") == sorted(expected)


def test_fits_broadcast_checks_byte_size_even_for_few_rows(spark, settings):
    settings({sizing.MAX_BROADCAST_BYTES: 5000})
    wide_df = spark.range(3).selectExpr(
        "id", "array(struct(repeat('x', 2000) AS text), NULL) AS `odd name`"
    )
    assert sizing.fits_broadcast(wide_df.limit(2)) and not sizing.fits_broadcast(
        wide_df
    )
    assert sizing.fits_broadcast(spark.range(300)) and not sizing.fits_broadcast(
        spark.range(400)
    )
