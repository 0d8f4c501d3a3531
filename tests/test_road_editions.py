"""Tests for merging a new map edition into the stored roads, checked against brute-force vertex-to-segment distances."""

import re

import numpy as np
import pytest

from legwork import schemas
from legwork.operators import projection, road_editions
from legwork.plans import network as queries
from tests.builders import make_df, make_road
from tests.support import distances_to_segments, collect_rows


def collect_road_changes(
    spark, old_roads: list[dict], new_roads: list[dict]
) -> dict[int, str]:
    changes_df = road_editions.compare_editions(
        make_df(spark, schemas.ROADS_SCHEMA, old_roads),
        make_df(spark, schemas.ROADS_SCHEMA, new_roads),
    )
    return dict(collect_rows(changes_df, "id", "change"))


def make_road_from_points(road_id: int, points: np.ndarray) -> dict:
    return make_road(road_id, *zip(points.real.tolist(), points.imag.tolist()))


def hausdorff_distance(line_a: np.ndarray, line_b: np.ndarray) -> float:
    return max(
        distances_to_segments(a, b[:-1], b[1:]).min(axis=1).max()
        for a, b in ((line_a, line_b), (line_b, line_a))
    )


def test_each_road_gets_first_matching_change_type(spark):
    straight = [(0, 0), (1000, 0)]
    out_of_bounds = [(0, 0), (3_000_000, 0)]
    cases = {
        1: (straight, [(1000, 0), (400, 9.99), (400, 9.99), (0, 0)], {}, "same"),
        2: (
            straight,
            [(0, 0), (400, 10.01), (1000, 0)],
            {"highway": "trunk"},
            "reshaped",
        ),
        3: (straight, [(10.01, 0), (1000, 0)], {}, "reshaped"),
        4: (straight, [(0, 0), (1010.01, 0)], {}, "reshaped"),
        5: ([(0, 0)], straight, {}, "reshaped"),
        6: (out_of_bounds, out_of_bounds, {}, "reshaped"),
        7: (straight, straight, {"highway": None, "name": "New"}, "reclassified"),
        8: (straight, straight, {"name": ""}, "renamed"),
        9: (
            [(3_000_000, 0), (3_000_100, 0)],
            [(3_000_000, 5), (3_000_100, 5)],
            {},
            "same",
        ),
    }
    old_roads = [make_road(road_id, *case[0]) for road_id, case in cases.items()] + [
        make_road(20),
        make_road(21, city_id=2),
    ]
    new_roads = [
        make_road(road_id, *case[1], **case[2]) for road_id, case in cases.items()
    ] + [make_road(22, *straight, city_id=3)]
    expected = {road_id: case[3] for road_id, case in cases.items()} | {
        20: "removed",
        21: "kept",
        22: "added",
    }
    assert collect_road_changes(spark, old_roads, new_roads) == expected


def test_reshape_detection_matches_brute_force_including_long_rings(spark, either_plan):
    rng, pairs = np.random.default_rng(1), []
    for _ in range(80):
        old_line = np.cumsum(
            rng.choice([20, 300, 2000]) * np.exp(2j * rng.random(rng.integers(2, 8)))
        )
        pairs.append(
            (
                old_line,
                old_line
                + rng.uniform(0, 13, len(old_line))
                * np.exp(7j * rng.random(len(old_line))),
            )
        )
    coarse_ring, fine_ring = (
        4000 * np.exp(2j * np.pi * np.linspace(0, 1, count)) for count in (1500, 2100)
    )
    pairs += [
        (coarse_ring, fine_ring[::-1] * (1 + offset / 4000 * (np.arange(2100) == 1234)))
        for offset in (9.9, 10.1)
    ]
    expected = {
        road_id: "reshaped" if hausdorff_distance(*pair) > 10 else "same"
        for road_id, pair in enumerate(pairs)
    }
    assert (
        list(expected.values())[-2:] == ["same", "reshaped"]
        and list(expected.values()).count("same") > 20
    )
    assert (
        collect_road_changes(
            spark,
            *(
                [make_road_from_points(n, pair[side]) for n, pair in enumerate(pairs)]
                for side in (0, 1)
            ),
        )
        == expected
    )


def test_merge_roads_matches_brute_force(spark, data_dir, plain):
    old_roads, new_roads = (
        {
            (row["city_id"], row["id"]): (row["name"], row["highway"], row["wkt"])
            for row in table.to_pylist()
        }
        for table in (plain.query("FROM roads"), plain.result("assemble_roads"))
    )
    valid_keys = {
        (row["city_id"], row["id"]) for row in plain.result("road_segments").to_pylist()
    }
    vertices = []
    for key in valid_keys & new_roads.keys():
        lines = [
            np.array(re.findall(r"-?[\d.]+", edition[key][2]), float).reshape(-1, 2)
            for edition in (old_roads, new_roads)
        ]
        utm = 32600 + int((lines[1][0, 0] + 186) // 6)
        vertices += [
            (*key, side, n, utm, *vertex)
            for side in (0, 1)
            for n, vertex in enumerate(lines[side].tolist())
        ]
    schema = (
        "city_id long, id long, side int, number int, utm int, lon double, lat double"
    )
    projected_vertices = (
        projection.project(make_df(spark, schema, vertices))
        .toPandas()
        .sort_values("number")
    )
    lines = {
        key: (group.x + 1j * group.y).to_numpy()
        for key, group in projected_vertices.groupby(["city_id", "id", "side"])
    }

    def classify_change(key: tuple) -> str:
        if key not in new_roads:
            return (
                "removed"
                if any(city_id == key[0] for city_id, _ in new_roads)
                else "kept"
            )
        if key not in old_roads:
            return "added"
        if (
            key not in valid_keys
            or not hausdorff_distance(lines[*key, 0], lines[*key, 1]) <= 10
        ):
            return "reshaped"
        return (
            "reclassified"
            if old_roads[key][1] != new_roads[key][1]
            else "renamed" if old_roads[key][0] != new_roads[key][0] else "same"
        )

    expected = [
        (*key, classify_change(key), *values)
        for key, values in sorted((old_roads | new_roads).items())
    ]
    assert (
        len({row[2] for row in expected}) >= 5
        and collect_rows(queries.merge_roads(spark, data_dir)) == expected
    )
