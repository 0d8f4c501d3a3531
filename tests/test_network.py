"""Tests for building stops, hulls and roads from map responses. All responses are synthetic."""

import pytest
from pyspark.sql import functions as F
from legwork.operators import roads
from legwork.sources.warehouse import Table
from tests.builders import make_df, make_response, stop
from tests.support import collect_rows

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]


def make_node(node_id: int, lon: float, lat: float, /, **tags) -> dict:
    return {"type": "node", "id": node_id, "lon": lon, "lat": lat, "tags": tags}


def make_way(way_id: int, node_ids: list[int] | None, **tags) -> dict:
    return {
        "type": "way",
        "id": way_id,
        "nodes": node_ids,
        "tags": {"highway": "primary"} | tags,
    }


def make_map_response(
    fetch_id: int, kind: str, elements: list, area: str = "Omsk"
) -> dict:
    return make_response(fetch_id, {"elements": elements}, area=area, kind=kind)


@pytest.fixture
def square(spark):
    vertices = [
        (1, n, float(lon), float(lat)) for n, (lon, lat) in enumerate(SQUARE, 1)
    ]
    return make_df(
        spark, "city_id bigint, position int, lon double, lat double", vertices
    )


def make_unclipped_roads_df(spark, road_rows: list[tuple]):
    def parse_vertices(wkt: str) -> list[tuple]:
        return [
            tuple(map(float, vertex.split()))
            for vertex in wkt.strip("LINESTRING ()").split(",")
        ]

    schema = "city_id bigint, id bigint, name string, highway string, vertices array<struct<lon: double, lat: double>>"
    return make_df(
        spark,
        schema,
        [
            (city_id, road_id, None, "primary", parse_vertices(wkt))
            for city_id, road_id, wkt in road_rows
        ],
    )


def test_clip_spreads_skewed_city_across_partitions_with_same_result(
    spark, square, request
):
    roads_df = make_unclipped_roads_df(
        spark, [(1, n, f"LINESTRING (2 1,{n % 9} 2,2 3)") for n in range(400)]
    )
    broadcast_rows = collect_rows(roads.clip(roads_df, square))
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    assert collect_rows(roads.clip(roads_df, square)) == broadcast_rows
    assert max(
        collect_rows(
            roads.with_hull(roads_df, square).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    ) < (200,)


def test_roads_are_clipped_at_hull_boundary(spark, square):
    cases = {
        "LINESTRING (1 1,1 1,3 1,3 3,1 1)": [
            "LINESTRING (1.0 1.0,1.0 1.0,3.0 1.0,3.0 3.0,1.0 1.0)"
        ],
        "LINESTRING (2 1,6 2,2 3)": [
            "LINESTRING (2.0 1.0,4.0 1.5)",
            "LINESTRING (4.0 2.5,2.0 3.0)",
        ],
        "LINESTRING (-2 2,6 2)": ["LINESTRING (0.0 2.0,4.0 2.0)"],
        "LINESTRING (-1 0,5 0)": ["LINESTRING (0.0 0.0,4.0 0.0)"],
        "LINESTRING (3 5,5 3)": ["LINESTRING (4.0 4.0,4.0 4.0)"],
        "LINESTRING (3 1,4 2,3 3)": ["LINESTRING (3.0 1.0,4.0 2.0,3.0 3.0)"],
        "LINESTRING (3 6,6 3,6 3)": [],
    }
    segments_df = roads.clip(
        make_unclipped_roads_df(
            spark,
            [(city_id, n, wkt) for n, wkt in enumerate(cases) for city_id in (1, 2)],
        ),
        square,
    )
    parts_df = roads.join_parts(segments_df)
    expected = [
        (1, n, part, wkt)
        for n, part_wkts in enumerate(cases.values())
        for part, wkt in enumerate(part_wkts, 1)
    ]
    assert collect_rows(parts_df, "city_id", "id", "part", "wkt") == expected
    assert collect_rows(
        roads.segments_from_wkt(parts_df), *segments_df.columns
    ) == collect_rows(segments_df)
