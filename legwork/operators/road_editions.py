"""Change detection between two snapshots of the unclipped roads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.functions import geo, wkt
from legwork.operators import projection
from legwork.operators.matching import cell_size, explode_to_cells
from legwork.operators.roads import ROAD_KEY, segments_from_wkt
from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, repartition_if_small

RESHAPE_TOLERANCE_METRES = 10.0


def _find_reshaped_roads(road_pairs: DataFrame, tolerance_metres: float) -> DataFrame:
    """Return keys of roads where a vertex of either line is over `tolerance_metres` from the other or can't be projected.

    Each vertex is joined only to the other line's segments in the same grid cell, so the cost is
    linear in length, even for a ring road. Lines with identical WKT are projected but not compared.
    """
    geometries_expr = "if(old.wkt = new.wkt, array(new.wkt), array(new.wkt, old.wkt))"
    lines = repartition_if_small(road_pairs, *ROAD_KEY).selectExpr(
        *ROAD_KEY,
        f"{projection.utm_zone_expr(wkt.first_lon('new.wkt'))} AS utm",
        "old.wkt != new.wkt AS differs",
        "1 AS first_segment",
        f"posexplode({geometries_expr}) AS (edition, wkt)",
    )
    projected = projection.project(segments_from_wkt(lines), ends=("1", "2"))
    segments = materialize(
        projected.selectExpr(
            *ROAD_KEY, "differs", "edition", "segment", "x1", "y1", "x2", "y2"
        )
        .selectExpr("*", "x1 IS NULL OR x2 IS NULL AS out_of_reach")
        .filter("differs OR out_of_reach")
    )
    valid_segments = segments.filter("NOT out_of_reach").select(
        *ROAD_KEY, "edition", "segment", "x1", "y1", "x2", "y2"
    )
    endpoints_expr = "slice(array(struct(x2 AS x, y2 AS y), struct(x1 AS x, y1 AS y)), 1, if(segment = 1, 2, 1))"
    vertices = valid_segments.selectExpr(
        *ROAD_KEY, "1 - edition AS edition", f"inline({endpoints_expr})"
    )
    vertices = vertices.selectExpr(
        "*", f"{geo.point_to_cell_id('x', 'y', cell_size(tolerance_metres))} AS cell"
    )
    same_cell = " AND ".join(
        f"vertex.{key} = line.{key}" for key in (*ROAD_KEY, "edition", "cell")
    )
    is_close = F.expr(
        f"{same_cell} AND {geo.segment_distance()} <= {tolerance_metres}D"
    )
    unmatched = vertices.alias("vertex").join(
        explode_to_cells(valid_segments, tolerance_metres).alias("line"),
        is_close,
        "left_anti",
    )
    return (
        unmatched.select(*ROAD_KEY)
        .union(segments.filter("out_of_reach").select(*ROAD_KEY))
        .distinct()
    )


def compare_editions(
    old_roads: DataFrame,
    new_roads: DataFrame,
    tolerance_metres: float = RESHAPE_TOLERANCE_METRES,
) -> DataFrame:
    """Return every road in either snapshot with its `change` type and latest `name, highway, wkt`.

    A city missing from the new snapshot was probably not fetched, so its roads are `kept` rather than `removed`.
    Otherwise `change` is the first that applies of `added`, `removed`, `reshaped`, `reclassified`, `renamed` and
    `same`. A road is reshaped if its geometries can't be compared or differ by more than `tolerance_metres`,
    measured in the UTM zone of the new geometry's first vertex.
    """
    old, new = (
        roads.selectExpr(*ROAD_KEY, f"struct(name, highway, wkt) AS {alias}")
        for alias, roads in (("old", old_roads), ("new", new_roads))
    )
    road_pairs = materialize(old.join(new, ROAD_KEY, "full"))
    fetched_cities = materialize(
        road_pairs.filter("new IS NOT NULL")
        .selectExpr("city_id", "true AS fetched")
        .distinct()
    )
    reshaped = _find_reshaped_roads(
        road_pairs.filter("old IS NOT NULL AND new IS NOT NULL"), tolerance_metres
    )
    change_expr = f"""CASE
        WHEN fetched IS NULL THEN 'kept'
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN reshaped OR {wkt.is_linestring("old.wkt")} IS NOT TRUE THEN 'reshaped'
        WHEN NOT old.highway <=> new.highway THEN 'reclassified'
        WHEN NOT old.name <=> new.name THEN 'renamed'
        ELSE 'same'
    END"""
    return (
        road_pairs.join(broadcast_if_small(fetched_cities), "city_id", "left")
        .join(
            broadcast_if_small(
                materialize(reshaped.selectExpr("*", "true AS reshaped"))
            ),
            ROAD_KEY,
            "left",
        )
        .selectExpr(*ROAD_KEY, f"{change_expr} AS change", "coalesce(new, old) AS road")
        .select(*ROAD_KEY, "change", "road.*")
    )
