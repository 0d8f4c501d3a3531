"""Distance joins between pings and a city's stops and roads.

Space is partitioned into square cells, as in Patel and DeWitt, "Partition Based Spatial-Merge Join" (1996).
A ping lies in one cell; a stop or segment is replicated to every cell within the radius of it. Each
distance query is then an equi-join on city and cell with an exact distance predicate.

Pings have no unique key to group matches by. The nearest stop is therefore found with a join (within the
radius) and an anti-join (no stop is nearer) on the same keys, which avoids reshuffling the pings.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions import geo
from legwork.operators import projection
from legwork.operators.joins import balanced_join
from legwork.operators.sequences import with_copies
from legwork.runtime import sizing
from legwork.runtime.scratch import materialize, materialize_all

RADIUS_METRES = 50.0
STOPPING_SPEED = 15
TIE_METRES = 0.001

_MIN_CELL_METRES = 200.0
_SAMPLES_PER_SALT = 1000

_CELL_JOIN_CONDITION = "point.city_id = shape.city_id AND point.cell = shape.cell AND point.lane = shape.lane"
_STOP_DISTANCE = geo.distance("x", "y", "centre_x", "centre_y")
_SEGMENT_DISTANCE = geo.segment_distance()


def cell_size(radius: float) -> float:
    """Return the cell side length for joins within `radius`. Any size gives the same matches."""
    return max(_MIN_CELL_METRES, 2.0 * radius)


def explode_to_cells(segments: DataFrame, radius: float) -> DataFrame:
    """Return one row per segment, as a `segment_frame`, and `cell` that may hold a point within `radius` of it.

    Each grid column gets only the grid rows that the segment passes there, so the cell count of a long
    diagonal is proportional to its length and not to its bounding box.
    """
    size = cell_size(radius)

    def interpolate_y(x: str, y_if_vertical: str) -> str:
        return f"if(x1 = x2, {y_if_vertical}, y1 + (y2 - y1) * least(1, greatest(0, ({x} - x1) / (x2 - x1))))"

    def get_cell_range(a: str, b: str) -> tuple[str, str]:
        return (
            f"floor((least({a}, {b}) - {radius}D) / {size}D)",
            f"floor((greatest({a}, {b}) + {radius}D) / {size}D)",
        )

    row_range = get_cell_range(
        interpolate_y(f"strip * {size}D - {radius}D", "y1"),
        interpolate_y(f"(strip + 1) * {size}D + {radius}D", "y2"),
    )
    return (
        segments.selectExpr("*", *geo.segment_frame())
        .selectExpr(
            "*", f"explode(sequence({', '.join(get_cell_range('x1', 'x2'))})) AS strip"
        )
        .selectExpr(
            "*",
            f"explode(sequence({', '.join(geo.cell_id('strip', row) for row in row_range)})) AS cell",
        )
        .selectExpr("* EXCEPT (strip, x1, y1, x2, y2)", "0 AS lane")
    )


def join_nearby_stops(
    segments: DataFrame, stops: DataFrame, radius: float
) -> DataFrame:
    """Join each segment, as a `segment_frame`, to every stop of its city within `radius`, adding the distance as `metres`.

    `stops` is a materialized table with `city_id, x, y`. A stop lies in one cell, so no pair is duplicated.
    """
    stop_cells = stops.selectExpr(
        "*", f"{geo.point_to_cell_id('x', 'y', cell_size(radius))} AS cell"
    )
    pairs = balanced_join(
        explode_to_cells(segments, radius), stop_cells, ["city_id", "cell"]
    )
    return pairs.selectExpr(
        "* EXCEPT (cell, lane)", f"{_SEGMENT_DISTANCE} AS metres"
    ).filter(f"metres <= {radius}D")


@dataclass(frozen=True)
class NetworkIndex:
    """A spatial grid index of the stops and drivable segments of all cities, built for one radius.

    `shapes` holds both, with stops as zero-length segments, and `stops` holds only the stops. `rivals`
    is the right side of the nearest-stop anti-join; a materialized index deduplicates it by position, so
    that co-located stops aren't all compared with each other. Skewed cells are salted: `lanes` holds
    their number of salt buckets, and each bucket (`lane`) gets its own copy of the cell's contents.
    """

    radius: float
    route_zones: DataFrame
    stops: DataFrame
    rivals: DataFrame
    shapes: DataFrame
    lanes: DataFrame | None = None
    is_broadcast: bool = False

    @classmethod
    def build(
        cls,
        routes: DataFrame,
        stops: DataFrame,
        segments: DataFrame | None = None,
        radius: float = RADIUS_METRES,
    ) -> "NetworkIndex":
        """Index `stops` and `segments`, both in degrees. The index is evaluated lazily."""
        if radius < 0:
            raise ValueError("the radius can't be negative")
        points = projection.project_stops(stops).selectExpr(
            "city_id",
            "id AS stop_id",
            "name AS stop_name",
            "x AS x1",
            "y AS y1",
            "x AS x2",
            "y AS y2",
        )
        shapes = stop_cells = explode_to_cells(points, radius)
        if segments is not None:
            lines = projection.project_segments(segments, stops).selectExpr(
                "city_id", "id AS road_id", "segment", "x1", "y1", "x2", "y2"
            )
            shapes = explode_to_cells(lines, radius).unionByName(
                stop_cells, allowMissingColumns=True
            )
        zones = projection.route_zones(routes, stops)
        return cls(
            radius, zones, stop_cells, stop_cells, shapes.drop("stop_id", "stop_name")
        )

    def stored(self) -> "NetworkIndex":
        """Materialize the index, and broadcast it if its actual size allows. Otherwise pings are shuffled by cell."""
        if self.is_broadcast or self.lanes is not None:
            return self
        stops_by_position = self.rivals.groupBy(
            "city_id", "cell", "lane", "centre_x", "centre_y"
        )
        deduplicated_stops = stops_by_position.agg(F.min("stop_id").alias("stop_id"))
        zones, *cell_tables = materialize_all(
            self.route_zones, self.stops, deduplicated_stops, self.shapes
        )
        index = NetworkIndex(
            self.radius, sizing.broadcast_if_small(zones), *cell_tables
        )
        if sizing.fits_broadcast(index.shapes):
            return replace(index._with_cells(F.broadcast), is_broadcast=True)
        return index

    def balanced_for(self, pings: DataFrame) -> "NetworkIndex":
        """Salt the cells in which `pings` are skewed, such as depots, unless the index is broadcast.

        Bucket counts are estimated from a sample. Sampling error affects load balance, never the matches.
        """
        if self.is_broadcast:
            return self
        rows_per_salt = sizing.limit(pings.sparkSession, sizing.MAX_GROUP_ROWS)
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        skewed_cells = (
            self._keyed(self.locate(pings.sample(fraction, seed=0)))
            .groupBy("city_id", "cell")
            .agg(F.expr(f"int(ceil(count(*) / {fraction * rows_per_salt}D)) AS lanes"))
            .filter("lanes > 1")
        )
        salt_counts = sizing.broadcast_if_small(materialize(skewed_cells))

        def replicate_per_salt(shapes: DataFrame) -> DataFrame:
            all_salts_expr = "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
            return shapes.join(salt_counts, ["city_id", "cell"], "left").selectExpr(
                "* EXCEPT (lane, lanes)", all_salts_expr
            )

        return replace(self._with_cells(replicate_per_salt), lanes=salt_counts)

    def sized_for(self, pings: DataFrame) -> "NetworkIndex":
        """Choose the join strategy before any ping is shuffled. For small inputs, let Spark decide at runtime."""
        if sizing.is_small_input(pings):
            return replace(
                self, route_zones=sizing.broadcast_if_small_input(self.route_zones)
            )
        return self.stored().balanced_for(pings)

    def locate(self, pings: DataFrame) -> DataFrame:
        """Add `city_id, utm, x, y`, and drop the pings that can't be given a city and a position."""
        return projection.project_in_bounds(pings.join(self.route_zones, "bus_id"))

    def join(
        self, points: DataFrame, shapes: DataFrame, condition: str, how: str
    ) -> DataFrame:
        """Join each `point` to the `shape`s of its cell that meet `condition`."""
        projection.require_projected(points)
        join_condition = F.expr(f"{_CELL_JOIN_CONDITION} AND ({condition})")
        return (
            self._keyed(points)
            .alias("point")
            .join(shapes.alias("shape"), join_condition, how)
        )

    def join_in_blocks(
        self, points: DataFrame, shapes: DataFrame, condition: str, num_tasks: int
    ) -> DataFrame:
        """Partition the points by `block` into `num_tasks` partitions, then run an inner `join` without reshuffling them.

        Unless the index is broadcast, each block gets a copy of just the cells that its points lie in.
        """
        index = replace(self, lanes=None)
        if not self.is_broadcast:
            block_cells = (
                index._keyed(points)
                .select("city_id", "cell", "lane", "block")
                .distinct()
            )
            block_shapes = materialize(
                shapes.join(block_cells, ["city_id", "cell", "lane"])
            )
            shapes = block_shapes.repartitionById(num_tasks, "block").hint(
                "shuffle_hash"
            )
            condition = f"point.block = shape.block AND ({condition})"
        return index.join(
            points.repartitionById(num_tasks, "block"), shapes, condition, "inner"
        )

    @property
    def roads(self) -> DataFrame:
        return self.shapes.filter("road_id IS NOT NULL")

    def _with_cells(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> "NetworkIndex":
        return replace(
            self,
            stops=transform(self.stops),
            rivals=transform(self.rivals),
            shapes=transform(self.shapes),
        )

    def _keyed(self, points: DataFrame) -> DataFrame:
        """Add the join keys. Keys from an earlier join on the same grid are kept, so that its shuffle is reused."""
        grid_metadata = {
            "size": cell_size(self.radius),
            "lanes": 0 if self.lanes is None else self.lanes.semanticHash(),
        }
        if "cell" in points.columns and points.schema["cell"].metadata == grid_metadata:
            return points
        cell_expr = F.expr(
            f"coalesce({geo.point_to_cell_id('x', 'y', cell_size(self.radius))}, 0)"
        )
        points = points.drop("cell", "lane").select(
            "*", cell_expr.alias("cell", metadata=grid_metadata)
        )
        if self.lanes is None:
            return points.selectExpr("*", "0 AS lane")
        # Salt by input partition, so duplicate pings can spread across buckets and a retry assigns the same salt.
        salt_expr = "pmod(spark_partition_id(), coalesce(lanes, 1)) AS lane"
        return points.join(self.lanes, ["city_id", "cell"], "left").selectExpr(
            *points.columns, salt_expr
        )


def clip_to_network(points: DataFrame, index: NetworkIndex) -> DataFrame:
    """Keep the points within the radius of a stop or a drivable segment of their city, without duplicating them."""
    return index.join(
        points, index.shapes, f"{_SEGMENT_DISTANCE} <= {index.radius}D", "left_semi"
    )


def nearest_stop(
    points: DataFrame,
    index: NetworkIndex,
    stopping_speed: int = STOPPING_SPEED,
    all_ties: bool = True,
) -> DataFrame:
    """Add `stop_id, stop_name, dist` of the nearest stop within the radius (null if there is none), and `is_stop`.

    Equidistant stops produce one row each; if `all_ties` is false, only the lowest id is kept.
    `is_stop` is true if the point is at a stop and no faster than `stopping_speed`.
    """
    is_better_match = f"{_STOP_DISTANCE} < dist"
    if not all_ties:
        is_better_match += (
            f" OR {_STOP_DISTANCE} = dist AND shape.stop_id < point.stop_id"
        )
    candidates = index.join(
        points, index.stops, f"{_STOP_DISTANCE} <= {index.radius}D", "left"
    ).selectExpr("point.*", "stop_id", "stop_name", f"{_STOP_DISTANCE} AS dist")
    return index.join(
        candidates, index.rivals, is_better_match, "left_anti"
    ).selectExpr(
        "*", f"stop_id IS NOT NULL AND (speed <= {stopping_speed}) IS TRUE AS is_stop"
    )


def match_pings(
    pings: DataFrame,
    index: NetworkIndex,
    stopping_speed: int = STOPPING_SPEED,
    all_ties: bool = True,
) -> DataFrame:
    """Filter raw pings to those on the network, and add the nearest stop to each."""
    return nearest_stop(
        clip_to_network(index.locate(pings), index), index, stopping_speed, all_ties
    )


def with_nearest_road(points: DataFrame, index: NetworkIndex) -> DataFrame:
    """Return the distinct points within the radius of a drivable road, with their `copies` and nearest `road_id`.

    Roads that meet at a vertex are equidistant except for floating-point error. So all roads within a
    millimetre of the nearest count as tied, and the lowest id breaks the tie.
    """
    distinct_points = with_copies(
        points, [column for column in points.columns if column != "copies"], merge=True
    )
    return (
        index.join(
            distinct_points,
            index.roads,
            f"{_SEGMENT_DISTANCE} <= {index.radius}D",
            "inner",
        )
        .selectExpr("point.*", "road_id", f"{_SEGMENT_DISTANCE} AS metres")
        .withColumn(
            "least_metres",
            F.min("metres").over(
                Window.partitionBy(*distinct_points.columns, "cell", "lane")
            ),
        )
        .filter(f"metres <= least_metres + {TIE_METRES}D")
        .groupBy(*distinct_points.columns, "cell", "lane")
        .agg(F.min("road_id").alias("road_id"))
        .drop("cell", "lane")
    )
