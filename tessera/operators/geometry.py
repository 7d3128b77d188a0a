"""Polygon geometry on tissue rings: areas, boxes, centroids and point-in-ring tests.

Rings are ``points array<struct<x int, y int>>`` in level-0 pixels, closed
from the last vertex to the first. Products are computed in 64-bit integers
or doubles, never 32-bit.

Point-in-ring is a row equi-join: probe points lie on a lattice of rows
(a patch grid and its probe offsets), ring edges are exploded to the lattice
rows their y-range touches, and the join on (slide, region, row) pairs every
probe only with the edges crossing or touching its row. Crossing parity uses a half-open
rule and an exact integer cross product; a probe on an edge is reported
separately, so callers choose "inside or on" or "strictly inside".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_rings(contours: DataFrame) -> DataFrame:
    """One row per (slide, region, ring); stored copies are dropped."""
    return contours.dropDuplicates(["slide_id", "region_id", "ring_id"])


def _next_points(points: Column) -> Column:
    return F.concat(F.slice(points, 2, F.size(points)), F.slice(points, 1, 1))


def signed_area2(points: Column) -> Column:
    """Twice the signed shoelace area, as a double."""
    pairs = F.arrays_zip(points.alias("a"), _next_points(points).alias("b"))
    return F.aggregate(
        pairs,
        F.lit(0.0),
        lambda acc, e: acc
        + e["a"]["x"].cast("double") * e["b"]["y"].cast("double")
        - e["b"]["x"].cast("double") * e["a"]["y"].cast("double"),
    )


def ring_area(points: Column) -> Column:
    """Absolute shoelace area (a filled w × h rectangle of corner pixels measures (w − 1)(h − 1))."""
    return F.abs(signed_area2(points)) / 2.0


def ring_stats(rings: DataFrame) -> DataFrame:
    """Adds n_points, area, min_x, min_y, w, h and the truncated area centroid cx, cy."""
    pts = F.col("points")
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    a2 = signed_area2(pts)
    pairs = F.arrays_zip(pts.alias("a"), _next_points(pts).alias("b"))

    def moment(axis):
        return F.aggregate(
            pairs,
            F.lit(0.0),
            lambda acc, e: acc
            + (e["a"][axis].cast("double") + e["b"][axis].cast("double"))
            * (
                e["a"]["x"].cast("double") * e["b"]["y"].cast("double")
                - e["b"]["x"].cast("double") * e["a"]["y"].cast("double")
            ),
        )

    out = rings.withColumn("_a2", a2)
    return out.select(
        *rings.columns,
        F.size(pts).cast("int").alias("n_points"),
        (F.abs(F.col("_a2")) / 2.0).alias("area"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        (F.array_max(xs) - F.array_min(xs) + 1).cast("int").alias("w"),
        (F.array_max(ys) - F.array_min(ys) + 1).cast("int").alias("h"),
        F.when(F.col("_a2") != 0, (moment("x") / (3.0 * F.col("_a2"))).cast("long")).alias("cx"),
        F.when(F.col("_a2") != 0, (moment("y") / (3.0 * F.col("_a2"))).cast("long")).alias("cy"),
    )


def distinct_point_count(points: Column) -> Column:
    """Points are compared as single numbers, which Spark hashes; it compares structs pair by pair."""
    return F.size(F.array_distinct(F.transform(points, lambda p: F.shiftleft(p["x"].cast("long"), 32) + p["y"])))


def ring_edges(rings: DataFrame, step: int, origins: DataFrame | None = None, origin: int = 0) -> DataFrame:
    """Edges of every ring, exploded to the probe rows their y-range touches.

    Probe rows form a lattice y = oy + step·j; ``oy`` comes per region from
    ``origins`` (``slide_id, region_id, oy``) or is the constant ``origin``.
    An edge yields one row per lattice row in [min y, max y], so a probe only
    meets the edges that reach its own row. Returns ``slide_id, region_id,
    ring_id, row, x1, y1, x2, y2`` (long).
    """
    pts = F.col("points")
    pairs = F.arrays_zip(pts.alias("a"), _next_points(pts).alias("b"))
    edges = rings.select("slide_id", "region_id", "ring_id", F.explode(pairs).alias("e")).select(
        "slide_id",
        "region_id",
        "ring_id",
        F.col("e.a.x").cast("long").alias("x1"),
        F.col("e.a.y").cast("long").alias("y1"),
        F.col("e.b.x").cast("long").alias("x2"),
        F.col("e.b.y").cast("long").alias("y2"),
    )
    if origins is not None:
        edges = edges.join(origins.select("slide_id", "region_id", F.col("oy").cast("long")), ["slide_id", "region_id"])
    else:
        edges = edges.withColumn("oy", F.lit(origin).cast("long"))
    lo = F.least("y1", "y2")
    hi = F.greatest("y1", "y2")
    first = F.col("oy") + F.ceil((lo - F.col("oy")) / step).cast("long") * step
    last = F.col("oy") + F.floor((hi - F.col("oy")) / step).cast("long") * step
    edges = edges.filter(first <= last).withColumn("row", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    return edges.drop("oy")


def probe_rings(probes: DataFrame, edges: DataFrame, probe_key, keep_all: bool = False) -> DataFrame:
    """Test probe points against every ring of their (slide, region).

    ``probes`` has ``slide_id, region_id, px, py`` (py on the edges' row
    lattice) and the columns in ``probe_key``. Edges are first gathered per
    (ring, row) — a ring crosses a row a bounded number of times — and each
    probe is joined once per ring that reaches its row, then tested against
    that short list. Returns one row per (probe, ring) with ``on_edge`` and
    ``inside`` (odd crossing count, not counting the boundary). A probe with
    no row for a ring is outside it; with ``keep_all`` such probes are kept
    with a null ring and both flags false.
    """
    per_row = edges.groupBy("slide_id", "region_id", "ring_id", "row").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("_edges")
    )
    keyed = probes.withColumn("row", F.col("py").cast("long"))
    joined = keyed.join(per_row, ["slide_id", "region_id", "row"], "left" if keep_all else "inner")
    joined = joined.withColumn("_edges", F.coalesce("_edges", F.array().cast(per_row.schema["_edges"].dataType)))
    px, py = F.col("px").cast("long"), F.col("py").cast("long")

    def cross(e):
        return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])

    def on_edge(e):
        return (cross(e) == 0) & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))

    def crosses(e):
        # Half-open rule: the edge counts when py is in [low y, high y) and it crosses right of px.
        up = (e["y1"] <= py) & (py < e["y2"]) & (cross(e) > 0)
        down = (e["y2"] <= py) & (py < e["y1"]) & (cross(e) < 0)
        return up | down

    return joined.select(
        "slide_id", "region_id", "ring_id", *probe_key,
        F.exists("_edges", on_edge).alias("on_edge"),
        ((F.size(F.filter("_edges", crosses)) % 2) == 1).alias("inside"),
    )
