"""Link similar embeddings of one label by an epsilon grid order join, and group them into components.

Vectors are scaled to length one, so a least cosine is a greatest distance, epsilon.  They are put in a grid
of that width on their leading principal dimensions and kept in the grid's order.  Intervals of that order
whose cells touch are joined, by halving both again and again; halves whose bounds are more than epsilon
apart can't hold a link and are skipped.  Equal vectors are one point with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components, local_roots
from orderlens.llm.small_tables import stored
from orderlens.llm.vectors import comparable, matrix

DIMENSIONS = 6
_TILE = 256


def principal_axes(points: DataFrame, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Leading eigenvectors of the unit vectors' second moments, summed over all rows of column vector."""

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(matrix(batch.column(0)))
                sums = (unit.T @ unit).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    rows = points.select("vector").mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    side = int(len(rows) ** 0.5)
    return np.linalg.eigh(np.array([value for _, value in rows]).reshape(side, side))[1][:, ::-1][:, :dimensions]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def interval_join(unit: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (of a, of b) with a cosine of ``least`` or more, for two sorted intervals; each pair once if a is b."""
    width = (2 - 2 * least) ** 0.5 + 1e-9
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        apart = np.maximum(places[a].min(axis=0) - places[b].max(axis=0), places[b].min(axis=0) - places[a].max(axis=0))
        if (np.maximum(apart, 0) ** 2).sum() > width ** 2:
            continue
        if len(a) <= _TILE and len(b) <= _TILE:
            x, y = np.nonzero(unit[a] @ unit[b].T >= least)
            x, y = a[x], b[y]
            once = x < y if a is b else slice(None)
            yield x[once], y[once]
        elif a is b:
            first, second = np.array_split(a, 2)
            waiting += [(first, first), (first, second), (second, second)]
        else:
            halves = np.array_split(a, 2) if len(a) >= len(b) else np.array_split(b, 2)
            waiting += [(half, b) if len(a) >= len(b) else (a, half) for half in halves]


def link_vectors(table: DataFrame, least: float = 0.93, interval_rows: int = 4096, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``table``: vec_id, n_links, component_id and kept (vec_id is component_id).

    Two vectors are linked if their labels are equal and not null and their cosine is ``least`` or more;
    ``n_links`` counts the other rows linked directly.  Vectors that are null, zero or hold null or
    non-finite components, and those without a label, stand alone.  A row without an id is linked like
    others but names no component.  A label's vectors must be equally long.
    """
    usable = comparable(F.col(vector_col)) & F.col(label_col).isNotNull()
    keyed = table.select(
        F.col(id_col).cast("long").alias("vec_id"), F.when(usable, F.col(vector_col)).alias("vector"), F.col(label_col).alias("label"),
        F.when(usable, F.xxhash64(label_col, vector_col)).alias("node"))
    points = stored(keyed.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")))
    if not points.take(1):
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(points)
    width = (2 - 2 * least) ** 0.5 + 1e-9

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(matrix(batch.column(1))) @ axes[:, :2] / width).astype(np.int32) if batch.num_rows else np.zeros((0, 2), np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[:, 0]), pa.array(cells[:, 1])],
                                             names=["node", "vector", "copies", "label", "x", "y"])

    label_type = dict(points.dtypes)["label"]
    placed = stored(points.select("node", "vector", "copies", "label").mapInArrow(
        place, f"node long, vector {dict(points.dtypes)['vector']}, copies long, label {label_type}, x int, y int"))
    # an interval of the order is a cell, or a part of one that holds too many points
    parts = placed.groupBy("label", "x", "y").agg(F.ceil(F.count(F.lit(1)) / interval_rows).cast("int").alias("parts"))
    intervals = parts.select("label", "x", "y", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    steps = F.explode(F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)))))
    ahead = intervals.select("*", steps.alias("step")).select(
        "label", F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("part").alias("part1"),
        (F.col("x") + F.col("step.dx")).alias("x"), (F.col("y") + F.col("step.dy")).alias("y"))
    met = ahead.join(intervals, ["label", "x", "y"]).where(
        "x1 <> x or y1 <> y or part1 <= part").withColumn("pair", F.xxhash64("label", "x1", "y1", "part1", "x", "y", "part"))
    sides = met.select("label", F.col("x1").alias("x"), F.col("y1").alias("y"), F.col("part1").alias("part"), "pair", F.lit(True).alias("first")).union(
        met.where("x1 <> x or y1 <> y or part1 <> part").select("label", "x", "y", "part", "pair", F.lit(False)))
    own_part = F.pmod(F.xxhash64("node"), F.col("parts").cast("long")).cast("int")
    dealt = placed.join(parts, ["label", "x", "y"]).withColumn("part", own_part).join(sides, ["label", "x", "y", "part"])

    def join(pair: pa.Table) -> pa.Table:
        nodes, copies = pair["node"].to_numpy(), pair["copies"].to_numpy()
        unit = _unit(matrix(pair["vector"]))
        places = unit @ axes
        order = np.lexsort(np.floor(places / width).T[::-1])
        first = pair["first"].to_numpy(zero_copy_only=False)[order]
        a, b = order[first], order[~first]
        links, above = np.zeros(len(nodes), np.int64), {}
        for x, y in interval_join(unit, places, a, b if len(b) else a, least):
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            found = local_roots([*above, *nodes[x].tolist()], [*above.values(), *nodes[y].tolist()])
            above = found
        rows = np.flatnonzero(links)
        own = nodes[rows].tolist()
        return pa.table({"node": pa.array(own, pa.int64()), "links": pa.array(links[rows]), "root": pa.array([above[n] for n in own], pa.int64())})

    joined = stored(dealt.select("pair", "node", "vector", "copies", "first").groupBy("pair").applyInArrow(join, "node long, links long, root long"))
    links = joined.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(components(joined.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    named = points.join(groups, "node").groupBy("component").agg(F.min("least_id").alias("group_id"))
    facts = (points.select("node", "copies", "least_id").join(links, "node", "left").join(groups, "node", "left").join(named, "component", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("group_id", "least_id").alias("component_id")))
    return (keyed.select("vec_id", "node").join(facts, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())))
