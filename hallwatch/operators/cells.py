"""Spatial partitioning for the distance-based detectors.

Points are rows with an ``id`` and coordinates ``x``. They are partitioned into cells of bounded size, regardless of
skew. Distances are computed only within a cell, between query points and the cell's own (reference) points. A query
that extends beyond its cell is replicated only to cells whose bounding box is within its search radius, which keeps
results exact without comparing all pairs.

A cell is identified by its path, such as ``group/517/730``: the group, followed by one segment per split level.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hallwatch.operators.joins import attach
from hallwatch.operators.sampling import lottery
from hallwatch.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    task_count,
)

CELL_ROWS = 4096

# Round distances to this many decimals so that mathematically equal distances compare equal.
DISTANCE_DECIMALS = 12

_MOST_BROADCAST_CORNERS = 1_000_000
_CUTS_PER_LEVEL = 9
_MAX_SUBCELLS = 128
_SAMPLES_PER_SUBCELL = 48
_MATRIX_ROWS = 64
_OUTPUT_ROWS = 10_000


def coordinates(columns: Sequence[str]) -> Column:
    """Assemble feature columns into the coordinate array ``x``."""
    return F.expr(
        f"array({', '.join(f'double(`{column}`)' for column in columns)})"
    ).alias("x")


def root_cell(by: Sequence[str] = ()) -> Column:
    """Build a group's root ``cell`` from its key, URL-encoded so that it contains no slashes."""
    parts = (f"coalesce(url_encode(string(`{column}`)), '%')" for column in by)
    return F.concat_ws(",", F.lit("group"), *map(F.expr, parts)).alias("cell")


def ancestor_cell(level: str) -> Column:
    """Truncate a point's cell path to ``level``, a SQL expression. Level 0 is the group's root cell."""
    return F.expr(f"substring_index(cell, '/', {level} + 1)")


@dataclass(frozen=True)
class Points:
    """A batch of points within a task. ``tag`` is a caller-defined number attached to each point."""

    id: np.ndarray
    x: np.ndarray
    tag: np.ndarray

    def __len__(self) -> int:
        return len(self.id)

    def __getitem__(self, rows) -> "Points":
        return Points(self.id[rows], self.x[rows], self.tag[rows])


Kernel = Callable[[Points, Points], Iterator[tuple[np.ndarray, ...]]]


def squared_distances(
    queries: Points, references: Points
) -> Iterator[tuple[Points, np.ndarray, float]]:
    """Yield each block of queries with its squared distances to all reference points and an error bound.

    Computes ``|q|^2 - 2 * dot(q, r) + |r|^2`` as one matrix product per block, sized to fit in the CPU cache.
    """
    query_sq_norms = (queries.x**2).sum(axis=1)
    ref_sq_norms = (references.x**2).sum(axis=1)
    left = np.column_stack([query_sq_norms, queries.x, np.ones(len(queries))])
    right = np.vstack([np.ones(len(references)), -2 * references.x.T, ref_sq_norms])
    for start in range(0, len(queries), _MATRIX_ROWS):
        block = slice(start, start + _MATRIX_ROWS)
        yield queries[block], left[block] @ right, 1e-11 * (
            1 + query_sq_norms[block].max() + ref_sq_norms.max()
        )


def exact_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances without the cancellation error of ``squared_distances``."""
    return np.sqrt(((a - b) ** 2).sum(axis=1)).round(DISTANCE_DECIMALS)


@dataclass(frozen=True)
class Cells:
    """Points with their assigned ``cell`` after ``depth`` levels of splitting."""

    points: DataFrame
    dimensions: int
    depth: int
    tasks: int

    @classmethod
    def split(
        cls, points: DataFrame, dimensions: int, cell_rows: int = CELL_ROWS
    ) -> "Cells":
        """Split cells until none has more than ``cell_rows`` points. Points start in their ``root_cell``.

        Identical points cannot be separated, so the input must contain at most ``cell_rows`` copies of any point.
        """
        points, count = materialize_with_count(points)
        num_tasks = task_count(points.sparkSession, count, cell_rows // 2)
        depth = 0
        while count > cell_rows:
            sizes = points.groupBy("cell").agg(F.count("*").alias("size"))
            oversized_cells, num_oversized = materialize_with_count(
                sizes.where(F.col("size") > cell_rows)
            )
            if not num_oversized:
                break
            points = materialize(
                _split_oversized_cells(points, oversized_cells, cell_rows)
            )
            depth += 1
        return cls(points, dimensions, depth, num_tasks)

    def visits(self, queries: DataFrame, predicate: str = "true") -> DataFrame:
        """Replicate each query to the other cells in its group that may contain points within its ``radius``.

        ``predicate`` can filter further on ``gap``, the distance from the query to the cell's bounding box.
        """
        return (
            self._descend(queries, self._boxes_of_all_points, "true")
            .where(predicate)
            .drop("gap")
        )

    def upward_visits(self, points: DataFrame, rank_col: str) -> DataFrame:
        """Like ``visits`` within a subset of points, but only to cells where one of them has a higher ``rank_col``."""
        levels = self._boxes(points, f"max(`{rank_col}`) AS highest")
        return self._descend(points, levels, f"highest > `{rank_col}`").drop("gap")

    @cached_property
    def _axes(self) -> dict[str, Column]:
        """Coordinates as scalar columns, keeping the generated bounding-box code small enough for the JVM to compile."""
        return {
            f"_x{axis}": F.expr(f"coalesce(x[{axis}], 0D)")
            for axis in range(self.dimensions)
        }

    @cached_property
    def _boxes_of_all_points(self) -> list[tuple[DataFrame, int]]:
        return self._boxes(self.points)

    def _boxes(
        self, points: DataFrame, *extra_aggs: str
    ) -> list[tuple[DataFrame, int]]:
        """Return the regions' bounding boxes and the box count for each split level."""
        bound_aggs = [
            f"{agg}({axis}) AS {agg}{axis}"
            for axis in self._axes
            for agg in ("min", "max")
        ]
        levels = range(1, self.depth + 1)
        boxes, counts = materialize_with_metrics(
            points.withColumns(self._axes)
            .withColumn("level", F.explode(F.lit(list(levels))))
            .groupBy(
                "level",
                ancestor_cell("level - 1").alias("parent"),
                ancestor_cell("level").alias("child"),
            )
            .agg(*map(F.expr, [*bound_aggs, *extra_aggs])),
            **{
                str(level): F.count_if(F.col("level") == level)
                for level in range(self.depth + 1)
            },
        )
        return [
            (boxes.where(f"level = {level}"), counts[str(level)]) for level in levels
        ]

    def _descend(
        self, queries: DataFrame, levels: list[tuple[DataFrame, int]], predicate: str
    ) -> DataFrame:
        """Traverse the cell hierarchy level by level, pruning regions outside each query's radius.

        All queries in a group start in the same region, so shuffling by region alone would cause skew. Levels with
        few boxes are broadcast. Larger levels use a salted join, with as many salts as the maximum subcell count.
        """
        sq_gap = " + ".join(
            f"pow(greatest(min{axis} - {axis}, {axis} - max{axis}, 0D), 2)"
            for axis in self._axes
        )
        join_cond = F.expr(
            f"cell = parent AND {predicate} AND sqrt({sq_gap}) <= radius * (1 + 1e-12) + 1e-9"
        )
        initial_cols = {
            **self._axes,
            "home": F.col("cell"),
            "cell": ancestor_cell("0"),
            "gap": F.lit(0.0),
        }
        candidates = queries.repartition(self.tasks, "id").withColumns(initial_cols)
        for boxes, count in levels:
            if count * 2 * self.dimensions <= _MOST_BROADCAST_CORNERS:
                joined = candidates.join(F.broadcast(boxes), join_cond)
            else:
                salted = boxes.withColumn(
                    "lane", F.expr(f"explode(sequence(0L, {_MAX_SUBCELLS - 1}L))")
                )
                joined = candidates.join(
                    salted,
                    join_cond & F.expr(f"lane = pmod(xxhash64(id), {_MAX_SUBCELLS})"),
                )
            updated_cols = {"cell": F.col("child"), "gap": F.expr(f"sqrt({sq_gap})")}
            candidates = joined.withColumns(updated_cols).select(*candidates.columns)
        return candidates.where("cell <> home").drop("home", *self._axes)


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_rows: int
) -> DataFrame:
    """Split each oversized cell using a k-d tree built from a sample of its points. Other cells are not split."""
    num_subcells = F.least(F.ceil(2 * F.col("size") / cell_rows), F.lit(_MAX_SUBCELLS))
    split_plans = (
        attach(
            points, oversized_cells.withColumn("pieces", num_subcells), "cell", "inner"
        )
        .where(
            lottery("cell", "id") * F.col("size")
            < F.col("pieces") * _SAMPLES_PER_SUBCELL
        )
        .select("cell", "pieces", "id", "x")
        .groupBy("cell")
        .applyInPandas(_plan_splits, "cell string, axes array<int>, cuts array<double>")
    )
    leaf = f"aggregate(sequence(1, {_CUTS_PER_LEVEL}), 0, (node, _) -> 2 * node + 1 + int(x[axes[node]] > cuts[node]))"
    joined = attach(points, materialize(split_plans), "cell")
    return joined.withColumn(
        "cell", F.expr(f"concat(cell, '/', coalesce({leaf}, 0))")
    ).drop("axes", "cuts")


def _plan_splits(sample: pd.DataFrame) -> pd.DataFrame:
    x = np.stack(sample.sort_values("id")["x"].to_numpy())
    leaf_size = len(x) / sample["pieces"].iloc[0]
    axes = np.zeros(2**_CUTS_PER_LEVEL - 1, dtype=np.int32)
    splits = np.full(len(axes), np.inf)
    stack = [(0, x)]
    while stack:
        node, points = stack.pop()
        if node < len(axes) and len(points) > leaf_size:
            axes[node] = (points - points[0]).var(axis=0).argmax()
            values = points[:, axes[node]]
            splits[node] = (
                values.mean()
                if values.min() <= values.mean() < values.max()
                else values.min()
            )
            stack += [
                (2 * node + 1, points[values <= splits[node]]),
                (2 * node + 2, points[values > splits[node]]),
            ]
    return pd.DataFrame(
        {"cell": [sample["cell"].iloc[0]], "axes": [axes], "cuts": [splits]}
    )


def map_cells(
    references: DataFrame,
    kernel: Kernel,
    schema: str,
    num_tasks: int,
    queries: DataFrame | None = None,
) -> DataFrame:
    """Run ``kernel(references, queries)`` in every cell. If ``queries`` is omitted, the references are the queries.

    Both DataFrames have columns ``cell, id, x, tag``. A task holds one cell's reference points in memory, sorted by
    id, and streams the queries in batches. The kernel yields one array per column of ``schema``.
    """
    names = StructType.fromDDL(schema).names
    is_self_join = queries is None
    rows = references.selectExpr("cell", "false AS visiting", "id", "x", "tag")
    if not is_self_join:
        rows = rows.union(queries.selectExpr("cell", "true", "id", "x", "tag"))

    def apply_kernel(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for _, cell_chunks in groupby(
            _split_batches_by_cell(batches), key=itemgetter(0)
        ):
            ref_points = None
            for is_query, chunks in groupby(cell_chunks, key=itemgetter(1)):
                if not is_query:
                    ref_points = Points(
                        *_concat_columns(
                            [(chunk.id, chunk.x, chunk.tag) for _, _, chunk in chunks]
                        )
                    )
                elif ref_points is not None:
                    for _, _, chunk in chunks:
                        yield from kernel(ref_points, chunk)
            if is_self_join:
                yield from kernel(ref_points, ref_points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for result in apply_kernel(batches):
            if len(result[0]):
                buffer.append(result)
                num_rows += len(result[0])
            if num_rows >= _OUTPUT_ROWS:
                yield pa.record_batch(_concat_columns(buffer), names=names)
                buffer, num_rows = [], 0
        if buffer:
            yield pa.record_batch(_concat_columns(buffer), names=names)

    return (
        rows.repartition(num_tasks, "cell")
        .sortWithinPartitions("cell", "visiting", "id")
        .mapInArrow(run, schema)
    )


def _concat_columns(chunks: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks)]


def _split_batches_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, bool, Points]]:
    """Split sorted batches at cell boundaries and between each cell's reference and query points."""
    for batch in batches:
        cell, is_query, ids, tag = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("cell", "visiting", "id", "tag")
        )
        points = Points(
            ids, batch["x"].flatten().to_numpy().reshape(len(batch), -1), tag
        )
        boundaries = (
            np.flatnonzero((cell[1:] != cell[:-1]) | (is_query[1:] != is_query[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield cell[start], is_query[start], points[start:end]
