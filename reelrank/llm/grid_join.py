"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least c are within ε = sqrt(2 - 2c) of each other, as are
their projections onto the leading principal axes. Vectors are sorted by their ε-wide grid cells on
those axes. Intervals of the sorted rows are then joined recursively, by Spark down to block level
and by tasks within blocks. Interval pairs whose bounding boxes are more than ε apart are pruned.

The join is exact. Pruning is effective when the vectors spread by more than ε along some axes. When
they spread evenly across many dimensions, little is pruned and the cost is quadratic in row count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    to_list_array,
    map_column,
    sizes_to_offsets,
    get_value_lengths,
)
from reelrank.llm.projection import Projection, fit_principal_axes
from reelrank.llm.traversal import (
    select_block_ids,
    apply_to_block_pairs,
    rows_of_pairs,
    prune_block_pairs,
)
from reelrank.operators.arrays import UnionFind, flat
from reelrank.operators.graph import find_component_roots
from reelrank.operators.partitioning import lookup_join
from reelrank.operators.ranking import number_rows
from reelrank.sources.storage import materialize, temporary_tables

# Intervals of up to this many rows are compared with a single matrix multiplication.
_LEAF_ROWS = 512
# Prevents rounding errors from pruning a bounding box that is within range.
_TOLERANCE = 1e-9
# The first coordinate is the vector's size, scaled beyond the maximum distance between unit vectors.
_LENGTH_SCALE = 3.0


@dataclass(frozen=True)
class Grid:
    """An epsilon grid defined by a principal-axes projection and a cosine similarity threshold."""

    projection: Projection
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The cell width, which is the maximum distance between linked unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine + _TOLERANCE)

    @property
    def dimensions(self) -> int:
        """The number of coordinates in a position."""
        return 1 + self.projection.axes.shape[1]

    def positions(self, vectors: pa.Array) -> np.ndarray:
        """Return grid coordinates, which are within ``epsilon`` for any two linked vectors."""
        projected = self.projection(_to_unit_matrix(vectors, len(self.projection.mean)))
        return np.column_stack([get_value_lengths(vectors) * _LENGTH_SCALE, projected])


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    axes: int = 16,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(id_col, n_links, component_id, kept)`` for every row.

    Rows are linked when their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the lowest id in the
    connected component, and ``kept`` flags the rows with that id. Each task holds two blocks of
    ``block_rows`` distinct vectors in memory.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Neither are vectors of different sizes. Duplicate rows are linked to each other. A null id never
    identifies a component and is never kept. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    vector = F.when(_is_valid_vector(F.col(vector_col)), F.col(vector_col))
    rows = embeddings.select(F.col(id_col).alias("id"), vector.alias("vector"))
    with temporary_tables(embeddings.sparkSession) as persist_result:
        distinct_vectors = materialize(
            rows.dropna(subset="vector")
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        grid = fit_grid(distinct_vectors.select("vector"), min_cosine, axes)
        blocks = assign_grid_blocks(distinct_vectors.drop("first_id"), grid, block_rows)
        pair_rows = rows_of_pairs(
            blocks.drop("position"), find_candidate_block_pairs(blocks, grid)
        )
        block_links = apply_to_block_pairs(
            pair_rows, partial(_join, grid=grid), "node long, links long, root long"
        )
        link_summary = persist_result(
            _summarize_links(distinct_vectors, materialize(block_links))
        )
    component_id = F.coalesce("component_id", "id")
    return rows.join(link_summary, "vector", "left").select(
        F.col("id").alias(id_col),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def fit_grid(vectors: DataFrame, min_cosine: float, axes: int) -> Grid:
    """Fit a grid on the leading principal ``axes`` of a single-column DataFrame of valid vectors."""
    (width,) = vectors.agg(
        F.coalesce(F.mode(F.size(vectors[0]), True), F.lit(1))
    ).first()
    projection = fit_principal_axes(
        vectors, partial(_to_unit_matrix, width=width), width, axes
    )
    return Grid(projection, min_cosine)


def assign_grid_blocks(rows: DataFrame, grid: Grid, block_rows: int) -> DataFrame:
    """Add each ``vector``'s ``position``, ``place`` (row number in grid order) and ``block``."""

    def compute_coordinates(vectors: pa.Array) -> list[pa.Array]:
        positions = grid.positions(vectors).ravel()
        cells = np.floor(positions / grid.epsilon).astype(np.int64)
        offsets = np.arange(len(vectors) + 1) * grid.dimensions
        return [to_list_array(offsets, cells), to_list_array(offsets, positions)]

    with_coordinates = map_column(
        rows, "vector", compute_coordinates, "cell array<long>, position array<double>"
    )
    ordered = number_rows(with_coordinates, ["cell", "position"], "place", start=0)
    return ordered.drop("cell").withColumn("block", F.expr(f"place div {block_rows}"))


def find_candidate_block_pairs(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return ``(left, right)`` block pairs whose bounding boxes are within epsilon.

    ``blocks`` is the output of :func:`assign_grid_blocks`.
    """
    axes = range(grid.dimensions)
    boxes = blocks.select("block", "position", "position").toDF("block", "low", "high")
    box_aggs = [
        F.array(*(F.min(F.col("low")[axis]) for axis in axes)).alias("low"),
        F.array(*(F.max(F.col("high")[axis]) for axis in axes)).alias("high"),
    ]

    def are_within_epsilon(a: Column, b: Column) -> Column:
        def compute_gaps(upper_box: Column, lower_box: Column) -> Column:
            return F.zip_with(
                upper_box.low,
                lower_box.high,
                lambda low, high: F.greatest(low - high, F.lit(0)),
            )

        gaps = F.concat(compute_gaps(a, b), compute_gaps(b, a))
        squared_distance = F.aggregate(
            gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap
        )
        return squared_distance <= grid.epsilon**2

    return select_block_ids(prune_block_pairs(boxes, box_aggs, are_within_epsilon))


def find_candidate_intervals(
    positions: np.ndarray, epsilon: float, left: range, right: range
) -> Iterator[tuple[range, range]]:
    """Yield leaf intervals of ``left`` and ``right`` that may contain a pair within ``epsilon``.

    The inputs must be equal or disjoint, as is each output pair. All vectors in an output interval
    have the same size.
    """

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        points = positions[interval.start : interval.stop]
        return points.min(axis=0), points.max(axis=0)

    def split_interval(interval: range) -> list[range]:
        low, high = get_bounding_box(interval)
        if len(interval) <= _LEAF_ROWS and low[0] == high[0]:
            return [interval]
        return [interval[: len(interval) // 2], interval[len(interval) // 2 :]]

    def join_intervals(
        left_rows: range, right_rows: range
    ) -> Iterator[tuple[range, range]]:
        (left_low, left_high), (right_low, right_high) = get_bounding_box(
            left_rows
        ), get_bounding_box(right_rows)
        gaps = np.maximum(0, np.maximum(left_low - right_high, right_low - left_high))
        if gaps @ gaps > epsilon**2:
            return
        child_pairs = [
            (a, b)
            for a in split_interval(left_rows)
            for b in split_interval(right_rows)
            if a.start <= b.start
        ]
        if len(child_pairs) == 1:
            yield left_rows, right_rows
            return
        for pair in child_pairs:
            yield from join_intervals(*pair)

    return join_intervals(left, right)


def _join(rows: pa.Table, n_left: int, grid: Grid) -> pa.Table:
    """Return the link count and lowest connected node for each linked vector in a block pair."""
    vectors = rows["vector"].combine_chunks()
    copies = rows["copies"].to_numpy()
    normalized = _normalize_values(vectors)
    offsets = sizes_to_offsets(get_value_lengths(vectors))
    link_counts = np.zeros(len(rows), np.int64)
    union_find = UnionFind(len(rows))

    def get_matrix(interval: range) -> np.ndarray:
        return normalized[offsets[interval.start] : offsets[interval.stop]].reshape(
            len(interval), -1
        )

    blocks = range(n_left), range(n_left, len(rows)) or range(n_left)
    for left_rows, right_rows in find_candidate_intervals(
        grid.positions(vectors), grid.epsilon, *blocks
    ):
        is_linked = get_matrix(left_rows) @ get_matrix(right_rows).T >= grid.min_cosine
        matches = np.flatnonzero(
            np.triu(is_linked, 1) if left_rows == right_rows else is_linked
        )
        left = left_rows.start + matches // len(right_rows)
        right = right_rows.start + matches % len(right_rows)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    nodes = rows["node"].to_numpy()
    return pa.table(
        {"node": nodes, "links": link_counts, "root": union_find.lowest(nodes)}
    ).filter(link_counts > 0)


def _summarize_links(distinct_vectors: DataFrame, block_links: DataFrame) -> DataFrame:
    """Return ``(vector, n_links, component_id)`` for vectors that have duplicates or links."""
    roots = find_component_roots(
        block_links.select("node", "root").toDF("source", "target")
    )
    link_counts = block_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_vectors = materialize(
        distinct_vectors.join(link_counts, "node", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(roots, "node", "left")
        .select(
            "vector", "n_links", "first_id", F.coalesce("root", "node").alias("root")
        )
    )
    component_ids = linked_vectors.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_vectors, component_ids, "root").select(
        "vector", "n_links", "component_id"
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _normalize_values(vectors: pa.Array) -> np.ndarray:
    """L2-normalize ``vectors`` and return their elements as a flat array."""
    values = flat(vectors).astype(np.float64)
    sizes = get_value_lengths(vectors)
    starts = sizes_to_offsets(sizes)[:-1]
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    return values / np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), sizes)


def _to_unit_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return unit vectors as rows, truncated or zero-padded to ``width``; distances never grow."""
    unit_vectors = to_list_array(
        sizes_to_offsets(get_value_lengths(vectors)), _normalize_values(vectors)
    )
    padded = pc.list_slice(unit_vectors, 0, width, return_fixed_size_list=True)
    return padded.flatten().fill_null(0).to_numpy().reshape(-1, width)
