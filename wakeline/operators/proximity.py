"""A grid-based distance join that compares only rows in the same cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pad the search radius slightly so that rounding errors cannot drop a matching pair.
_RADIUS_PADDING_FACTOR = 1.000001

# A coordinate and its search radius: the maximum difference at which two rows can match.
DistanceBound = tuple[Column, float]


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    bounds: Sequence[DistanceBound],
    same: Sequence[str] = (),
    cell_edge: int = 5,
) -> DataFrame:
    """Return candidate pairs of a left row ``a`` and a right row ``b`` for a distance join.

    Every pair that is within all ``bounds`` and matches on the join keys ``same`` is returned
    exactly once, along with false positives up to a few radii apart; the caller must apply the
    exact distance filter.

    On each axis, a row is assigned to its home cell and replicated to the next cell if that is
    within the radius. To avoid duplicates, a pair is emitted only in the cell where, on every axis,
    at least one row is in its home cell. Cell width is a fixed multiple of the radius, so the
    candidate count stays proportional to the number of rows and true matches. That multiple is
    ``cell_edge``, which must be at least 2: wider cells replicate fewer rows but compare more.
    """
    return (
        _explode_to_grid_cells(left, "a", bounds, same, cell_edge)
        .join(
            _explode_to_grid_cells(right, "b", bounds, same, cell_edge),
            ["_cell", *same],
        )
        .filter(F.col("_a_visits").bitwiseAND(F.col("_b_visits")) == 0)
        .select("a", "b")
    )


def _explode_to_grid_cells(
    df: DataFrame,
    side: str,
    bounds: Sequence[DistanceBound],
    same: Sequence[str],
    cell_edge: int,
) -> DataFrame:
    """Emit each row once for its home cell and once for each cell it is replicated to.

    ``_borders`` is a bitmask of the axes on which the next cell is within the radius. Each submask,
    ``_visits``, identifies one target cell; the zero mask is the home cell.
    """
    scaled_coords = {
        f"_at_{n}": axis / (radius * cell_edge)
        for n, (axis, radius) in enumerate(bounds)
    }
    offset_mask = F.col("_visits")
    border_mask = F.lit(0)
    cell_indexes = []
    for bit, name in enumerate(scaled_coords):
        home_cell = F.floor(name)
        furthest_cell = F.floor(F.col(name) + _RADIUS_PADDING_FACTOR / cell_edge)
        border_mask += (furthest_cell > home_cell).cast("int") * 2**bit
        cell_indexes.append(home_cell + F.getbit(offset_mask, F.lit(bit)))
    return (
        df.withColumns(scaled_coords)
        .withColumn("_borders", border_mask)
        .withColumn("_visits", F.explode(F.sequence(F.lit(0), "_borders")))
        .filter(offset_mask.bitwiseAND(F.col("_borders")) == offset_mask)
        .select(F.xxhash64(*cell_indexes), *same, F.struct(*df.columns), offset_mask)
        .toDF("_cell", *same, side, f"_{side}_visits")
    )
