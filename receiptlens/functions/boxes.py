"""Detection geometry: quadrilaterals, bounding boxes and normalized page coordinates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# Layout models expect page coordinates normalized to the range 0 to GRID on both axes.
GRID = 1000

# Bounding box coordinate names, in array order.
EDGES = ("x0", "y0", "x1", "y1")

# The largest double that fits a bigint. Outliers are capped here so overflow can't fail the job.
_MAX_COORDINATE = float(2**63 - 1024)


def quad_to_bbox(box: Column) -> Column:
    """Return ``[min x, min y, max x, max y]``, or null unless ``box`` is four complete points."""
    corners = [get(box, i) for i in range(4)]
    xs = [get(corner, 0) for corner in corners]
    ys = [get(corner, 1) for corner in corners]
    conditions = [array_size(box) == 4]
    conditions += [array_size(corner) == 2 for corner in corners]
    conditions += [coord.isNotNull() for coord in xs + ys]
    return when(
        reduce(operator.and_, conditions),
        array(least(*xs), least(*ys), greatest(*xs), greatest(*ys)),
    )


def scale_bbox(
    bbox: Column, width: Column, height: Column, clamp: bool = True, grid: int = GRID
) -> Column:
    """Scale a pixel bounding box to the page grid.

    Returns null unless the box is non-null and the page size is positive. Values are truncated
    toward zero. With ``clamp`` they are ints from 0 to ``grid``; otherwise they are bigints that
    preserve out-of-bounds coordinates.
    """
    edges = _scale_edges(bbox, width, height, clamp, grid)
    return when(_is_scalable(bbox, width, height), array(*edges))


def grid_edges(
    bbox: Column, width: Column, height: Column, grid: int = GRID
) -> dict[str, Column]:
    """Return the clamped :func:`scale_bbox` result as columns ``x0``, ``y0``, ``x1`` and ``y1``."""
    is_scalable = _is_scalable(bbox, width, height)
    edges = _scale_edges(bbox, width, height, True, grid)
    return {name: when(is_scalable, edge) for name, edge in zip(EDGES, edges)}


def _is_scalable(bbox: Column, width: Column, height: Column) -> Column:
    return bbox.isNotNull() & (width > 0) & (height > 0)


def _scale_edges(
    bbox: Column, width: Column, height: Column, clamp: bool, grid: int
) -> list[Column]:
    low, high = (0.0, float(grid)) if clamp else (-_MAX_COORDINATE, _MAX_COORDINATE)
    edges = []
    for i, size in enumerate((width, height, width, height)):
        # Multiply before dividing to avoid rounding error: 61 of 122 scales to 500, not 499.
        scaled = try_divide(get(bbox, i) * grid, size)
        clamped = greatest(lit(low), least(lit(high), scaled))
        edges.append(clamped.cast("int" if clamp else "bigint"))
    return edges
