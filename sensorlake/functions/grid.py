"""Coordinates and square grid cells, indexed by row ``cell_y`` and column ``cell_x`` or by a packed cell ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    radians,
    shiftright,
    sin,
    sqrt,
    when,
)

_EARTH_RADIUS_METRES = 6_371_000

# Bits per axis in a packed cell ID. The row occupies the high bits, so IDs sort by (row, column).
AXIS_BITS = 31
_ROW_STRIDE = 1 << AXIS_BITS
# Offset by a third of the range so neither the equator nor the prime meridian is a boundary at every tile size.
_ORIGIN = _ROW_STRIDE // 3

# Offsets from a packed cell ID to the cell itself and its eight neighbours.
NEIGHBOUR_OFFSETS = tuple(
    dy * _ROW_STRIDE + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)
)


def has_valid_coordinates() -> Column:
    """Return true if ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance in metres between two points, using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2 * _EARTH_RADIUS_METRES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cell_axes(
    cells_per_degree: int | Column, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Return the row and column indices of the cell containing ``latitude`` and ``longitude``."""
    return (
        floor(col("latitude") * cells_per_degree).alias(f"{prefix}_y"),
        floor(col("longitude") * cells_per_degree).alias(f"{prefix}_x"),
    )


def pack_cell(cell_y: Column, cell_x: Column) -> Column:
    """Pack the row and column indices of a cell with valid coordinates into a single cell ID."""
    return (cell_y + _ORIGIN) * _ROW_STRIDE + cell_x + _ORIGIN


def unpack_cell(cell_id: Column, prefix: str = "cell") -> tuple[Column, Column]:
    """Unpack a cell ID into its row and column indices."""
    return (
        (shiftright(cell_id, AXIS_BITS) - _ORIGIN).alias(f"{prefix}_y"),
        (cell_id.bitwiseAND(_ROW_STRIDE - 1) - _ORIGIN).alias(f"{prefix}_x"),
    )


def cell_to_tile(cell_id: Column, side_bits: int) -> Column:
    """Return the ID of the square tile containing ``cell_id``, with ``2 ** side_bits`` cells per side."""
    axis_mask = _ROW_STRIDE - (1 << side_bits)
    return cell_id.bitwiseAND(axis_mask * _ROW_STRIDE + axis_mask)
