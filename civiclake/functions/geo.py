"""A square spatial grid with integer cell IDs in row-major order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The difference between the IDs of vertically adjacent cells. Column indices may be negative,
# and their magnitude stays within half the stride.
_ROW_STRIDE = 2**32


def grid_cell(cells_per_degree: int) -> Column:
    """Return the cell ID for ``latitude`` and ``longitude``, or null if either is null."""
    row, column = (
        f"floor({axis} * {cells_per_degree})" for axis in ("latitude", "longitude")
    )
    return expr(f"{row} * {_ROW_STRIDE} + {column}")


def cell_row(cell: str) -> Column:
    """Return a cell's row index, which increases northwards."""
    return expr(f"int(shiftright({cell} + {_ROW_STRIDE // 2}, 32))")


def cell_column(cell: str) -> Column:
    """Return a cell's column index, which increases eastwards."""
    return expr(
        f"int(pmod({cell} + {_ROW_STRIDE // 2}, {_ROW_STRIDE}) - {_ROW_STRIDE // 2})"
    )


def explode_forward_neighbours(cell: str) -> Column:
    """Explode a cell into its four neighbours with higher IDs, so each pair appears once."""
    offsets = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    return expr(
        f"explode(array({', '.join(f'{cell} + {offset}' for offset in offsets)}))"
    )
