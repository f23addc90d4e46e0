"""Tiled model scoring: windows over each matrix, a model per window, averaged predictions.

A matrix is cut into square windows of ``size`` bins stepped by ``step``
bins; window ``(ti, tj)`` covers rows ``[ti*step, ti*step + size)`` and
columns ``[tj*step, tj*step + size)``.  With the default 128 / 64 every cell
lies in at most four windows.  The score of a pixel is the mean of what the model
predicts for it in all windows that cover it.

The windows themselves are never shuffled.  Pixels are dealt to blocks of
``BLOCK_STEPS`` steps on each side, and a pixel near the edge of its block also goes
to the neighbours whose predictions it takes part in.  That border is as wide as the model
looks: its ``radius`` if it has one, else what windows reach beyond a block.  A task
then has all it needs to score its blocks and to average, so one exchange of
little more than the pixels is all that scoring costs.  The lower triangle is made inside the tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloop.functions import floor_div
from chromaloop.operators.matrix import MATRIX_KEY, PIXEL_KEY

TILE_SIZE = 128
TILE_STEP = 64
#: Side of a block in steps: at most 1024 x 1024 cells and their border, about 10 MB when filled.
BLOCK_STEPS = 16
#: Rows that a task scores together, if its blocks are small; patches and windows that a model gets at once.
ROWS_AT_ONCE, PATCHES_AT_ONCE, WINDOWS_AT_ONCE = 1 << 16, 1 << 14, 64

# A model maps windows (n, size, size) to predictions of the same shape.  If it has a ``radius`` and a function
# ``inner`` like chromaloop.operators.networks.Network, cells are scored on their surroundings alone.
TileModel = Callable[[np.ndarray], np.ndarray]


def covering_windows(x: Column, size: int = TILE_SIZE, step: int = TILE_STEP) -> Column:
    """Array of the window indices ``t >= 0`` with ``t*step <= x < t*step + size``."""
    hi = floor_div(x, step)
    lo = F.greatest(F.lit(0).cast("long"), floor_div(x - F.lit(size - step), step))
    return F.sequence(lo, hi)


def tile_assignments(pixels: DataFrame, size: int = TILE_SIZE, step: int = TILE_STEP) -> DataFrame:
    """One row per pixel and covering window, on the pixel's own orientation (no mirror)."""
    return pixels.select(
        *PIXEL_KEY,
        F.explode(covering_windows(F.col("bin1"), size, step)).alias("ti"),
    ).select(*PIXEL_KEY, "ti", F.explode(covering_windows(F.col("bin2"), size, step)).alias("tj"))


def border_width(model: TileModel, size: int, step: int) -> int:
    """Cells beyond a block that predictions inside it depend on."""
    reach = -(-(size - step) // step) * step
    return min(getattr(model, "radius", reach), reach)


def dealt_to_blocks(pixels: DataFrame, border: int, side: int) -> DataFrame:
    """``pixels`` with ``bi`` and ``bj``: each with its own block and with those whose border holds it or its mirror."""
    # Bins start at 0, so truncating division finds the block, or block 0 for a place just before it.
    ends = {
        f"_{name}{k}": F.expr(f"({name} {sign} {border}) div {side}")
        for name in ("bin1", "bin2")
        for k, sign in enumerate("-+")
    }
    reached = [(F.col(f"_bin1{a}"), F.col(f"_bin2{b}")) for a in (0, 1) for b in (0, 1)]
    # Only blocks on or above the diagonal hold pixels; block numbers stay below 2^31.
    codes = [x * (1 << 31) + y for x, y in reached] + [F.when(y <= x, y * (1 << 31) + x) for x, y in reached]
    inner = (F.col("_bin10") == F.col("_bin11")) & (F.col("_bin20") == F.col("_bin21")) & (F.col("_bin10") < F.col("_bin20"))
    return (
        pixels.withColumns(ends)
        .withColumn("_code", F.explode(F.when(inner, F.array(codes[0])).otherwise(F.array_distinct(F.array(*codes)))))
        .withColumns({"bi": F.shiftright("_code", 31), "bj": F.col("_code").bitwiseAND((1 << 31) - 1)})
        .filter("bi <= bj")
        .drop("_code", *ends)
    )


def _numbered(batches: list[pa.RecordBatch], key: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows as one table, and a number that grows by one wherever a key column changes."""
    table = pa.Table.from_batches(batches).combine_chunks()
    changes = np.zeros(len(table), dtype=bool)
    for column in table.select(key).flatten().columns:
        codes = column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        changes[1:] |= codes[1:] != codes[:-1]
    return table, np.cumsum(changes)


def whole_blocks(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, and the block number of each row; rows come sorted by ``key``."""
    kept: list[pa.RecordBatch] = []
    wanted = ROWS_AT_ONCE
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) < wanted:
            continue
        table, number = _numbered(kept, key)
        last = int(np.searchsorted(number, number[-1]))  # the last block may go on in the next batch
        if last:
            yield table.slice(0, last), number[:last]
        kept = table.slice(last).to_batches()
        wanted = max(ROWS_AT_ONCE, 2 * (len(table) - last))
    if sum(b.num_rows for b in kept):
        yield _numbered(kept, key)


class _Cells:
    """The filled cells of some blocks and their borders, mirrored ones included, sorted by a code per cell."""

    def __init__(self, number: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray, span: int) -> None:
        held = (row >= 0) & (row < span) & (column >= 0) & (column < span)
        codes = ((number * span + row) * span + column)[held]
        order = np.argsort(codes, kind="stable")
        self.span = span
        self.codes = np.append(codes[order], np.iinfo(np.int64).max)
        self.values = np.append(value[held][order], 0.0)

    def patches(self, at: np.ndarray, radius: int) -> np.ndarray:
        """The cells within ``radius`` of those with the codes ``at``, as squares."""
        out = np.zeros((len(at), 2 * radius + 1, 2 * radius + 1))
        for k in range(2 * radius + 1):
            wanted = at + (k - radius) * self.span - radius
            place = np.searchsorted(self.codes, wanted)
            for m in range(2 * radius + 1):
                hit = self.codes[place] == wanted + m
                out[:, k, m] = np.where(hit, self.values[place], 0.0)
                place += hit
        return out

    def region(self, number: int) -> np.ndarray:
        """One block and its border as a square."""
        size = self.span**2
        low, high = np.searchsorted(self.codes, [number * size, (number + 1) * size])
        out = np.zeros(size)
        out[self.codes[low:high] - number * size] = self.values[low:high]
        return out.reshape(self.span, self.span)


def _windows_of(x: np.ndarray, size: int, step: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window that may cover ``x``: its index, and its cells before and after ``x``."""
    windows = [x // step - k for k in range(-(-size // step))]
    return [(t, x - t * step, t * step + size - 1 - x) for t in windows]


def _means_by_surroundings(model, cells: _Cells, at: np.ndarray, rows: list, columns: list, covers) -> np.ndarray:
    """Mean prediction of a model with a radius for the cells with codes ``at``.

    All windows whose edge is out of the model's sight predict the same, so most cells
    are computed once.  Well-filled blocks are computed as a whole.
    """
    radius = model.radius
    total, inner, count = np.zeros(len(at)), np.zeros(len(at)), np.zeros(len(at))
    reach = np.arange(-radius, radius + 1)

    def predict(places: np.ndarray, inside: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        parts = [places[k : k + PATCHES_AT_ONCE] for k in range(0, len(places), PATCHES_AT_ONCE)]
        return np.concatenate([model.inner(cells.patches(at[p], radius), inside(p))[:, 0, 0] for p in parts] + [np.zeros(0)])

    for ti, above, below in rows:
        for tj, left, right in columns:
            valid = covers(ti, tj) & (below >= 0) & (right >= 0)
            free = np.minimum(np.minimum(above, below), np.minimum(left, right)) >= radius
            count += valid
            inner += valid & free
            edge = np.flatnonzero(valid & ~free)

            def inside(p: np.ndarray, above=above, below=below, left=left, right=right) -> np.ndarray:
                high = (reach >= -above[p, None]) & (reach <= below[p, None])
                wide = (reach >= -left[p, None]) & (reach <= right[p, None])
                return high[:, :, None] & wide[:, None, :]

            total[edge] += predict(edge, inside)
    block = at // cells.span**2
    filled = np.bincount(block) * (2 * radius + 1) ** 2 > cells.span**2
    for number in np.flatnonzero(filled):
        own = np.flatnonzero(block == number)
        place = at[own] - number * cells.span**2
        whole = model.inner(cells.region(number)[None], np.ones((cells.span, cells.span)))[0]
        total[own] += inner[own] * whole[place // cells.span - radius, place % cells.span - radius]
    single = np.flatnonzero((inner > 0) & ~filled[block])
    total[single] += inner[single] * predict(single, lambda p: np.ones((2 * radius + 1, 2 * radius + 1)))
    return total / np.where(count, count, np.nan)


def _means_by_windows(model: TileModel, cells: _Cells, at: np.ndarray, rows: list, columns: list, covers, size: int) -> np.ndarray:
    """Mean prediction of any model, which gets every window that holds one of the cells with codes ``at``."""
    total, count = np.zeros(len(at)), np.zeros(len(at))
    block, place = at // cells.span**2, at % cells.span**2
    hits = [
        np.stack([own := np.flatnonzero(covers(ti, tj) & (below >= 0) & (right >= 0)), block[own], above[own], left[own]])
        for ti, above, below in rows
        for tj, left, right in columns
    ]
    cell, of_block, above, left = np.concatenate(hits, axis=1)
    first_row, first_column = place[cell] // cells.span - above, place[cell] % cells.span - left
    windows, of_window = np.unique(np.stack([of_block, first_row, first_column]), axis=1, return_inverse=True)
    order = np.argsort(of_window, kind="stable")
    number, region = -1, np.zeros((0, 0))
    for low in range(0, windows.shape[1], WINDOWS_AT_ONCE):
        stack = []
        for k, row, column in windows[:, low : low + WINDOWS_AT_ONCE].T:
            if k != number:
                number, region = k, cells.region(k)
            stack.append(region[row : row + size, column : column + size])
        found = np.asarray(model(np.stack(stack)), dtype=np.float64).reshape(len(stack), size, size)
        start, end = np.searchsorted(of_window[order], [low, low + len(stack)])
        own = order[start:end]
        np.add.at(total, cell[own], found[of_window[own] - low, above[own], left[own]])
        np.add.at(count, cell[own], 1)
    return total / np.where(count, count, np.nan)


def _score_blocks(model: TileModel, size: int, step: int, key: list[str]):
    border, side = border_width(model, size, step), BLOCK_STEPS * step
    span = side + 2 * border
    by_surroundings = hasattr(model, "radius") and model.radius <= border

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_blocks(batches, key):
            i, j, bi, bj, band = (table.column(c).to_numpy() for c in ("bin1", "bin2", "bi", "bj", "band"))
            value = table.column("value").to_numpy()
            value = np.where(np.isnan(value), 0.0, value)
            row, column = i - bi * side + border, j - bj * side + border
            off = np.flatnonzero(i != j)
            cells = _Cells(
                np.concatenate([number, number[off]]),
                np.concatenate([row, (j - bi * side + border)[off]]),
                np.concatenate([column, (i - bj * side + border)[off]]),
                np.concatenate([value, value[off]]),
                span,
            )
            own = np.flatnonzero((i // side == bi) & (j // side == bj))
            at = ((number * span + row) * span + column)[own]
            rows, columns = _windows_of(i[own], size, step), _windows_of(j[own], size, step)
            reaches = band[own]

            def covers(ti: np.ndarray, tj: np.ndarray, reaches: np.ndarray = reaches) -> np.ndarray:
                return (ti >= 0) & (tj >= 0) & (np.abs(ti - tj) * step <= reaches)

            if by_surroundings:
                scores = _means_by_surroundings(model, cells, at, rows, columns, covers)
            else:
                scores = _means_by_windows(model, cells, at, rows, columns, covers, size)
            scored = np.isfinite(scores)
            result = table.select(PIXEL_KEY).take(pa.array(own[scored]))
            yield from result.append_column("score", pa.array(scores[scored])).combine_chunks().to_batches()

    return score


def model_scores(
    pixels: DataFrame,
    value: str,
    model: TileModel,
    size: int = TILE_SIZE,
    step: int = TILE_STEP,
    max_dist: Column | int | None = None,
) -> DataFrame:
    """Per pixel the mean prediction of ``model`` over all windows that cover it.

    ``pixels`` has one row per pixel on or above the diagonal; absent cells, and null or NaN values,
    are 0.  With ``max_dist`` (in bins, a number or a column), only pixels at most
    that far from the diagonal take part, and only windows whose offset from the
    diagonal, ``|ti - tj| * step``, is within it.
    """
    band = F.lit(1 << 40) if max_dist is None else max_dist if isinstance(max_dist, Column) else F.lit(int(max_dist))
    cells = pixels.select(*PIXEL_KEY, F.col(value).cast("double").alias("value"), band.cast("long").alias("band"))
    cells = cells.filter((F.col("bin2") - F.col("bin1")) <= F.col("band"))
    key = [*MATRIX_KEY, "bi", "bj"]
    dealt = dealt_to_blocks(cells, border_width(model, size, step), BLOCK_STEPS * step)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pixels.select(*PIXEL_KEY).schema) + ", score double"
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_score_blocks(model, size, step, key), schema)


# Scoring functions travel to the Python workers by value, so executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
