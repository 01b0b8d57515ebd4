"""Cells of nearby points, for searches that must not compare all pairs.

Every search group starts as one cell.  A cell with too many points is cut along
its own widest dimension, at up to 15 quantiles, until no cell is overfull; so
points that tie on some dimensions are told apart by the others, and cells stay
small however the points cluster.  All cells of a level are cut in one job.

A search walks down the levels and drops every cell whose bounding box lies out
of reach.  The steps are equi-joins with the table of cells, which is broadcast
only where a count shows it to be small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.operators.joins import broadcast_if_small
from wxtwin.sources.store import stored

CELL_ROWS = 256
WAYS = 16
# Rounding may put a distance a little below the box distance that bounds it.
SLACK = 1e-9


def with_slack(distance: Column) -> Column:
    return distance * (1 + SLACK) + SLACK


def _sum_of_squares(terms: list[Column]) -> Column:
    total = terms[0] * terms[0]
    for t in terms[1:]:
        total = total + t * t
    return total


@dataclass
class Cells:
    """``points`` with their ``_cell``, and per level the cells with their parent,
    bounding box, least number of stations and, if they were cut, the cuts."""

    points: DataFrame
    levels: list[DataFrame]
    group: list[str]
    dims: tuple[str, ...]

    def joined(self, other: Cells) -> Cells:
        """These cells and ``other``, which are of other search groups."""
        depth = max(len(self.levels), len(other.levels))
        levels = [a.unionByName(b) for a, b in zip(self._deepened(depth), other._deepened(depth), strict=True)]
        return Cells(self.points.unionByName(other.points), levels, self.group, self.dims)

    def _deepened(self, depth: int) -> list[DataFrame]:
        # No cell of the last level is cut, so each can be its own only child.
        last = self.levels[-1].withColumn("_parent", F.col("_cell"))
        return self.levels + [last] * (depth - len(self.levels))

    def _child(self) -> Column:
        value = F.element_at(F.array(*self.dims), F.col("_dim"))
        return F.when(F.col("_dim").isNull(), F.col("_cell")).otherwise(
            F.xxhash64("_cell", F.size(F.filter("_cuts", lambda c: c < value)), F.array_contains("_ties", value)))

    def _cut_cells(self, level: int) -> DataFrame:
        cut = self.levels[level].where("_dim IS NOT NULL")
        return broadcast_if_small(cut.select(*self.group, "_cell", "_dim", "_cuts", "_ties"))

    def at_home(self, origins: DataFrame, n_stations: int) -> DataFrame:
        """``origins`` with the ``_cell`` that each falls into, and ``_far``: no less
        than the distance of its ``n_stations`` nearest stations, own one included."""
        found = origins.withColumn("_cell", F.lit(0).cast("long")).withColumn("_far", F.lit(float("inf")))
        for level, nodes in enumerate(self.levels):
            box = broadcast_if_small(nodes.where(F.col("_stations") >= n_stations).select(
                *self.group, "_cell", F.col("_spread").alias("_their_spread"), *[c for d in self.dims for c in (f"_lo{d}", f"_hi{d}")]))
            corner = [F.greatest(F.col(d) - F.col(f"_lo{d}"), F.col(f"_hi{d}") - F.col(d)) for d in self.dims]
            far = F.sqrt(_sum_of_squares([*corner, F.col("_spread") + F.col("_their_spread")]))
            found = (found.join(box, [*self.group, "_cell"], "left")
                     .select(*origins.columns, "_cell", F.least("_far", far).alias("_far")))
            if level < len(self.levels) - 1:
                found = (found.join(self._cut_cells(level), [*self.group, "_cell"], "left")
                         .select(*origins.columns, self._child().alias("_cell"), "_far"))
        return found

    def within_reach(self, origins: DataFrame) -> DataFrame:
        """``origins`` once per ``_cell`` whose box is no farther than ``_reach``."""
        found = origins.withColumn("_cell", F.lit(0).cast("long"))
        reach = with_slack(F.col("_reach"))
        for nodes in self.levels[1:]:
            below = broadcast_if_small(nodes.select(*self.group, F.col("_parent").alias("_cell"), F.col("_cell").alias("_below"),
                                                    *[c for d in self.dims for c in (f"_lo{d}", f"_hi{d}")]))
            gap = [F.greatest(F.lit(0.0), F.col(f"_lo{d}") - F.col(d), F.col(d) - F.col(f"_hi{d}")) for d in self.dims]
            found = (found.join(below, [*self.group, "_cell"]).where(F.sqrt(_sum_of_squares(gap)) <= reach)
                     .select(*origins.columns, F.col("_below").alias("_cell")))
        return found


def _described(points: DataFrame, group: list[str], dims: tuple[str, ...], cell_rows: int) -> DataFrame:
    fractions = F.expr("array(" + ", ".join(f"{i / WAYS}D" for i in range(1, WAYS)) + ")")
    nodes = points.groupBy(*group, "_parent", "_cell").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_first").alias("_stations"), F.max("_spread").alias("_spread"),
        *[a for d in dims for a in (F.min(d).alias(f"_lo{d}"), F.max(d).alias(f"_hi{d}"),
                                    F.percentile_approx(d, fractions, 1000).alias(f"_q{d}"))])
    width = F.array(*[F.col(f"_hi{d}") - F.col(f"_lo{d}") for d in dims])
    widest = F.array_position(width, F.array_max(width)).cast("int")
    nodes = nodes.withColumn("_dim", F.when((F.col("_n") > cell_rows) & (F.array_max(width) > 0), widest))
    quantiles = F.element_at(F.array(*[F.col(f"_q{d}") for d in dims]), F.col("_dim"))
    # Points up to a cut lie below it.  A value that fills several quantiles gets a
    # cell of its own, which other dimensions can then divide.
    ties = F.filter(quantiles, lambda c: F.size(F.filter(quantiles, lambda x: x == c)) > 1)
    return nodes.select(*group, "_parent", "_cell", "_stations", "_spread", "_dim", F.array_distinct(quantiles).alias("_cuts"),
                        F.array_distinct(ties).alias("_ties"),
                        *[c for d in dims for c in (f"_lo{d}", f"_hi{d}")])


def build_cells(points: DataFrame, group: list[str], dims: tuple[str, ...], cell_rows: int = CELL_ROWS) -> Cells:
    """Cells of ``points``, which have the ``group`` columns, ``_tid`` (station),
    ``dims`` and ``_spread``: by how much, at most, a distance may exceed what the
    dimensions show, as the hypotenuse over the spreads of both points."""
    root = F.lit(0).cast("long")
    # One row of each station is counted: a cell has at least as many stations, and
    # no cell's stations must be told apart.
    first = F.row_number().over(Window.partitionBy(*group, "_tid").orderBy(*dims)) == 1
    points = points.withColumn("_first", first)
    cells = Cells(stored(points.withColumn("_parent", root).withColumn("_cell", root)), [], group, dims)
    while True:
        cells.levels.append(stored(_described(cells.points, group, dims, cell_rows)))
        if not cells.levels[-1].where("_dim IS NOT NULL").limit(1).count():
            return cells
        cells.points = stored(cells.points.join(cells._cut_cells(len(cells.levels) - 1), [*group, "_cell"], "left")
                              .select(*points.columns, F.col("_cell").alias("_parent"), cells._child().alias("_cell")))
