"""The experimental design every report is laid out on.

Each block holds four plots in a 2 x 2 layout of fire and rodent
treatments. The values below are the field protocol's own codes and
labels; they are parameters of :class:`Design` so another protocol can be
described without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COVER_MODE = "Cover Data"
DENSITY_MODE = "Density Data"

# Plot codes in report order, with their (fire, rodents) treatments.
PLOT_TREATMENTS = {
    "BN": ("Burned", "Excluded"),
    "BS": ("Burned", "Present"),
    "UN": ("Unburned", "Excluded"),
    "US": ("Unburned", "Present"),
}


@dataclass(frozen=True)
class Design:
    """Plots, treatments, default blocks and expected counts of a survey design."""

    plots: tuple[str, ...] = tuple(PLOT_TREATMENTS)
    fire: tuple[str, ...] = tuple(v[0] for v in PLOT_TREATMENTS.values())
    rodents: tuple[str, ...] = tuple(v[1] for v in PLOT_TREATMENTS.values())
    default_blocks: tuple[str, ...] = ("1", "2", "3", "4", "5")
    points_per_plot: int = 36
    count_columns: int = 12
    empty_hit_label: str = "NO_HIT"

    def plot_array(self) -> Column:
        return F.array(*[F.lit(p) for p in self.plots])

    def plot_rank(self, plot: Column) -> Column:
        """1-based position of a plot code in report order; NULL for other codes."""
        return F.when(plot.isin(*self.plots), F.array_position(self.plot_array(), plot))

    def fire_of(self, plot: Column) -> Column:
        expr = None
        for p, f in zip(self.plots, self.fire):
            expr = F.when(plot == p, f) if expr is None else expr.when(plot == p, f)
        return expr.otherwise(F.lit(""))

    def rodents_of(self, plot: Column) -> Column:
        expr = None
        for p, r in zip(self.plots, self.rodents):
            expr = F.when(plot == p, r) if expr is None else expr.when(plot == p, r)
        return expr.otherwise(F.lit(""))


DEFAULT_DESIGN = Design()
