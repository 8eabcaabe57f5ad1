"""Exact nearest-neighbour join that avoids comparing a probe with every target in a large group.

Targets are partitioned into cells of bounded size. A small group is a single cell. A cell over capacity is
recursively split into a grid over its bounding box, and each probe visits only the child cells that could
still contain its nearest target (branch and bound, after Roussopoulos et al., 1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from gaugeline.operators.ranking import top_n_per_group, get_max_count
from gaugeline.session import materialize, spread

# Candidates beyond a ``within`` limit are filtered out before the sort, which allows a much higher capacity.
CAPACITY = 256
CAPACITY_WITH_LIMIT = 2048

_PARTS_PER_SPLIT = 256


@dataclass(frozen=True)
class NearestJoin:
    """Join each probe to the nearest target in its group by Euclidean distance.

    Attributes:
        on: equality join keys that define a group.
        probe_key: columns that identify a probe. A probe may have one row in each of several groups.
        tie_break: target column used to break distance ties, lowest value first.
        axes: coordinate columns, which must be present and non-null on both sides.
        within: probe column holding the maximum search distance; unlimited if omitted.
        unlike: a probe column and a target column whose values must differ.
        capacity: maximum number of targets in a cell that is searched by brute force.
    """

    on: Sequence[str]
    probe_key: Sequence[str]
    tie_break: str
    axes: Sequence[str] = ("x", "y")
    within: str | None = None
    unlike: tuple[str, str] | None = None
    capacity: int = CAPACITY

    def __call__(
        self, probes: DataFrame, targets: DataFrame, largest_group: int | None = None
    ) -> DataFrame:
        """Return one row per matched probe with its non-coordinate columns, the target's columns and ``distance``.

        Pass an upper bound on the number of targets per group as ``largest_group`` to skip counting them.
        """
        if largest_group is None:
            largest_group = get_max_count(targets.groupBy(*self.on).count(), "count")
        probes = probes.withColumnsRenamed(
            {axis: f"probe_{axis}" for axis in self.axes}
        )
        if largest_group <= self.capacity:
            candidates = probes.join(targets, list(self.on))
        else:
            candidates = self._descend(probes, targets)
        candidates = candidates.withColumn("distance", self._length("{0} - probe_{0}"))
        if self.unlike:
            candidates = candidates.filter("{} != {}".format(*self.unlike))
        if self.within:
            candidates = candidates.filter(f"distance <= {self.within}")
        nearest = top_n_per_group(
            candidates, self.probe_key, ["distance", self.tie_break]
        )
        return nearest.drop(*(f"probe_{axis}" for axis in self.axes))

    def _length(self, component: str) -> Column:
        squares = (
            f"({component.format(axis)}) * ({component.format(axis)})"
            for axis in self.axes
        )
        return expr(f"sqrt({' + '.join(squares)})")

    def _descend(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Repeatedly split cells that exceed capacity, then join each probe to the targets in its candidate cells."""
        cell_keys = [*self.on, "cell"]
        probes = materialize(probes.withColumn("cell", lit("")), "probes")
        targets = self._without_shadowed(
            targets.join(probes.select(*self.on).distinct(), list(self.on), "left_semi")
        )
        targets = materialize(
            targets.withColumns({"parent": lit(""), "cell": lit("")}), "targets"
        )
        bounding_boxes = materialize(self._boxes(targets), "boxes")
        while not bounding_boxes.filter("crowded").isEmpty():
            targets = materialize(self._split(targets, bounding_boxes), "targets")
            bounding_boxes = materialize(self._boxes(targets), "boxes")
            probes = materialize(self._follow(probes, bounding_boxes), "probes")
        return (
            spread(probes, *self.probe_key)
            .join(targets, cell_keys)
            .drop("cell", "parent")
        )

    def _without_shadowed(self, targets: DataFrame) -> DataFrame:
        """Deduplicate targets with identical coordinates, which no grid can separate, keeping any that could be selected."""
        position_keys = [*self.on, *self.axes]
        if not self.unlike:
            return top_n_per_group(targets, position_keys, [self.tie_break])
        deduplicated = top_n_per_group(
            targets, [*position_keys, self.unlike[1]], [self.tie_break]
        )
        return top_n_per_group(deduplicated, position_keys, [self.tie_break], count=2)

    def _boxes(self, targets: DataFrame) -> DataFrame:
        range_columns = [*self.axes, *(self.unlike[1:] if self.unlike else ())]
        has_extent = " OR ".join(
            f"min({axis}) / 2 < max({axis}) / 2" for axis in self.axes
        )
        return targets.groupBy(*self.on, "parent", "cell").agg(
            expr(f"count(*) > {self.capacity} AND ({has_extent})").alias("crowded"),
            *(F.min(name).alias(f"low_{name}") for name in range_columns),
            *(F.max(name).alias(f"high_{name}") for name in range_columns),
        )

    def _split(self, targets: DataFrame, bounding_boxes: DataFrame) -> DataFrame:
        # Halve the coordinates so the bounding box width cannot overflow for finite inputs.
        fraction_template = (
            "try_divide({0} / 2 - low_{0} / 2, high_{0} / 2 - low_{0} / 2)"
        )
        num_bins = round(_PARTS_PER_SPLIT ** (1 / len(self.axes)))
        bin_indices = (
            expr(
                f"least(floor({fraction_template.format(axis)} * {num_bins}), {num_bins - 1})"
            )
            for axis in self.axes
        )
        child_cell = when(
            col("crowded"), concat_ws(".", "cell", *bin_indices)
        ).otherwise(col("cell"))
        targets_with_bounds = targets.join(
            bounding_boxes.drop("parent"), [*self.on, "cell"]
        )
        return targets_with_bounds.withColumns(
            {"parent": col("cell"), "cell": child_cell}
        ).select(*targets.columns)

    def _follow(self, probes: DataFrame, bounding_boxes: DataFrame) -> DataFrame:
        """Assign probes to child cells, pruning cells whose minimum distance exceeds another cell's maximum distance."""
        min_distance = self._length(
            "greatest(low_{0} - probe_{0}, probe_{0} - high_{0}, 0D)"
        )
        max_distance = self._length(
            "greatest(high_{0} - probe_{0}, probe_{0} - low_{0})"
        )
        candidate_cells = probes.withColumnRenamed("cell", "parent").join(
            bounding_boxes, [*self.on, "parent"]
        )
        if self.unlike:
            candidate_cells = candidate_cells.filter(
                "{0} != low_{1} OR {0} != high_{1}".format(*self.unlike)
            )
        if self.within:
            candidate_cells = candidate_cells.filter(min_distance <= col(self.within))
        with_upper_bound = candidate_cells.withColumn(
            "bound", F.min(max_distance).over(Window.partitionBy(*self.probe_key))
        )
        return with_upper_bound.filter(min_distance <= col("bound")).select(
            *probes.columns
        )
