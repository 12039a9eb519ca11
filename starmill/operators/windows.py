"""Ordered window functions over groups that are too large for one task.

A standard window sends each group to a single task. This module samples range boundaries that
split large groups into slices of roughly equal size. Each slice is scanned independently, and a
summary with one row per slice carries the running value across boundaries. The boundaries affect
only load balancing, never the result, and a recomputed task uses the same ones.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmill.session import get_shuffle_partitions
from starmill.sources.files import materialize

# The column holding the slice number. It is null for groups that are not split.
SLICE = "_slice"

# Caps the sample size, the boundaries in the plan, and the broadcast summary (two rows per boundary).
MAX_SLICES = 8192

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32


class Scan(NamedTuple):
    """A window function that can be computed per slice and combined across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Scan:
    """Sum ``value`` over the group's preceding rows; 0 for the first row."""
    return Scan(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows(window)), lit(0)
        ),
        summarize=lambda column, sort_key: F.sum(column),
        combine=lambda partial_sum, offset: partial_sum + coalesce(offset, lit(0)),
    )


def max_before(value: Column) -> Scan:
    """Take the maximum of ``value`` over the group's preceding rows, ignoring nulls."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarize=lambda column, sort_key: F.max(column),
        combine=greatest,
    )


def lag(value: Column) -> Scan:
    """Get the previous row's value; null for a group's first row. Values must not be null."""
    return Scan(
        value, lambda column, window: F.lag(column).over(window), max_by, coalesce
    )


def lead(value: Column) -> Scan:
    """Get the next row's value; null for a group's last row. Values must not be null."""
    return Scan(
        value, lambda column, window: F.lead(column).over(window), min_by, coalesce
    )


class SlicedWindow:
    """Like ``Window.partitionBy(*group).orderBy(*order_by)``, sliced by sampling ``reference_df``.

    ``order_by`` is a list of bigint expressions, sorted ascending with nulls first. Tied rows share
    a slice, so avoid large ties. If ``group`` is empty, all rows form one group.
    """

    def __init__(
        self, reference_df: DataFrame, group: Sequence[str], order_by: Sequence[Column]
    ):
        self._group = list(group)
        self._order = list(order_by)
        self._group_hash = xxhash64(*group) if group else lit(0).cast("bigint")
        self._position = array(self._group_hash, *order_by)
        self._cuts = self._choose_cuts(reference_df)

    def ready_to_scan(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any group is split, since ``scan`` then reads it twice."""
        return materialize(df, "window-input") if self._cuts else df

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to ``df``.

        The result may retain the ``SLICE`` column, which lets a subsequent scan avoid a shuffle.
        """
        if not self._cuts:
            return df.withColumns(self._within(self._group, scans))

        sliced_df = df
        if SLICE not in df.columns:
            sliced_df = df.withColumn(SLICE, when(self._is_cut(), self._slice_number()))
        scanned_df = sliced_df.withColumns(self._within([*self._group, SLICE], scans))
        carry_df = self._carried(sliced_df.filter(self._is_cut()), scans)
        joined_df = scanned_df.join(
            broadcast(carry_df), self._slice_key() == carry_df["_key"], "left"
        )
        combined_columns = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return joined_df.withColumns(combined_columns).drop("_key", "_carried")

    def _choose_cuts(self, df: DataFrame) -> list[list[int | None]]:
        row_count = df.count()
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_slices = min(
            row_count // _SAMPLES_PER_SLICE,
            _SLICES_PER_TASK * num_partitions,
            MAX_SLICES,
        )
        if num_slices < 3:
            return []
        fraction = num_slices * _SAMPLES_PER_SLICE / row_count
        sample_df = df.select(self._position.alias("position")).sample(fraction, seed=0)
        sort_keys = sample_df.agg(sort_array(collect_list("position"))).first()[0]
        boundaries = [
            sort_keys[len(sort_keys) * i // num_slices] for i in range(1, num_slices)
        ]
        # Groups smaller than an average partition do not need to be split.
        boundary_counts = Counter(boundary[0] for boundary in boundaries)
        return [
            boundary
            for boundary in boundaries
            if boundary_counts[boundary[0]] >= max(2, num_slices // num_partitions)
        ]

    def _within(
        self, partition_by: Sequence[str], scans: dict[str, Scan]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        return {name: scan.over(scan.value, window) for name, scan in scans.items()}

    def _carried(self, sliced_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute, per slice, the value each scan carries over from the group's other slices."""
        partial_aggs = (
            scan.summarize(scan.value, self._position) for scan in scans.values()
        )
        summaries_df = sliced_df.groupBy(*self._group, SLICE).agg(
            *(agg.alias(name) for name, agg in zip(scans, partial_aggs))
        )
        cross_slice_window = Window.partitionBy(*self._group).orderBy(SLICE)
        carry_columns = (
            scan.over(col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        )
        carry_struct = struct(*carry_columns).alias("_carried")
        return summaries_df.select(self._slice_key().alias("_key"), carry_struct)

    def _slice_key(self) -> Column:
        return struct(*self._group, SLICE)

    def _is_cut(self) -> Column:
        return self._group_hash.isin(sorted({boundary[0] for boundary in self._cuts}))

    def _slice_number(self) -> Column:
        """Count the boundaries at or before the row's sort key, using binary search."""
        boundaries = from_json(lit(json.dumps(self._cuts)), "array<array<bigint>>")
        steps = lit([1 << bit for bit in reversed(range(len(self._cuts).bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(boundaries, index + step - 1) <= self._position
            return when(can_advance, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
