"""Skew-resistant window operations for series that may be too large for one task.

A window partitioned only by server would send all rows of the busiest server to one task. Instead,
each series is bucketed into blocks and processed in two window passes. The first partitions by
``_block``. The second partitions by ``_lane``: interior rows stay in their block's partition,
while the boundary rows of all blocks (at most two each) share a *boundary partition* that
propagates values between blocks. Results match those of a plain window, and the input is read once.

Input that is cheap to read twice needs only the first pass: see :meth:`Series.with_totals`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from fleetvitals.functions.time import DAY, time_bucket

MergeableAggregate = Literal["sum", "min", "max"]

# Functions that merge a block-local aggregate with the aggregate of all preceding blocks.
_COMBINE = {
    "sum": lambda local, prefix: coalesce(local + prefix, local, prefix),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class Series:
    """Window operations partitioned by ``keys`` and sorted by ``order``, then by ``ties``.

    The ordering must be total. Each block spans ``block_seconds``, which suits series with a
    bounded row rate, such as one row per minute. If the rate is unbounded or the ordering is not by
    time, pass None to get equal-sized blocks from range partitioning, at the cost of one more
    shuffle.

    Results include the helper column ``_block`` so that a subsequent operation on the same series
    can reuse their partitioning.
    """

    keys: Sequence[str]
    order: str
    ties: Sequence[str] = ()
    block_seconds: int | None = DAY

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``: a struct of ``columns`` from the prior row, null on the first row."""
        return self._with_neighbours(df, columns, {"previous": lag})

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next``: a struct of ``columns`` from the following row, null on the last row."""
        return self._with_neighbours(df, columns, {"next": lead})

    def with_previous_and_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add both ``previous`` and ``next`` with no more shuffles than either needs alone."""
        return self._with_neighbours(df, columns, {"previous": lag, "next": lead})

    def with_upcoming(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Backward-fill ``column`` into ``name``: the first non-null value at or after each row.

        The boundary partition holds each block's first row and any rows their block cannot fill.
        """

        def backward_fill(value_col: str, partition_col: str) -> Column:
            lookahead_window = self._window(partition_col, backwards=True).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return last(value_col, ignorenulls=True).over(lookahead_window)

        local_fill = backward_fill(column, "_block")
        is_first = lead("_block").over(self._window("_block", backwards=True)).isNull()
        return (
            self._with_block(df)
            .withColumns(
                {"_near": local_fill, "_lane": _lane(is_first | local_fill.isNull())}
            )
            .withColumn(name, backward_fill("_near", "_lane"))
            .drop("_near", "_lane")
        )

    def with_totals(
        self, df: DataFrame, totals: Mapping[str, str], previous: Sequence[str] = ()
    ) -> DataFrame:
        """Add running sums of the non-null SQL values in ``totals``, and optionally ``previous``.

        ``df`` is read twice and shuffled once. The first read aggregates each time block to one
        row. Only those rows pass through a window over the whole series before being joined back.
        """
        if self.block_seconds is None:
            raise ValueError("sampled blocks would differ between the two readings")
        df = self._with_block(df).withColumn("_part", struct(*self.keys, "_block"))
        sort_keys = (self.order, *self.ties)
        block_window = Window.partitionBy("_part").orderBy(*sort_keys)
        series_window = Window.partitionBy(
            *(f"_part.{key}" for key in self.keys)
        ).orderBy("_part._block")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

        block_aggs = []
        prefix_columns = []
        output_columns = {}
        for name, value_sql in totals.items():
            total = F.sum(expr(value_sql))
            block_aggs.append(total.alias(name))
            prefix_columns.append(F.sum(name).over(preceding_window).alias(f"_{name}"))
            output_columns[name] = total.over(running_window) + zeroifnull(f"_{name}")
        if previous:
            values = struct(*previous)
            block_aggs.append(max_by(values, struct(*sort_keys)).alias("previous"))
            prefix_columns.append(
                lag("previous").over(series_window).alias("_previous")
            )
            output_columns["previous"] = coalesce(
                lag(values).over(block_window), "_previous"
            )
        prefix_df = (
            df.groupBy("_part").agg(*block_aggs).select("_part", *prefix_columns)
        )
        return (
            df.join(prefix_df.hint("merge"), "_part")
            .withColumns(output_columns)
            .drop(*prefix_df.columns)
        )

    def with_row_number(
        self, df: DataFrame, name: str, backwards: bool = False
    ) -> DataFrame:
        """Add ``name``: the 1-based row number within each series."""
        numbered_df = self.with_running(df, name, "sum", "1", backwards)
        return numbered_df.withColumn(name, col(name).cast("int"))

    def with_running(
        self,
        df: DataFrame,
        name: str,
        agg_func: MergeableAggregate,
        value_sql: str,
        backwards: bool = False,
    ) -> DataFrame:
        """Add ``name``: the running ``agg_func`` of ``value_sql`` up to and including each row.

        With ``backwards``, aggregate the current and following rows instead. Each block's first row
        holds the block total in the boundary partition, where preceding blocks are aggregated.
        """
        aggregate = expr(f"{agg_func}({value_sql})")
        block_window = self._window("_block", backwards)
        full_block_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self._window("_lane", backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_first = row_number().over(block_window) == 1
        return (
            self._with_block(df)
            .withColumns(
                {"_total": aggregate.over(full_block_window), "_lane": _lane(is_first)}
            )
            .withColumn("_earlier", expr(f"{agg_func}(_total)").over(preceding_window))
            .withColumns(
                {
                    "_local": aggregate.over(running_window),
                    "_carried": first("_earlier").over(running_window),
                }
            )
            .withColumn(name, _COMBINE[agg_func](col("_local"), col("_carried")))
            .drop("_total", "_lane", "_earlier", "_local", "_carried")
        )

    def with_trailing(
        self, df: DataFrame, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add trailing window columns with a lookback of at most one time block.

        ``build_columns`` receives a window ordered by time in microseconds. Every row is also
        replicated into the next block so that no frame is truncated.
        """
        window = Window.partitionBy(*self.keys, "_lane").orderBy("_micros")
        target_blocks = explode(array("_block", col("_block") + 1))
        return (
            self._with_block(df)
            .withColumns({"_micros": unix_micros(self.order), "_lane": target_blocks})
            .withColumns(build_columns(window))
            .filter("_lane = _block")
            .drop("_lane", "_micros")
        )

    def collapse_runs(
        self, df: DataFrame, continues: str, merge: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Merge each run of consecutive rows (gaps and islands), keeping its minimum ``order``.

        The SQL predicate ``continues`` tests whether a row extends the run of the preceding row,
        available as the struct ``previous``. It is also evaluated on partially merged runs, so it
        must compare the start of a row with the end of ``previous``. ``merge`` maps each column to
        its aggregate function.
        """
        merge = {self.order: "min", **merge}
        df = self._with_block(df).withColumn("_edge", self._at_edge())
        partial_runs = self._merge_runs(
            df, "_block", continues, {**merge, "_edge": "max"}
        )
        partial_runs = partial_runs.withColumn("_lane", _lane(col("_edge")))
        continues_across_blocks = f"previous._block <> _block AND ({continues})"
        return self._merge_runs(
            partial_runs, "_lane", continues_across_blocks, merge
        ).drop("_lane")

    def _with_neighbours(
        self,
        df: DataFrame,
        columns: Sequence[str],
        offset_funcs: Mapping[str, Callable],
    ) -> DataFrame:
        values = struct(*columns)
        block_window = self._window("_block")
        boundary_window = self._window("_lane")
        local_columns = {
            f"_{name}": func(values).over(block_window)
            for name, func in offset_funcs.items()
        }
        output_columns = {
            name: coalesce(f"_{name}", func(values).over(boundary_window))
            for name, func in offset_funcs.items()
        }
        first_pass_df = self._with_block(df).withColumns(
            {**local_columns, "_lane": _lane(self._at_edge())}
        )
        return first_pass_df.withColumns(output_columns).drop(*local_columns, "_lane")

    def _at_edge(self) -> Column:
        block_window = self._window("_block")
        return (
            lag("_block").over(block_window).isNull()
            | lead("_block").over(block_window).isNull()
        )

    def _merge_runs(
        self,
        df: DataFrame,
        partition_col: str,
        continues: str,
        merge: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        window = self._window(partition_col)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("previous", lag(struct(*df.columns)).over(window))
            .withColumn(
                "_run",
                expr(f"count_if(({continues}) IS NOT TRUE)").over(running_window),
            )
            .groupBy(*self.keys, partition_col, "_run")
            .agg(
                *(
                    expr(f"{agg_func}({name}) AS {name}")
                    for name, agg_func in merge.items()
                )
            )
            .drop("_run")
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        if self.block_seconds is None:
            partitioned_df = df.repartitionByRange(*self.keys, self.order, *self.ties)
            return partitioned_df.withColumn("_block", spark_partition_id())
        block_metadata = {"time": self.order, "seconds": self.block_seconds}
        if "_block" in df.columns and df.schema["_block"].metadata == block_metadata:
            return df
        block = time_bucket(self.order, self.block_seconds)
        return df.drop("_block").select(
            "*", block.alias("_block", metadata=block_metadata)
        )

    def _window(self, partition_col: str, backwards: bool = False) -> WindowSpec:
        direction = desc if backwards else asc
        sort_keys = [direction(column) for column in (self.order, *self.ties)]
        return Window.partitionBy(*self.keys, partition_col).orderBy(*sort_keys)


def sum_between(column: Column, window: WindowSpec, start: int, end: int) -> Column:
    """Sum ``column`` over ``window.rangeBetween(start, end)``, returning 0 for an empty frame.

    Computed as the difference of two running totals, because a sliding frame would be re-summed
    for every row. Use integer or decimal values so that the subtraction is exact.
    """
    sum_through_end = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, end)
    )
    sum_before_start = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, start - 1)
    )
    return zeroifnull(sum_through_end) - zeroifnull(sum_before_start)


def _lane(is_boundary: Column) -> Column:
    """Return the second-pass partition key: null for boundary rows, otherwise ``_block``."""
    return when(~is_boundary, col("_block"))
