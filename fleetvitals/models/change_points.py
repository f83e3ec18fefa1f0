"""Change point detection on CPU utilization, using binary segmentation.

A segment is split at the point that most reduces its sum of squared deviations, recursively, as
long as the gain exceeds a penalty. Splitting ``n`` values with sum ``total`` after the first
``k``, whose sum is ``left``, has a gain of ``(left * n - total * k)**2 / (n * k * (n - k))``.

A split can therefore be scored from its row number and prefix sum alone. These are computed once
for a series that is too long for one task. Each level of splits is then a single scan with no
shuffle, in which every task emits its best candidates for each long segment. Segments that fit in
one task are segmented locally, using the same criterion.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.workspace import materialize_lookup, materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About 4 MB of timestamps and values: six months of one server sampled every minute.
ROWS_PER_TASK = 250_000

_SEGMENT_KEY = ["sql_instance", "segment"]
_RESULT_SCHEMA = """sql_instance string, started_at timestamp, ended_at timestamp, snapshots bigint,
             mean_sql_cpu double"""


class _SplitPoint(NamedTuple):
    """The position after the first ``k`` values of a series, with their prefix sum ``left``."""

    k: int
    left: int


class _Segment(NamedTuple):
    start: _SplitPoint
    stop: _SplitPoint

    @property
    def length(self) -> int:
        return self.stop.k - self.start.k

    def gain(self, split: _SplitPoint) -> Fraction:
        n, k = self.length, split.k - self.start.k
        excess = (split.left - self.start.left) * n - (
            self.stop.left - self.start.left
        ) * k
        return Fraction(excess**2, n * k * (n - k))


class _SplitCriterion(NamedTuple):
    penalty: int
    min_length: int

    def shortlist(
        self, segment: _Segment, positions: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return the indexes of splits that could be the best, within floating-point tolerance."""
        n, k = segment.length, positions - segment.start.k
        allowed = np.flatnonzero((k >= self.min_length) & (k <= n - self.min_length))
        k = k[allowed]
        left = sums[allowed] - float(segment.start.left)
        total = float(segment.stop.left - segment.start.left)
        gains = (left * n - total * k) ** 2 / n / k / (n - k)
        return allowed[gains >= gains.max(initial=self.penalty) * (1 - 1e-9)]

    def best(
        self, segment: _Segment, candidates: Iterable[_SplitPoint]
    ) -> _SplitPoint | None:
        """Return the earliest split with the highest exact gain, if it exceeds the penalty."""
        split = max(sorted(candidates), key=segment.gain, default=None)
        return split if split and segment.gain(split) > self.penalty else None


def load_change_points(
    history: DataFrame,
    penalty: int = 2500,
    min_length: int = 6,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Split each server's CPU history into steady periods of at least ``min_length`` snapshots."""
    rule = _SplitCriterion(penalty, min_length)
    cpu_df = history.filter("sql_cpu_utilization IS NOT NULL").selectExpr(
        "sql_instance", "0L AS segment", "event_time", "sql_cpu_utilization AS cpu"
    )
    # Safe to collect: there is at most one long series per ``rows_per_task`` rows.
    long_df = (
        _summarize_segments(cpu_df)
        .filter(f"n > {rows_per_task}")
        .select("sql_instance", "n", "total")
    )
    root_segments = {
        server: [_Segment(_SplitPoint(0, 0), _SplitPoint(n, int(total)))]
        for server, n, total in long_df.collect()
    }
    if not root_segments:
        return _segment_locally(cpu_df, rule)

    is_long = col("sql_instance").isin(*root_segments)
    segmented_df = _split_long_segments(
        cpu_df.filter(is_long).drop("segment"), root_segments, rule, rows_per_task
    )
    short_df = cpu_df.filter(~is_long).unionByName(
        segmented_df.filter("fits").drop("fits")
    )
    steady_df = _summarize_segments(segmented_df.filter("NOT fits")).selectExpr(
        "sql_instance", "started_at", "ended_at", "n", "double(total) / n"
    )
    return _segment_locally(short_df, rule).union(steady_df)


def find_steady_segments(
    values: Sequence[int], penalty: int, min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) index ranges produced by binary segmentation of ``values``."""
    rule = _SplitCriterion(penalty, min_length)
    sums = [0, *accumulate(values)]
    positions = np.arange(len(sums))
    float_sums = np.array(sums, dtype=float)
    pending = [_Segment(_SplitPoint(0, 0), _SplitPoint(len(values), sums[-1]))]
    while pending:
        start, stop = segment = pending.pop()
        span = slice(start.k, stop.k)
        candidates = start.k + rule.shortlist(
            segment, positions[span], float_sums[span]
        )
        if split := rule.best(
            segment, (_SplitPoint(k, sums[k]) for k in candidates.tolist())
        ):
            pending += [_Segment(split, stop), _Segment(start, split)]
        else:
            yield start.k, stop.k


def _summarize_segments(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("n"),
        expr("sum(cpu::decimal(19)) AS total"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
    )


def _segment_locally(df: DataFrame, rule: _SplitCriterion) -> DataFrame:
    def split_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("event_time")
        times = segment["event_time"].cast(pa.timestamp("us", "UTC"))
        values = segment["cpu"].to_pylist()
        bounds = list(find_steady_segments(values, *rule))
        starts, stops = np.array(bounds).T
        means = [sum(values[start:stop]) / (stop - start) for start, stop in bounds]
        return pa.table(
            {
                "sql_instance": segment["sql_instance"].take(starts),
                "started_at": times.take(starts),
                "ended_at": times.take(stops - 1),
                "snapshots": stops - starts,
                "mean_sql_cpu": means,
            }
        )

    return df.groupBy(*_SEGMENT_KEY).applyInArrow(split_segment, _RESULT_SCHEMA)


def _split_long_segments(
    df: DataFrame,
    long: Mapping[str, list[_Segment]],
    rule: _SplitCriterion,
    rows_per_task: int,
) -> DataFrame:
    """Split until every segment ``fits`` in a task or is steady, then label rows by ``segment``."""
    totals = {"k": "1L", "left_sum": "cpu::decimal(19)"}
    df = materialize(Series(INSTANCE_KEY, "event_time").with_totals(df, totals))
    points_df = df.select("sql_instance", "k", "left_sum")
    leaf_segments = []
    while long:
        candidates, still_long = {}, {}
        candidates_df = points_df.mapInArrow(
            partial(_find_candidate_splits, long, rule), points_df.schema
        )
        for server, k, left in candidates_df.collect():
            candidates.setdefault(server, []).append(_SplitPoint(k, int(left)))
        for server, segments in long.items():
            for start, stop in segments:
                in_segment = (
                    split
                    for split in candidates.get(server, ())
                    if start.k < split.k < stop.k
                )
                split = rule.best(_Segment(start, stop), in_segment)
                if split is None:
                    leaf_segments.append((server, start.k, stop.k, False))
                    continue
                for child in (_Segment(start, split), _Segment(split, stop)):
                    if child.length > rows_per_task:
                        still_long.setdefault(server, []).append(child)
                    else:
                        leaf_segments.append(
                            (server, child.start.k, child.stop.k, True)
                        )
        long = still_long
    table = pa.table(
        list(zip(*leaf_segments)), names=["server", "segment", "last_k", "fits"]
    )
    join_condition = expr("sql_instance = server AND k > segment AND k <= last_k")
    segmented_df = df.join(
        materialize_lookup(df.sparkSession.createDataFrame(table)), join_condition
    )
    return segmented_df.select(*_SEGMENT_KEY, "event_time", "cpu", "fits")


def _find_candidate_splits(
    long: Mapping[str, list[_Segment]],
    rule: _SplitCriterion,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's best candidate splits for each long segment."""
    candidates = []
    for batch in batches:
        points = pa.Table.from_batches([*candidates, batch])
        candidates = []
        for server in set(pc.unique(points["sql_instance"]).to_pylist()) & long.keys():
            server_points = points.filter(pc.equal(points["sql_instance"], server))
            positions = server_points["k"].to_numpy()
            sums = server_points["left_sum"].cast(pa.float64()).to_numpy()
            for segment in long[server]:
                candidates += server_points.take(
                    rule.shortlist(segment, positions, sums)
                ).to_batches()
    yield from candidates
