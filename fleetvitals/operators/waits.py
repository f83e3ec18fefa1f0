"""Wait statistics: time series and deltas per server and wait type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetvitals.functions.text import alias_expressions
from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY

# Each snapshot has four wait lists; the report uses this one.
WAIT_GROUP = "nonPreemptive byDuration"

# The latest sample of a wait type, used to continue its series in a later batch.
LAST_SAMPLE_SCHEMA = {
    "sql_instance": "string",
    "wait_type": "string",
    "event_time": "timestamp",
    "list_position": "int",
    "average_wait_time": "bigint",
    "max_wait_time": "bigint",
    "appearances": "bigint",
}

WAIT_SUMMARY = {
    "average_wait_time": (
        "sum(average_wait_time::decimal(19)) div nullif(count(average_wait_time), 0)"
    ),
    "average_wait_time_delta": "sum(average_wait_time_delta::decimal(19)) div count(*)",
    "max_wait_time": "max(max_wait_time)",
    "max_wait_time_delta": "max(max_wait_time_delta)",
}

_WAIT_TIME_COLUMNS = ("average_wait_time", "max_wait_time")


def wait_details(snapshots: DataFrame, by: Sequence[str] = INSTANCE_KEY) -> DataFrame:
    """Explode each snapshot's wait list into one row per entry, with its 1-based position."""
    return snapshots.selectExpr(
        *by, "event_time", "posexplode(query_processing.waits) AS (index, entry)"
    ).selectExpr(
        *by,
        "event_time",
        "index + 1 AS list_position",
        "entry.*",
        f"'{WAIT_GROUP}' AS top_waits_group",
    )


def with_wait_sequence(waits: DataFrame) -> DataFrame:
    """Add a 1-based row number ``rn`` per server and wait type. ``waits`` is read twice."""
    numbered = _wait_series(INSTANCE_KEY).with_totals(waits, {"rn": "1"})
    return numbered.selectExpr(*waits.columns, "int(rn) AS rn")


def wait_deltas(
    waits: DataFrame,
    seed: DataFrame | None = None,
    *,
    by: Sequence[str] = INSTANCE_KEY,
    numbered: bool = True,
) -> DataFrame:
    """Compute deltas between consecutive samples of each wait type, regardless of the time gap.

    Each row has the timestamp of the later sample, the wait times of the *earlier* one, and the
    deltas between them. Negative deltas (e.g. after a restart) are clamped to 0. The first sample
    of a series produces no row.

    ``seed`` is the output of :func:`get_latest_samples` for earlier data, from which the series
    continue. Setting ``numbered`` adds the ``rn`` column, which requires reading ``waits`` twice.
    """
    series = _wait_series(by)
    samples = _union_samples(waits, seed, by)
    if numbered:
        samples = series.with_totals(
            samples, {"rn": "appearances"}, previous=_WAIT_TIME_COLUMNS
        )
    else:
        samples = series.with_previous(samples, *_WAIT_TIME_COLUMNS)
    columns = {"rn": "int(rn)"} if numbered else {}
    for metric in _WAIT_TIME_COLUMNS:
        columns[f"{metric}_delta"] = _positive_delta_sql(metric)
        columns[metric] = f"previous.{metric}"
    sample_pairs = samples.filter("previous IS NOT NULL")
    return sample_pairs.selectExpr(
        *by, "event_time", "wait_type", *alias_expressions(columns)
    )


def with_wait_growth(waits: DataFrame) -> DataFrame:
    """Add the wait count and wait time accrued since the previous sample of the same wait type."""
    return (
        _wait_series(INSTANCE_KEY)
        .with_previous(waits.filter("wait_type IS NOT NULL"), "waits")
        .selectExpr(*waits.columns, f"{_positive_delta_sql('waits')} AS added_waits")
        .selectExpr(
            "*",
            "try_multiply(added_waits, nvl(average_wait_time, 0)) AS added_wait_time",
        )
    )


def wait_summary(deltas: DataFrame, by: Sequence[str] = INSTANCE_KEY) -> DataFrame:
    """Aggregate four wait metrics per snapshot. Means are unweighted and truncated to whole ms."""
    return deltas.groupBy(*by, "event_time").agg(
        *map(expr, alias_expressions(WAIT_SUMMARY))
    )


def get_latest_samples(
    waits: DataFrame, seed: DataFrame | None = None, by: Sequence[str] = INSTANCE_KEY
) -> DataFrame:
    """Return each wait type's latest sample and sample count across ``seed`` and ``waits``."""
    latest_expr = f"max(struct(event_time, list_position, {', '.join(_WAIT_TIME_COLUMNS)})) AS latest"
    return (
        _union_samples(waits, seed, by)
        .groupBy(*by, "wait_type")
        .agg(expr(latest_expr), expr("sum(appearances) AS appearances"))
        .select(*by, "wait_type", "latest.*", "appearances")
    )


def _positive_delta_sql(column: str) -> str:
    delta_expr = f"coalesce(try_subtract({column}, previous.{column}), {2**63 - 1})"
    return f"IF({column} > previous.{column}, {delta_expr}, 0)"


def _wait_series(by: Sequence[str]) -> Series:
    return Series((*by, "wait_type"), "event_time", ties=("list_position",))


def _union_samples(
    waits: DataFrame, seed: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    samples = waits.filter("wait_type IS NOT NULL").selectExpr(
        *by,
        "wait_type",
        "event_time",
        "list_position",
        *_WAIT_TIME_COLUMNS,
        "1L AS appearances",
    )
    return samples if seed is None else samples.unionByName(seed)
