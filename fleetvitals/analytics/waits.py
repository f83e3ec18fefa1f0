"""Wait analytics: wait types, slow I/O files, and the statements behind long waits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    first,
    hll_sketch_agg,
    lit,
    row_number,
    try_sum,
    when,
)

from fleetvitals.analytics.summaries import PERCENTILE_ACCURACY
from fleetvitals.functions import xml
from fleetvitals.functions.text import let, normalize_statement
from fleetvitals.functions.time import utc_date
from fleetvitals.functions.xml import Repeated, Value
from fleetvitals.operators.details import pending_io_details
from fleetvitals.operators.feeds import WAIT_FEEDS, WAIT_INFO
from fleetvitals.operators.fields import select_distinct_events
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.parsing import with_struct_fields
from fleetvitals.operators.waits import wait_details, with_wait_growth
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.workspace import materialize

_STORED_WAIT_LAYOUT = {
    "wait_type": Value("@waitType", "string"),
    "average_wait_time": Value("@averageWaitTime", strict=False),
    "max_wait_time": Value("@maxWaitTime", strict=False),
}
_SCHEDULING_MODES = ("nonPreemptive", "preemptive")
_SORT_ORDERS = ("byCount", "byDuration")
_SORT_ORDER_LAYOUT = {
    order: Repeated(order, {"waits": Repeated("wait", _STORED_WAIT_LAYOUT)})
    for order in _SORT_ORDERS
}
_TOP_WAITS_LAYOUT = {
    scheduling: Repeated(scheduling, _SORT_ORDER_LAYOUT)
    for scheduling in _SCHEDULING_MODES
}

# Wait type prefixes by category. Unmatched wait types are categorized as "other".
WAIT_CATEGORIES = {
    "cpu": ("SOS_SCHEDULER_YIELD", "THREADPOOL"),
    "io": ("ASYNC_IO_COMPLETION", "BACKUPIO", "IO_COMPLETION", "PAGEIOLATCH_"),
    "latch": ("LATCH_", "PAGELATCH_"),
    "lock": ("LCK_",),
    "log": ("LOGBUFFER", "WRITELOG"),
    "memory": ("CMEMTHREAD", "RESOURCE_SEMAPHORE"),
    "network": ("ASYNC_NETWORK_IO",),
    "parallelism": ("CXCONSUMER", "CXPACKET"),
    "replication": ("HADR_",),
}

# Sketches of 2**14 buckets have a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def top_wait_types(snapshots: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` wait types per server, ranked by added wait time."""
    totals = (
        with_wait_growth(wait_details(snapshots))
        .groupBy("sql_instance", "wait_type")
        .agg(
            count("*").alias("appearances"),
            try_sum("added_waits").alias("added_waits"),
            try_sum("added_wait_time").alias("added_wait_time"),
            F.max("max_wait_time").alias("max_wait_time"),
        )
    )
    rank_window = Window.partitionBy("sql_instance").orderBy(
        desc("added_wait_time"), "wait_type"
    )
    rank = row_number().over(rank_window).alias("wait_rank")
    ranked = totals.select("sql_instance", rank, *totals.drop("sql_instance").columns)
    return ranked.filter(col("wait_rank") <= top_n)


def summarize_wait_categories(snapshots: DataFrame) -> DataFrame:
    """Aggregate each server's daily wait time by category, such as lock, I/O, CPU or memory."""
    category_cases = (
        when(col("wait_type").rlike(f"^({'|'.join(prefixes)})"), category)
        for category, prefixes in WAIT_CATEGORIES.items()
    )
    category = coalesce(*category_cases, lit("other")).alias("category")
    daily_total = try_sum("added_wait_time").over(
        Window.partitionBy("sql_instance", "event_date")
    )
    return (
        with_wait_growth(wait_details(snapshots))
        .filter("added_wait_time > 0")
        .groupBy("sql_instance", utc_date("event_time").alias("event_date"), category)
        .agg(
            try_sum("added_waits").alias("added_waits"),
            try_sum("added_wait_time").alias("added_wait_time"),
        )
        .withColumn("time_share", col("added_wait_time") / daily_total)
    )


def find_slow_io_files(snapshots: DataFrame) -> DataFrame:
    """Aggregate long-pending I/O by database file, with each file's share of its server's total."""
    longest_request_expr = "max(nvl2(longest, struct(longest, -unix_seconds(event_time) AS earliness), NULL))"
    file_stats = materialize(
        pending_io_details(snapshots)
        .filter("file_path IS NOT NULL")
        .groupBy("sql_instance", "event_time", "file_path")
        .agg(
            count("*").alias("requests"),
            F.sum("duration").alias("duration"),
            F.max("duration").alias("longest"),
        )
        .groupBy("sql_instance", "file_path")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("snapshots"),
            expr("coalesce(sum(duration), 0) AS total_duration"),
            F.max("longest").alias("max_duration"),
            expr(f"timestamp_seconds(-{longest_request_expr}.earliness) AS worst_time"),
        )
    )
    server_totals = file_stats.groupBy("sql_instance").agg(
        F.sum("total_duration").alias("server_duration")
    )
    return join_skewed(file_stats, server_totals, INSTANCE_KEY).selectExpr(
        *file_stats.columns,
        "try_divide(total_duration, server_duration) AS duration_share",
    )


def compare_stored_wait_groups(history: DataFrame) -> DataFrame:
    """Compare all four wait lists across the fleet, using the XML stored in the history table."""
    stored_waits = history.filter("top_waits_list IS NOT NULL").select(
        "sql_instance", "top_waits_list"
    )
    root = xml.parse("top_waits_list", "topWaits", _TOP_WAITS_LAYOUT)
    return (
        with_struct_fields(
            stored_waits,
            let("root", root, xml.cast_to_layout("root", _TOP_WAITS_LAYOUT)),
        )
        .unpivot("sql_instance", list(_SCHEDULING_MODES), "scheduling", "groups")
        .selectExpr("sql_instance", "scheduling", "inline(groups)")
        .unpivot(["sql_instance", "scheduling"], list(_SORT_ORDERS), "order", "lists")
        .withColumn("top_waits_group", concat_ws(" ", "scheduling", "order"))
        .selectExpr("sql_instance", "top_waits_group", "inline(lists)")
        .selectExpr("sql_instance", "top_waits_group", "inline(waits)")
        .filter("wait_type IS NOT NULL")
        .groupBy("top_waits_group", "wait_type")
        .agg(
            count("*").alias("appearances"),
            count_distinct("sql_instance").alias("instances"),
            avg("average_wait_time").alias("mean_wait_time"),
            F.max("max_wait_time").alias("max_wait_time"),
        )
    )


def summarize_long_waits(raw_events: DataFrame) -> DataFrame:
    """Aggregate individually logged long waits by server, day, feed and wait type."""
    fields = ("wait_type", "duration", "signal_duration", "session_id")
    return (
        select_distinct_events(raw_events, WAIT_FEEDS, *fields)
        .fillna({"wait_type": "UNKNOWN"})
        .groupBy(
            "sql_instance",
            utc_date("event_ts").alias("event_date"),
            "feed",
            "wait_type",
        )
        .agg(
            count("*").alias("waits"),
            F.sum("duration").alias("total_duration"),
            F.max("duration").alias("max_duration"),
            F.sum("signal_duration").alias("total_signal_duration"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def summarize_waiting_statements(raw_events: DataFrame) -> DataFrame:
    """Aggregate long waits across the fleet by normalized statement, ignoring literal values."""
    return (
        select_distinct_events(raw_events, WAIT_FEEDS, "sql_text", "duration")
        .filter("sql_text IS NOT NULL")
        .groupBy(expr(normalize_statement("sql_text")).alias("shape"))
        .agg(
            count("*").alias("waits"),
            count_distinct("sql_instance").alias("instances"),
            count_distinct("sql_text").alias("variants"),
            F.sum("duration").alias("total_duration"),
            F.max("duration").alias("max_duration"),
        )
    )


def wait_duration_percentiles(raw_events: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations of long waits by feed and wait type."""
    percentiles_expr = f"approx_percentile(duration, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS bands"
    return (
        select_distinct_events(raw_events, WAIT_FEEDS, "wait_type", "duration")
        .filter("wait_type IS NOT NULL AND duration IS NOT NULL")
        .groupBy("feed", "wait_type")
        .agg(
            count("*").alias("waits"),
            F.max("duration").alias("max_duration"),
            expr(percentiles_expr),
        )
        .selectExpr(
            "* EXCEPT (bands)", "bands[0] AS p50", "bands[1] AS p95", "bands[2] AS p99"
        )
    )


def distinct_waiting_statements(raw_events: DataFrame) -> DataFrame:
    """Estimate the distinct count of waiting statements per day and over a trailing 7-day window.

    Each day is aggregated into one HyperLogLog sketch; the 7-day count unions the daily sketches.
    """
    daily_sketches = (
        select_distinct_events(raw_events, WAIT_FEEDS, "sql_text")
        .filter("sql_text IS NOT NULL")
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(
            count("*").alias("waits"),
            hll_sketch_agg("sql_text", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            expr("max(IF(age = 0, waits, NULL)) AS waits"),
            expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS statements"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS statements_7d"),
        )
        .filter("waits IS NOT NULL")
    )


def contended_resources(raw_events: DataFrame, min_percent: int = 10) -> DataFrame:
    """Find resources that account for at least ``min_percent`` of a server's long waits.

    Counts are exact. Each wait is counted once for its resource and once under a null resource,
    which holds the server total. At most ``100 / min_percent`` resources can meet the threshold,
    and the server total always ranks first. A rank limit, which Spark applies before the shuffle,
    therefore retains all required rows.
    """
    wait_counts = (
        select_distinct_events(raw_events, [WAIT_INFO], "wait_resource")
        .filter("wait_resource IS NOT NULL")
        .selectExpr(
            "sql_instance", "explode(array(wait_resource, NULL)) AS wait_resource"
        )
        .groupBy("sql_instance", "wait_resource")
        .agg(count("*").alias("estimated_waits"))
    )
    rank_window = Window.partitionBy(*INSTANCE_KEY).orderBy(
        desc("estimated_waits"), "wait_resource"
    )
    return (
        wait_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 100 // min_percent + 1)
        .withColumn("instance_waits", first("estimated_waits").over(rank_window))
        .filter("wait_resource IS NOT NULL")
        .filter(100 * col("estimated_waits") >= min_percent * col("instance_waits"))
        .select("sql_instance", "wait_resource", "instance_waits", "estimated_waits")
    )
