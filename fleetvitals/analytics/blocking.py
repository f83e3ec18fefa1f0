"""Blocking analysis: head blockers of blocking chains and summaries of blocked statements."""

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, count_distinct, expr, inline

from fleetvitals.functions.text import normalize_statement, trim_whitespace
from fleetvitals.schemas import SNAPSHOT_KEY

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Neighbours = Mapping[int, set[int]]
Chain = tuple[int, int | None, int | None, bool]

_CHAIN_ARRAY_TYPE = "array<struct<blocked_spid: bigint, head_spid: bigint, depth: int, in_cycle: boolean>>"
_CHAIN_ARROW_TYPE = pa.struct(
    {
        "blocked_spid": pa.int64(),
        "head_spid": pa.int64(),
        "depth": pa.int32(),
        "in_cycle": pa.bool_(),
    }
)


def summarize_blocked_statements(snapshots: DataFrame) -> DataFrame:
    """Aggregate blocked sessions across the fleet by normalized statement (literals removed)."""
    return (
        snapshots.selectExpr(
            *SNAPSHOT_KEY, "inline(query_processing.blocked_statements)"
        )
        .groupBy(expr(normalize_statement(trim_whitespace("statement"))).alias("shape"))
        .agg(
            count("*").alias("times_blocked"),
            count_distinct("sql_instance").alias("instances"),
            F.max("wait_time").alias("max_wait_time"),
            F.max("event_time").alias("last_seen"),
        )
        .filter("shape <> ''")
    )


def find_head_blockers(snapshots: DataFrame) -> DataFrame:
    """Return the nearest head blocker, chain depth and cycle flag for each blocked session.

    A head blocker is not blocked itself; ties go to the lowest session id. Each chain is contained
    in one event, which is a single row, so chains of any length are traversed in-row in linear
    time. Iterative self-joins would need one shuffle per hop.
    """
    edges_sql = """transform(
        filter(query_processing.blocked_reports,
               r -> r.blocked_spid IS NOT NULL AND r.blocking_spid IS NOT NULL),
        r -> array(r.blocked_spid, r.blocking_spid))"""
    blocked_snapshots = snapshots.selectExpr(
        *SNAPSHOT_KEY, f"{edges_sql} AS links"
    ).filter("size(links) > 0")
    return blocked_snapshots.select(
        *SNAPSHOT_KEY,
        inline(arrow_udf(_trace_chains_batch, _CHAIN_ARRAY_TYPE)("links")),
    )


def trace_chains(links: Iterable[tuple[int, int]]) -> list[Chain]:
    """Return (session, head, depth, in_cycle) per blocked session in (blocked, blocking) edges."""
    blockers = defaultdict(set)
    waiters = defaultdict(set)
    for blocked, blocking in links:
        blockers[blocked].add(blocking)
        waiters[blocking].add(blocked)
    nearest_heads = _find_nearest_heads(
        sorted(waiters.keys() - blockers.keys()), waiters
    )
    sessions_in_cycles = _find_sessions_in_cycles(blockers, waiters)
    return [
        (s, *nearest_heads.get(s, (None, None)), s in sessions_in_cycles)
        for s in sorted(blockers)
    ]


def _trace_chains_batch(links: pa.Array) -> pa.Array:
    return pa.array(
        [trace_chains(event_links) for event_links in links.to_pylist()],
        pa.list_(_CHAIN_ARROW_TYPE),
    )


def _find_nearest_heads(
    heads: list[int], waiters: Neighbours
) -> dict[int, tuple[int, int]]:
    """Run a multi-source BFS from ``heads``, which must be sorted so the lowest id wins ties."""
    nearest_heads = {head: (head, 0) for head in heads}
    queue = deque(heads)
    while queue:
        session = queue.popleft()
        head, depth = nearest_heads[session]
        for waiter in waiters.get(session, ()):
            if waiter not in nearest_heads:
                nearest_heads[waiter] = (head, depth + 1)
                queue.append(waiter)
    return nearest_heads


def _find_sessions_in_cycles(blockers: Neighbours, waiters: Neighbours) -> set[int]:
    """Find sessions with an edge in their strongly connected component (Kosaraju's algorithm)."""
    postorder, visited = [], set()
    stack = [(session, False) for session in blockers]
    while stack:
        session, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(session)
        elif session not in visited:
            visited.add(session)
            stack.append((session, True))
            stack.extend((blocker, False) for blocker in blockers.get(session, ()))

    component_ids = {}
    for root in reversed(postorder):
        pending = [root]
        while pending:
            session = pending.pop()
            if session not in component_ids:
                component_ids[session] = root
                pending.extend(waiters.get(session, ()))
    return {
        s
        for s, blocker_ids in blockers.items()
        if component_ids[s] in map(component_ids.get, blocker_ids)
    }
