import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fleetvitals.analytics.blocking import summarize_blocked_statements, trace_chains
from fleetvitals.operators.components import BLOCKED_STATEMENTS, snapshots
from fleetvitals.operators.graph import connected_components
from tests.brute_force.analyses import resolve_blocking_chains
from tests.builders import element, snapshot, table


@given(st.lists(st.tuples(st.integers(-2, 9), st.integers(-2, 9)), max_size=25))
def test_trace_chains_matches_brute_force_search(edges):
    assert trace_chains(edges) == list(resolve_blocking_chains(edges))


def test_trace_chains_has_no_depth_limit():
    chains = trace_chains([(n + 1, n) for n in range(50_000)] + [(49_999, 50_000)])
    assert chains[0] == (1, 0, 1, False)
    assert chains[-1] == (50_000, 0, 50_000, True)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1100)),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    labels = dict(connected_components(edges_df).collect())
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1100), 2000], 1000
    )
    assert labels == expected


def test_blocked_statements_are_grouped_by_exact_normalized_text(spark):
    def make_blocked_process_xml(statement):
        process = element("process", element("inputbuf", statement))
        return element("blocked-process-report", element("blocked-process", process))

    # The statements are synthetic.
    statements = [
        "UPDATE a SET b = 1",
        "update a set b = 22",
        "UPDATE c SET b = 1",
        "DELETE a",
    ]
    rows = snapshot(
        "10:00", element("blockingTasks", *map(make_blocked_process_xml, statements))
    )
    summary_df = summarize_blocked_statements(
        snapshots(table(spark, "raw_events", rows), BLOCKED_STATEMENTS)
    )
    counts = dict(summary_df.select("shape", "times_blocked").collect())
    assert counts == {"update a set b = ?": 2, "update c set b = ?": 1, "delete a": 1}
