"""Small synthetic corpora for tests."""

import string
from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "before bucket component copies count digest document edits kept key leaf locator name node "
    "point quality row_hash row_key score shard size slot spans target term tie toxic tree weight"
).split()


def prose(seed, num_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def document(doc_id, text, source="web", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        (9001, None, None, None, None),
        document(9002, ""),
        document(9003, " \t\n"),
        document(9004, prose("long", 200_000)),
        document(9005, "x" * 50_000),
        document(9006, "Ünïcödé 😀 \x00 İ text here"),
        *[document(9007, prose("repeated", 30))] * 3,
        document(9008, prose("one", 30)),
        document(9008, prose("another", 30)),
        document(None, prose("unnamed", 30), source=None),
        document(None, prose("repeated", 30)),
    ]


def table(rows, schema=DOCUMENT_SCHEMA, clashing=False):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return arrow_table


def make_dataframe(spark, rows, schema=DOCUMENT_SCHEMA, clashing=False):
    return spark.createDataFrame(table(rows, schema, clashing))


def write(path, rows, schema=DOCUMENT_SCHEMA, clashing=False):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema, clashing), path)


def read(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def to_multiset(rows):
    return Counter(map(tuple, rows))


def run_sql(directory, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'")
    return connection.sql(query).fetchall()
