"""Resolve file selectors to log files using the session catalogue and folder listings.

A trace session writes a set of rollover files. A *selector* specifies which to read on a server:

* null or ``Current`` (case-insensitive): the file that the session is currently writing;
* ``*``: all rollover files in the log folder, excluding subfolders;
* a number *n*: only the *n*-th newest entry, ordered by name;
* anything else: the listed file with that exact path.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetvitals import schemas
from fleetvitals.functions import xml
from fleetvitals.functions.text import file_name, let, quote
from fleetvitals.functions.xml import Repeated, Value
from fleetvitals.operators.feeds import AVAILABILITY_SESSION, HEALTH_SESSION
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.parsing import with_struct_fields
from fleetvitals.operators.series import Series
from fleetvitals.sources.tables import read_table, table_path
from fleetvitals.storage import files
from fleetvitals.storage.tables import empty_dataframe

CATALOGUE_TABLES = ("trace_sessions", "session_targets", "log_files")
LOG_EXTENSION = ".xel"

# Maps each trace session to the request column that holds its selector.
SELECTOR_COLUMNS = {
    HEALTH_SESSION: "health_selector",
    AVAILABILITY_SESSION: "availability_selector",
}
SESSIONS = tuple(SELECTOR_COLUMNS)

_SESSION_KEY = ("sql_instance", "session_name")
_TARGET_LAYOUT = {"files": Repeated("File", {"name": Value("@name", "string")})}
_IS_NAMED_AFTER_SESSION = "startswith(lower(file_name), lower(session_name))"
_FILE_NAME_SERIES = Series(
    _SESSION_KEY, "sort_name", ties=("path",), block_seconds=None
)


@dataclass(frozen=True)
class Catalogue:
    """The fleet's active trace sessions, their targets and their log folder listings."""

    sessions: DataFrame
    targets: DataFrame
    log_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        """Read the catalogue tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, name) for name in CATALOGUE_TABLES))

    @classmethod
    def find(cls, spark: SparkSession, data_dir: str) -> "Catalogue | None":
        """Read the catalogue from ``data_dir``, or return None if none of its tables exist."""
        has_tables = any(
            files.exists(spark, table_path(data_dir, name)) for name in CATALOGUE_TABLES
        )
        return cls.read(spark, data_dir) if has_tables else None

    @classmethod
    def of_log(cls, raw_events: DataFrame) -> "Catalogue":
        """Build a fallback catalogue from the event log's file names, with no active sessions."""
        spark = raw_events.sparkSession
        file_names = raw_events.select(*_SESSION_KEY, "file_name").distinct()
        return cls(
            empty_dataframe(spark, schemas.TABLE_SCHEMAS["trace_sessions"]),
            empty_dataframe(spark, schemas.TABLE_SCHEMAS["session_targets"]),
            file_names.selectExpr(
                "*", "file_name AS path", "1 AS depth", "true AS is_file"
            ),
        )


def resolve_current_file(sessions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each health and availability session's current file path, or null if unparseable."""
    sessions = sessions.filter(sessions["name"].isin(*SESSIONS))
    targets = targets.filter("target_name = 'event_file'").selectExpr(
        "sql_instance", "event_session_address AS address", "target_data"
    )
    file_names = (
        xml.parse("target_data", "EventFileTarget", _TARGET_LAYOUT) + ".File.`@name`"
    )
    first_file_name = f"get(array_compact({file_names}), 0)"
    path_expr = let(
        "path", first_file_name, "struct(IF(path = '', NULL, path) AS path)"
    )
    df = with_struct_fields(
        sessions.join(targets, ["sql_instance", "address"]), path_expr
    )
    return df.selectExpr("sql_instance", "name AS session_name", "path")


def resolve_all_files(
    current_files: DataFrame, extension: str = LOG_EXTENSION
) -> DataFrame:
    """Add ``base_path``, the path prefix before the session name, and the rollover file ``glob``.

    The session name is matched only in the file name, because a folder name may also contain it.
    """
    prefix_regex = quote(r"(?is)\A((?:.*[/\\])?+.*?)") + " || session_name"
    base_path = f"IF(path RLIKE ({prefix_regex}), regexp_extract(path, {prefix_regex}, 1), NULL)"
    return current_files.selectExpr("*", f"{base_path} AS base_path").selectExpr(
        "*", f"base_path || session_name || {quote('*' + extension)} AS glob"
    )


def list_rollover_files(log_files: DataFrame) -> DataFrame:
    """List entries prefixed with their session name, up to depth 2. ``file_rank`` 1 is the newest.

    Names are sorted lexicographically, so ``_9`` ranks as newer than ``_10``.
    """
    entries = log_files.filter(f"depth <= 2 AND {_IS_NAMED_AFTER_SESSION}")
    entries = entries.selectExpr("*", "lower(file_name) AS sort_name")
    ranked = _FILE_NAME_SERIES.with_row_number(entries, "file_rank", backwards=True)
    return ranked.select(*log_files.columns, "file_rank")


def select_nth_file(log_files: DataFrame, n: int) -> DataFrame:
    """Return the ``n``-th newest rollover entry for each session with at least ``n`` entries."""
    return list_rollover_files(log_files).filter(f"file_rank = {int(n)}")


def select_explicit_file(log_files: DataFrame, path: str) -> DataFrame:
    """Return the listed files with this exact path. Raise ``FileNotFoundError`` if none match."""
    matches = log_files.filter(f"is_file AND path = {quote(path)}")
    if matches.isEmpty():
        raise FileNotFoundError(f"no server lists the log file {path}")
    return matches


def resolve_request_files(
    requests: DataFrame, catalogue: Catalogue, sessions: Sequence[str] = SESSIONS
) -> DataFrame:
    """Resolve each request's selectors to one row per matched file, keeping the request columns.

    An unmatched selector produces one row with a null path. Its ``status`` is ``missing`` for
    an explicit path and ``none`` otherwise; matched files have status ``ok``.

    Both sides are keyed by selector kind and selector key, so a single equi-join resolves all
    four selector forms.
    """
    stack_args = ", ".join(
        f"{quote(name)}, {SELECTOR_COLUMNS[name]}" for name in sessions
    )
    selectors = (
        requests.selectExpr(
            "*", f"stack({len(sessions)}, {stack_args}) AS (session_name, selector)"
        )
        .selectExpr(
            "*",
            r"""CASE WHEN selector IS NULL OR lower(selector) = 'current' THEN 'current'
                     WHEN selector = '*' THEN 'all'
                     WHEN selector RLIKE '\\A[0-9]+\\z' THEN 'nth'
                     ELSE 'path'
                END AS selector_kind""",
        )
        .selectExpr(
            "*",
            """CASE selector_kind WHEN 'nth' THEN trim(LEADING '0' FROM selector)
                                  WHEN 'path' THEN selector
                                  ELSE ''
               END AS selector_key""",
        )
    )
    join_keys = [*_SESSION_KEY, "selector_kind", "selector_key"]
    return join_skewed(
        selectors, _selectable_files(catalogue), join_keys, "left"
    ).selectExpr(
        "* EXCEPT (selector_key)",
        """CASE WHEN path IS NOT NULL THEN 'ok'
                WHEN selector_kind = 'path' THEN 'missing'
                ELSE 'none'
           END AS status""",
    )


def _selectable_files(catalogue: Catalogue) -> DataFrame:
    """Build a lookup table that maps each selector kind and key to its matching files."""
    current_files = (
        resolve_current_file(catalogue.sessions, catalogue.targets)
        .filter("path IS NOT NULL")
        .selectExpr("*", f"{file_name('path')} AS file_name")
    )
    listed_files = catalogue.log_files.filter("is_file")
    top_level_files = listed_files.filter(
        f"depth = 1 AND {_IS_NAMED_AFTER_SESSION} AND endswith(lower(file_name), '{LOG_EXTENSION}')"
    )
    selector_specs = (
        ("current", "''", current_files),
        ("all", "''", top_level_files),
        ("nth", "string(file_rank)", list_rollover_files(catalogue.log_files)),
        ("path", "path", listed_files),
    )
    columns = (*_SESSION_KEY, "path", "file_name")
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(
                *columns, f"'{kind}' AS selector_kind", f"{key_expr} AS selector_key"
            )
            for kind, key_expr, df in selector_specs
        ),
    )
