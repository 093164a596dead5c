"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

import math
import threading
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.schemas import MOVIE_TEXT_COLUMNS

ID = pa.int64()
NUMBER = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
LINE_COLUMNS = {"line_no": ID, "line": TEXT}
RECS_TYPE = pa.list_(pa.struct({"mid": ID, "score": NUMBER}))
TABLE_SCHEMAS = {
    "movie_lines": LINE_COLUMNS,
    "rating_lines": LINE_COLUMNS,
    "tag_lines": LINE_COLUMNS,
    "movies": {"row_id": ID, "mid": ID, **dict.fromkeys(MOVIE_TEXT_COLUMNS, TEXT)},
    "ratings": {"uid": ID, "mid": ID, "score": NUMBER, "ts": ID},
    "user_tags": {"uid": ID, "mid": ID, "tag": TEXT, "ts": ID},
    "app_log": {
        "log_offset": ID,
        "received_at": TIME,
        "host": TEXT,
        "payload": pa.binary(),
    },
    "rating_messages": {"msg_offset": ID, "received_at": TIME, "payload": TEXT},
    "recent_lists": {"list_key": TEXT, "entries": pa.list_(TEXT)},
    "stored_neighbors": {"mid": ID, "recs": RECS_TYPE},
    "movie_factors": {"mid": ID, "features": pa.list_(pa.float32())},
    "user_factors": {"uid": ID, "features": pa.list_(pa.float32())},
    "neighbor_publications": {
        "row_id": ID,
        "from_offset": ID,
        "mid": ID,
        "recs": RECS_TYPE,
    },
}


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each keyword argument's rows to a plain Parquet table of that name and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table_rows in tables.items():
        records = [
            dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in table_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_movie_row(row_id: int, mid: int, genres: str | None) -> tuple:
    """Build a ``movies`` row with the given genres and placeholders in the other text columns."""
    return (
        row_id,
        mid,
        *(
            genres if name == "genres" else f"{name} {row_id}"
            for name in MOVIE_TEXT_COLUMNS
        ),
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples of Python values, sorted so that small float differences do not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss once per job by reporting the worker with all shuffle files as removed."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.005):
            active_jobs = set(tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                affected_jobs.update(active_jobs)
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in affected_jobs
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to run again"


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    exact_values = [value for value in row if not isinstance(value, (float, tuple))]
    rounded_floats = [
        round(value, 6)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]
    return [(type(value).__name__, value) for value in exact_values + rounded_floats]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
