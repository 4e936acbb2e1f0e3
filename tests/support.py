"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from linemill.settings import BUCKETING_THRESHOLD_BYTES, SLICE_ROWS
from linemill.sources.links import parse_links
from linemill.sources.tables import SCHEMAS
from linemill.sources.visits import FIELDS as VISIT_FIELDS

# Force the large-scale code paths: six rows make a hot key and no table is treated as small.
LARGE_SCALE_CONF = {
    SLICE_ROWS: 5,
    BUCKETING_THRESHOLD_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``dataset_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = f"{dataset_dir}/{table}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(df.collect(), expected)


def assert_matches_sql(rows: list, dtypes: list, query: str, dataset_dir: str) -> None:
    """Assert that the rows and schema match the result of a DuckDB query over ``dataset_dir``."""
    result = connect(dataset_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert dtypes == list(zip(result.columns, expected_types))
    assert_same_rows(rows, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` in a local session and return the total size of the shuffle files it writes."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    baseline, observed = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        # Poll, because Spark may clean up shuffle files before the action finishes.
        while not wait([future], timeout=0.5).done:
            observed |= get_file_sizes()
    future.result()
    return sum(
        size
        for file, size in (observed | get_file_sizes()).items()
        if file not in baseline
    )


def make_lines_df(
    spark: SparkSession, lines: Iterable[str | None], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame of raw lines with sequential IDs and a fixed file date and feed."""
    rows = [
        (line_id, date(2023, 1, 1), "front", line)
        for line_id, line in enumerate(lines, first_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["visit_lines"])


def make_adjacency_df(
    spark: SparkSession, lines: Iterable[str | None], named: bool = False
) -> DataFrame:
    """Parse raw link lines into an adjacency list DataFrame."""
    return parse_links(make_lines_df(spark, lines), named)


def make_visit_line(
    name: str = "DOE,JO,A", visitee: str = "KIM,LEE", **fields: str
) -> str:
    """Build a synthetic visitor log line with the given fields, leaving all others empty."""
    values = [""] * 24
    values[0:3], values[19:21] = name.split(","), visitee.split(",")
    for field, value in fields.items():
        values[VISIT_FIELDS[field]] = value
    return ",".join(values)


def write_text_file(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a file and return its path."""
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(output_dir: Path | str) -> list[Path]:
    """List the part files in an output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def read_report_lines(output_dir: Path | str) -> list[str]:
    """Read all lines from the part files in an output directory, in order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in list_part_files(output_dir)
    ).split("\n")[:-1]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
