"""Test helpers for building small DataFrames and comparing results."""

import csv
import io
import json
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.history import normalize_history
from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.settings import BoostingSettings, ForecastSettings
from shelfcast.sources.scratch import get_checkpoint_dir

SMALL_MODEL_SETTINGS = ForecastSettings(boosting=BoostingSettings(trees=2, max_depth=3))
"""Small models for testing pipeline logic. Model quality tests use the default settings."""


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*args: object, **kwargs: object) -> None:
    raise SimulatedCrash


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_folder_at(spark: SparkSession, folder: Path) -> Iterator[None]:
    original_dir = get_checkpoint_dir(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(folder)}):
            yield
    spark.sparkContext.setCheckpointDir(original_dir)


def get_data_folder(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), TABLE_SCHEMAS.get(schema, schema)
    )


def make_history_df(spark: SparkSession, sales: Iterable[tuple]) -> DataFrame:
    """Build a single-store history from (time, code, memo, qty) tuples. Line IDs start at 1."""
    rows = [
        (line_id, "shop", at(time), *rest)
        for line_id, (time, *rest) in enumerate(sales, 1)
    ]
    return normalize_history(table(spark, rows, "sales_history"))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()


def read_csv_parts(folder: Path | str) -> tuple[list[str], list[list[str]]]:
    """Read the header and records from a directory of CSV part files without Spark."""
    header, records = [], []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        records += rows
    return header, records


def read_json_parts(folder: Path | str) -> list[dict]:
    parts = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def list_data_files(folder: Path | str) -> list[Path]:
    """List part files recursively. Spark randomizes their names, so a rewrite changes the list."""
    return sorted(Path(folder).rglob("part-*"))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    expected_rows = expected if isinstance(expected, list) else collect_rows(expected)
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    for row, expected_row in zip(actual_rows, sorted(expected_rows, key=_sort_key)):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _normalize_type(data_type: pa.DataType) -> str:
    """Return the type name, ignoring integer width, which differs between Spark and DuckDB."""
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    is_integral = pa.types.is_integer(data_type) or data_type == pa.decimal128(38, 0)
    return "integer" if is_integral else str(data_type)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    actual_fields, expected_fields = (
        [(field.name, _normalize_type(field.type)) for field in schema]
        for schema in (to_arrow_schema(actual.schema), expected.schema)
    )
    assert actual_fields == expected_fields, (actual_fields, expected_fields)
    assert_same_rows(actual, expected)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives


def plan_of(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


def assert_scalable_plans(*dfs: DataFrame) -> None:
    """Assert that no plan has Cartesian or nested loop joins, Python UDFs or global windows."""
    for plan in map(plan_of, dfs):
        assert not re.search(
            "Cartesian|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
        ), plan
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        ), plan


def shuffled_columns(result: DataFrame) -> set[str]:
    """Return the names of all shuffled columns in a plan that has not been executed yet."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    nodes = [result._jdf.queryExecution().executedPlan()]
    column_names = set()
    for node in nodes:
        if node.nodeName() == "Exchange":
            column_names |= {column.name() for column in to_list(node.output())}
        is_adaptive = node.nodeName() == "AdaptiveSparkPlan"
        nodes += [node.initialPlan()] if is_adaptive else to_list(node.children())
    return column_names
