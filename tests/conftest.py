from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.jobs.history import PART_ROWS_SETTING
from shelfcast.operators.blocks import MIN_BLOCK_ROWS_SETTING
from shelfcast.session import build_session
from tests import odd_tables
from tests.support import assert_scalable_plans, session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: many blocks and partitions, and no automatic broadcasts."""
    settings = {
        MIN_BLOCK_ROWS_SETTING: "1",
        PART_ROWS_SETTING: "150",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stored_frames(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Capture every DataFrame that a test writes, checkpoints or streams.

    Their query plans are not visible in the plan of the final result.
    """
    captured_dfs = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_dfs.append(self if isinstance(self, DataFrame) else self._df)
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    spy_on(DataFrameWriter, "save")
    spy_on(DataStreamWriter, "start")
    spy_on(type(spark.range(0)), "checkpoint")
    return captured_dfs


@pytest.fixture
def must_scale(stored_frames: list[DataFrame]) -> Iterator[None]:
    """Run ``assert_scalable_plans`` at teardown on every DataFrame captured during the test."""
    yield
    assert_scalable_plans(*stored_frames)


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
