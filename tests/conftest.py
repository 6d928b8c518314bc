"""Shared pytest fixtures."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from marginbook import build_session, open_ledger
from marginbook.sources.files import Folder
from tests.awkward import write_edge_case_tables
from tests.compare import count_shuffled_rows
from tests.tables import WORKED_EXAMPLE, write_ledger


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # DST skips the first hour of 2024-09-08 in this zone, which exposes time zone bugs.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            # The suite's many short queries run faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC"
            " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
            f" -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("worked"), WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def worked(spark, worked_dir):
    return open_ledger(spark, worked_dir)


@pytest.fixture
def session_with(spark):
    """Return a factory that creates a separate Spark session with the given settings."""

    def create_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "the target")


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes reports and any other tables to a new source directory."""
    return lambda *reports, **tables: write_ledger(
        tmp_path_factory.mktemp("s"), *reports, **tables
    )


@pytest.fixture
def ledger_of(spark, source_of):
    return lambda *reports, **tables: open_ledger(spark, source_of(*reports, **tables))


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that makes jobs fail after writing files but before committing."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def fail_before_commit():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", raise_interrupted)
            yield

    return fail_before_commit


@pytest.fixture
def shuffles_of(spark, monkeypatch):
    """Return a function that starts recording shuffled row counts for writes with a given column."""

    def track_shuffles(column):
        shuffle_counts = []

        def instrumented_write(df):
            if column in df.columns:
                shuffle_counts.append(count_shuffled_rows(df))
            return DataFrameWriter(df)

        monkeypatch.setattr(type(spark.range(0)), "write", property(instrumented_write))
        return shuffle_counts

    return track_shuffles
