"""Fixtures for writing input files and injecting job failures."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tallywell.sources.catalog import SCHEMAS


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(table, inbox):
    """Return a function that writes raw table rows to the inbox as a single Parquet file."""
    return (
        lambda name, rows: table(SCHEMAS[name], rows)
        .coalesce(1)
        .write.parquet(inbox, "append")
    )


@pytest.fixture
def folders_read(monkeypatch) -> list[str]:
    """Record every path passed to ``DataFrameReader.parquet``."""
    original_read = DataFrameReader.parquet
    recorded_paths = []

    def record_and_read(reader, *paths):
        recorded_paths.extend(paths)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    return recorded_paths


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that injects and expects a failure before or after a table write."""

    @contextmanager
    def inject_failure(name: str, after_writing: bool):
        original_write = DataFrameWriter.parquet

        def write_or_fail(writer, path, **options):
            is_target = f"/{name}/" in path
            if after_writing or not is_target:
                original_write(writer, path, **options)
            if is_target:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            yield

    return inject_failure
