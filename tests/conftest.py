"""Shared fixtures for the SparkSession and the shop datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from comptoir import Warehouse, build_session
from comptoir.session import unique_name
from tests.sessions import WITHOUT_BROADCASTS, settings
from tests.shops import (
    EMPTY_SHOP,
    WORKED_EXAMPLE,
    generate_dirty_shop,
    write_in_parts,
    write_shop,
)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small tables exercise the large-table code paths."""
    with settings(spark, WITHOUT_BROADCASTS):
        yield


@pytest.fixture
def small_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the bucket size so that small tables are clustered like large ones."""
    monkeypatch.setattr("comptoir.storage.clustering.BUCKET_BYTES", 4_000)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, unique_name("test"))


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the sample dataset with 6,500 orders."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to the sample dataset with 65,000 orders."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def example(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("example"), {**EMPTY_SHOP, **WORKED_EXAMPLE}
    )


@pytest.fixture(scope="session")
def untidy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_in_parts(
        tmp_path_factory.mktemp("untidy"), generate_dirty_shop(), parts=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), EMPTY_SHOP)
