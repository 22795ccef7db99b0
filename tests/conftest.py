from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from passnet.session import build_session
from passnet.settings import IntSetting
from tests.odd_dataset import write_edge_case_dataset
from tests.support import dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    # Use a non-UTC zone to catch results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(str(tmp_path_factory.mktemp("odd")))


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else dataset(request.param)


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[IntSetting, int], None]]:
    """Override a size limit for one test so that small inputs exercise the large-data code path."""
    overridden_keys = []

    def override_limit(setting: IntSetting, value: int) -> None:
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def scratch_folder(spark, tmp_path) -> Iterator[Path]:
    """Override the active session's checkpoint directory for one test via the builder, as a notebook would."""
    original_dir = spark.conf.get("spark.checkpoint.dir")
    SparkSession.builder.config(
        "spark.checkpoint.dir", str(tmp_path / "scratch")
    ).getOrCreate()
    yield tmp_path / "scratch"
    SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
