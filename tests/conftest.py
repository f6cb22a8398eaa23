import os
from dataclasses import replace
from itertools import count

import pytest

pytest.register_assert_rewrite("tests.comparison")

from tests import datasets
from tests.doubles import LARGE_SCALE_CONF
from vectorloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(datasets.SCHEMAS, [])
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets session options, and restore the original values after the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-scale query plans on small tables: disable broadcasts, split skewed keys and use tiling."""
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    """Run a test twice: with the default configuration and with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
