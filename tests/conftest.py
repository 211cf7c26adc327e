import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.odd_data import write_edge_case_tables
from weirlake.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from weirlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def at_scale(settings):
    """Force small inputs through the code paths used for large, skewed data."""
    settings(
        {
            HOT_KEY_SETTING: 12,
            BROADCAST_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "large"])
def any_scale(request):
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def stop_at():
    """Inject a failure just before or after the nth call to a method and assert that the enclosed job raises it."""

    @contextmanager
    def inject_failure(owner, method, call=1, after=False):
        original = getattr(owner, method)
        call_counter = count(1)

        def failing_method(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, method, failing_method)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["typical", "odd"])
def data_dir(request):
    """Return a directory of typical tables, or of edge cases (nulls, ties, hot keys) with `at_scale` enabled."""
    if request.param == "typical":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("odd_dir")
