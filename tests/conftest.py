import itertools
import os
from contextlib import contextmanager

import pytest

from tests.awkward_shop import generate_edge_case_shop
from tests.tables import TableFactory, append_rows
from tillsight.session import build_session
from tillsight.sinks.folders import VersionLog
from tillsight.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def make(spark) -> TableFactory:
    return TableFactory(spark)


@pytest.fixture(scope="session")
def shops(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty shop datasets, keyed by name."""
    base_dir = tmp_path_factory.mktemp("shops")
    for table, rows in generate_edge_case_shop().items():
        append_rows(base_dir / "awkward", table, rows)
    for table in SCHEMAS:
        append_rows(base_dir / "empty", table, [])
    return {
        "sample": f"{data_root}/sf0.01",
        "awkward": str(base_dir / "awkward"),
        "empty": str(base_dir / "empty"),
    }


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def power_cut():
    """Return a context manager that injects and expects a failure just before or after the nth table commit."""

    @contextmanager
    def fail_at_commit(commit: int, after: bool = False):
        commit_counter = itertools.count(1)
        original_publish = VersionLog.publish

        def publish_or_fail(log, record):
            commit_number = next(commit_counter)
            if commit_number < commit or (commit_number == commit and after):
                original_publish(log, record)
            if commit_number >= commit:
                raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(VersionLog, "publish", publish_or_fail)
            yield

    return fail_at_commit
