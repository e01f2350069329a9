import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from epibrief.session import build_session
from epibrief.sources.store import VersionedFolder
from tests.made_up import generate_dirty_feeds
from tests.support import CLUSTER_LIKE_CONF, Stopped, configured, write_feeds

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "300",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Realistic sample feeds covering about 130 areas."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough(tmp_path_factory) -> str:
    """Small feeds of dirty data covering every kind of edge-case row."""
    return write_feeds(tmp_path_factory.mktemp("rough"), **generate_dirty_feeds(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Feeds without any rows."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def input_dir(request) -> str:
    """The feed directory selected by indirect parametrization: 'sample', 'rough' or 'empty'."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def stop_at_write() -> Iterator[Callable[..., None]]:
    """Inject a failure into the n-th subsequent write under a folder, either before or after it is committed."""
    original_new_version = VersionedFolder.new_version
    actions_by_folder: dict[str, list[str]] = {}

    def schedule_failure(folder: Path, n: int, finished: bool = False) -> None:
        actions_by_folder[f"file:{folder}/"] = ["goes through"] * (n - 1) + [
            "stops after" if finished else "stops before"
        ]

    @contextmanager
    def patched_new_version(self, *args):
        pending_actions = next(
            (
                actions
                for folder, actions in list(actions_by_folder.items())
                if f"{self.path}/".startswith(folder)
            ),
            [],
        )
        action = pending_actions.pop(0) if pending_actions else "goes through"
        with original_new_version(self, *args) as path:
            yield path
            if action == "stops before":
                raise Stopped
        if action == "stops after":
            raise Stopped

    with patch.object(VersionedFolder, "new_version", patched_new_version):
        yield schedule_failure


@pytest.fixture(scope="module", autouse=True)
def run_side_by_side(request, tmp_path_factory) -> None:
    """Run the module's `side_by_side` tests concurrently in separate Spark sessions; results are reported in order.

    On small data, plan compilation dominates a job's runtime, so this makes the suite several times faster.
    The only function-scoped fixtures these tests can use are `input_dir` and `tmp_path`.
    """

    def resolve_argument(test: pytest.Function, name: str) -> object:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "input_dir":
            return request.getfixturevalue(parameters[name])
        value = (
            parameters[name] if name in parameters else request.getfixturevalue(name)
        )
        return value.newSession() if name == "spark" else value

    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in request.session.items:
            if test.module is request.module and test.get_closest_marker(
                "side_by_side"
            ):
                arguments = {
                    name: resolve_argument(test, name)
                    for name in signature(test.function).parameters
                }
                test.stash[OUTCOME] = pool.submit(test.function, **arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True
