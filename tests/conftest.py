import itertools
import os
import threading

import pytest

from tests import awkward
from tianguis.operators.staging import BROADCAST_LIMIT_SETTING
from tianguis.session import build_session
from tianguis.sources.files import Folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Thousands of tiny jobs need a large code cache for generated code, but no checksum sidecar files.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Some tests deliberately drop shuffle output, exceeding Spark's default stage retry limit.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Fail any test that runs an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Tijuana",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and shuffle partition coalescing so that small inputs use the large-data code paths."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(15):
            if not stop_event.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent table commit fail, simulating a crash just before it."""
    original_publish_text = Folder.publish_text

    def inject_failure(commit_number):
        commit_counter = itertools.count(1)

        def publish_or_fail(folder, name, text):
            if next(commit_counter) == commit_number:
                raise RuntimeError("stopped on purpose")
            original_publish_text(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
