import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from docketflow.session import MAX_GROUP_ROWS, build_session
from docketflow.sources.outputs import KeyedTable, AppendOnlyTable, Snapshot
from tests.helpers import configured, write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.services import FakeServices

# Fake transports run in worker processes, which may not be able to import the tests package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so tests can verify recovery from a worker failure.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            # Tune for many small jobs: reuse memory and load generated classes without a remote lookup.
            "spark.driver.extraJavaOptions": "-Xmn512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Test timestamps fall in this time zone's daylight-saving gap and must not be shifted.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory of small tables with ties, duplicates, nulls and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a function that appends rows to this test's input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small inputs by splitting groups and disabling broadcast joins."""
    conf = {
        MAX_GROUP_ROWS: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["small", "huge"])
def at_either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def services(tmp_path) -> FakeServices:
    (tmp_path / "requests").mkdir()
    return FakeServices(tmp_path / "requests")


@pytest.fixture
def crash_before_writing(monkeypatch):
    """Return a context manager that fails commits matching a table name and optional label suffix."""

    @contextmanager
    def inject_crash(table_name, label_suffix=""):
        def wrap_commit(original_commit):
            def commit_or_raise(table, df, commit_number, label, *args):
                if table.path.endswith(f"/{table_name}.parquet") and label.endswith(
                    label_suffix
                ):
                    raise RuntimeError("made-up crash")
                return original_commit(table, df, commit_number, label, *args)

            return commit_or_raise

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            for table_class in (AppendOnlyTable, Snapshot, KeyedTable):
                patch.setattr(table_class, "_commit", wrap_commit(table_class._commit))
            yield

    return inject_crash
