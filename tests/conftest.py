import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_rows
from tests.support.session import small_session
from tests.support.sources import write_sources
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import RANGE_ROWS_SETTING


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Start background tests first and wait for them last, so they run concurrently with the other tests."""
    background_tests = [item for item in items if "background" in item.fixturenames]
    items[:] = [
        *background_tests[:1],
        *(item for item in items if item not in background_tests),
        *background_tests[1:],
    ]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return small_session()


@pytest.fixture(scope="session")
def finely_cut(spark) -> SparkSession:
    """Return a session that limits each table range to 500 rows."""
    session = spark.newSession()
    session.conf.set(RANGE_ROWS_SETTING, 500)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
    )


@pytest.fixture
def stop_before(monkeypatch, tmp_path) -> Callable[..., AbstractContextManager]:
    """Inject a failure between writing a table's files and committing them, and assert that the job raises it."""

    @contextmanager
    def fail_before_commit(table: str, after_commits: int = 0) -> Iterator[None]:
        original_reveal = Folder._reveal
        allowed_commits = iter(range(after_commits))

        def commit_or_fail(folder: Folder, staged: str, name: str) -> None:
            path = Path(folder.path)
            if (
                path.is_relative_to(tmp_path)
                and table in path.parts[-2:]
                and next(allowed_commits, None) is None
            ):
                raise RuntimeError("stopped by the test")
            original_reveal(folder, staged, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "_reveal", commit_or_fail)
            yield

    return fail_before_commit
