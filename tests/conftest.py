import os

import pytest
from pyspark.sql import SparkSession

from quayside.files import Location
from quayside.operators import joins
from tests.support.made_up import write_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to check that results are time zone independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def dataset(request):
    """Parametrize a test over the sample, edge case and empty dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def all_tables_large(monkeypatch):
    """Force jobs to use their large-table code paths."""
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "SIEVED_TABLE_BYTES", -1)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a failure just before or after the next commits whose path contains the given substring."""
    original_create = Location.create_atomically

    def inject_failure(path_part, times=1, after=False):
        failures = iter([True] * times)

        def create_or_fail(self, text):
            should_fail = path_part in self.path and next(failures, False)
            if after or not should_fail:
                original_create(self, text)
            if should_fail:
                raise OSError("stopped for the test")

        monkeypatch.setattr(Location, "create_atomically", create_or_fail)

    return inject_failure
