import os
import tempfile

import pytest

from forecourt.session import build_session


def data_folder(scale: str) -> str:
    """Folder of one scale of the sample tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forecourt-tests-")
    session = build_session(
        "local[4]",
        app_name="forecourt-tests",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
