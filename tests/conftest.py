import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rivulet.session import configure


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    session = (SparkSession.builder.master("local[4]").appName("rivulet-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.executorEnv.PYTHONPATH", root)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    configure(session)
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def tables_dir(scale: str) -> str:
    """The folder of landed tables at ``scale`` (for example 'sf0.01'), under $TEST_DATA_DIR; the test is
    skipped when that folder is missing."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder
