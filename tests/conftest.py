import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import data_folder


@pytest.fixture(scope="session")
def spark():
    # Python workers must import the package too.
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [repo, os.environ.get("PYTHONPATH")]))
    work = tempfile.mkdtemp(prefix="affinity-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("affinity-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.affinity.workDir", os.path.join(work, "work"))
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_folder(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_folder(), "sf0.001")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="affinity-case-")
