import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from flockstat.session import build_session
    session = build_session("local[4]", "flockstat-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="flockstat-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", path)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_cache():
    return {}
