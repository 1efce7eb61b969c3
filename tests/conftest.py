import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ludoteca.session import build_session
    ckpt = tempfile.mkdtemp(prefix="ludoteca-tests-")
    s = build_session("local[8]", app_name="ludoteca-tests", shuffle_partitions=8,
                      extra_conf={"spark.ui.showConsoleProgress": "false",
                                  "spark.checkpoint.dir": ckpt,
                                  "spark.sql.warehouse.dir": os.path.join(ckpt, "warehouse")})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
