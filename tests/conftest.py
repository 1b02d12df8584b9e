import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from clvspark.schema import INVOICE_LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clvspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clvspark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="clvspark-out-")


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


# Hand-sized invoice lines covering a repeated line, a free item, a lower-case
# 'c' that stays, a 'C' in mid-string that goes, and nulls in used and unused
# columns. Made up for the tests.
HAND_LINES = [
    ("1001", "mug", 2, "2011-01-03 18:00:00", 5.0, 1),
    ("1001", "mug", 2, "2011-01-03 18:00:00", 5.0, 1),
    ("1002", "lamp", 1, "2011-01-18 09:00:00", 30.0, 1),
    ("1003", "pen", 10, "2011-02-01 10:00:00", 2.0, 2),
    ("1004", "vase", 4, "2011-03-01 10:00:00", 25.0, 3),
    ("1005", "vase", 2, "2011-06-07 10:00:00", 25.0, 3),
    ("1006", "lamp", 5, "2011-11-29 10:00:00", 30.0, 3),
    ("1007", "mug", 8, "2011-04-04 12:00:00", 5.0, 4),
    ("1008", "gift", 1, "2011-05-02 12:00:00", 0.0, 4),
    ("1009", "rug", 1, "2011-09-04 00:00:00", 80.0, 5),
    ("c1010", "pen", 20, "2011-12-04 00:00:00", 2.0, 5),
    ("C1011", "mug", -2, "2011-01-20 09:00:00", 5.0, 1),
    ("10C12", "mug", 3, "2011-02-02 09:00:00", 5.0, 2),
    ("1013", "pen", 0, "2011-02-03 09:00:00", 2.0, 2),
    ("1014", "pen", -5, "2011-02-04 09:00:00", 2.0, 2),
    ("1015", None, 6, "2011-02-05 09:00:00", 2.0, 2),
    ("1016", "mug", 1, "2011-02-06 09:00:00", 5.0, None),
    (None, "mug", 1, "2011-02-07 09:00:00", 5.0, 2),
]


@pytest.fixture()
def hand_lines(spark):
    rows = [
        (inv, "S1", desc, float(q), _ts(ts), p, cid, "United Kingdom", _ts("2011-12-10 00:00:00"))
        for inv, desc, q, ts, p, cid in HAND_LINES
    ]
    return spark.createDataFrame(rows, INVOICE_LINE_SCHEMA)
