import math
import os
import sys
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

PANEL_TABLES = ("panel_raw", "landed_lines", "land_runs", "check_rules")


def data_dir(size: str = "sf0.01") -> str:
    """Folder of input tables of one size (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, size)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[8]")
        .appName("panelspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


def duck(tables: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PANEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or v - v)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    got = as_bag(tuple(r) for r in spark_df.select(*cols).collect())
    want = as_bag(duck_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} extra, "
                             f"{sum((want - got).values())} missing\nextra: {extra}\nmissing: {missing}")
