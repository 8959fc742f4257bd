import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ordersmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small order tables made up for a test into a fresh tables folder."""
    from ordersmith import schemas

    def make(order_payloads=(), stock_payloads=(), archive_lines=(), catalog=()):
        import datetime
        import pathlib

        folder = pathlib.Path(tempfile.mkdtemp(prefix="tables-", dir=tmp_path))

        base = datetime.datetime(2026, 3, 2, 0, 0, 0)
        rows = []
        for i, p in enumerate(order_payloads):
            if isinstance(p, tuple):
                payload, key, when = p
            else:
                payload, key, when = p, f"acct-{i % 3:07d}", base + datetime.timedelta(minutes=i)
            rows.append((1000 + i, when, key, payload if isinstance(payload, bytes) else payload.encode()))
        spark.createDataFrame(rows, schemas.ORDER_MESSAGES).write.parquet(str(folder / "order_messages.parquet"))
        srows = []
        for i, p in enumerate(stock_payloads):
            if isinstance(p, tuple):
                payload, when = p
            else:
                payload, when = p, base + datetime.timedelta(minutes=i)
            srows.append((5000 + i, when, payload if isinstance(payload, bytes) else payload.encode()))
        spark.createDataFrame(srows, schemas.STOCK_MESSAGES).write.parquet(str(folder / "stock_messages.parquet"))
        spark.createDataFrame(list(archive_lines), schemas.ORDER_ARCHIVE).write.parquet(
            str(folder / "order_archive.parquet")
        )
        spark.createDataFrame(list(catalog), schemas.ITEM_CATALOG).write.parquet(
            str(folder / "item_catalog.parquet")
        )
        return str(folder)

    return make
