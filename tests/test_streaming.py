"""Tests for streaming behaviour across micro-batches and failures. Final results are compared with SQL elsewhere."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter
from signalframe.session import enable_rocksdb_state_store
from signalframe.sources.tables import SCHEMAS, create_small_table
from tests.support.compare import column

START = date(2021, 1, 1)


def make_fetch_row(fund_id, offset, price, delay=1):
    """Build a price row dated ``offset`` days after ``START`` and fetched ``delay`` days later."""
    return (
        offset,
        fund_id,
        START + timedelta(offset),
        None,
        price,
        datetime(2021, 1, 1, 6) + timedelta(offset + delay),
    )


def make_fetches_df(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["nav_prices"])


@pytest.fixture
def crash_once(monkeypatch):
    """Fail the second micro-batch once, after its writes complete, so that Spark replays it on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = []

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise OSError("lost the connection")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


def test_custom_state_store_provider_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set(config_key, "org.example.OwnStore")
    enable_rocksdb_state_store(session)
    assert session.conf.get(config_key) == "org.example.OwnStore"
