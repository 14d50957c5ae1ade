from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from signalframe.operators import skew

_LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data query plans on small tables: salted keys, no partition coalescing and no broadcast joins."""
    monkeypatch.setattr(skew, "_MOST_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "_ROWS_PER_SALT", 2)
    for option, value in _LARGE_DATA_CONF.items():
        spark.conf.set(option, value)
    yield
    for option in _LARGE_DATA_CONF:
        spark.conf.unset(option)
