"""Helpers for measuring the cache, storage and shuffle footprint of jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from signalframe.operators.features import MODEL_INPUTS
from signalframe.sources.workspace import Workspace
from tests.support.rows import random_walk, write_tables


def write_small_market(output_dir: Path) -> str:
    """Write a synthetic dataset of three funds with 240 daily prices each, plus one price correction."""
    start_date = date(2020, 9, 1)
    fetched_at = datetime(2021, 6, 1)
    prices = [
        (
            fund_id * 1_000 + index,
            fund_id,
            start_date + timedelta(index),
            "",
            price,
            fetched_at,
        )
        for fund_id in range(3)
        for index, price in enumerate(random_walk(240, fund_id))
    ]
    correction = (
        9_000,
        1,
        start_date + timedelta(200),
        "",
        0.1,
        fetched_at + timedelta(1),
    )
    return write_tables(
        output_dir, {"nav_prices": prices, "price_updates": [correction]}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@contextmanager
def without_automatic_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def feature_copies(spark: SparkSession) -> Iterator[list[str]]:
    """Record ``cached`` or ``saved`` each time a DataFrame containing all model inputs is persisted or saved."""
    copies, df_class = [], type(spark.range(0))
    persist, save = df_class.persist, Workspace.save

    def record_copy(df: DataFrame, kind: str) -> DataFrame:
        if set(MODEL_INPUTS) <= set(df.columns):
            copies.append(kind)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "persist", lambda df: persist(record_copy(df, "cached"))
        )
        patch.setattr(
            Workspace,
            "save",
            lambda ws, df, *args, **kwargs: save(
                ws, record_copy(df, "saved"), *args, **kwargs
            ),
        )
        yield copies


@contextmanager
def cached_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Record the cache size in bytes before each ``unpersist`` call, excluding RDDs already cached on entry."""
    sizes = []
    df_class = type(spark.range(0))
    get_storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo
    unpersist = df_class.unpersist
    existing_ids = {rdd.id() for rdd in get_storage_info()}

    def measure_and_unpersist(df: DataFrame) -> DataFrame:
        sizes.append(
            sum(
                rdd.memSize() + rdd.diskSize()
                for rdd in get_storage_info()
                if rdd.id() not in existing_ids
            )
        )
        return unpersist(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "unpersist", measure_and_unpersist)
        yield sizes
