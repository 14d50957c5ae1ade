"""Table storage for jobs, backed by a directory on a file system shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from signalframe.session import temporary_defaults

_SUCCESS_MARKER = "_SUCCESS"

# Concurrent writers let a task skip sorting its rows when it writes only one or two partitions or buckets.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Partitioned and bucketed tables are large. Each file that a task has open buffers a row group in memory.
_PARTITIONED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
}

_scratch_roots: set[str] = set()


class Workspace:
    """A directory of named tables.

    If ``root`` is omitted, a scratch directory is created under ``spark.checkpoint.dir`` and deleted on exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else _create_scratch_dir(spark)

    @property
    def is_scratch(self) -> bool:
        """Whether the directory is deleted on application exit, so later jobs cannot reuse its tables."""
        return any(
            f"{self.root}/".startswith(f"{root}/") for root in tuple(_scratch_roots)
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.path(name))

    def save(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        if not partition_by:
            _create_writer(rows).parquet(self.path(name))
            return self.load(name, rows.schema)
        with temporary_defaults(rows.sparkSession, _CONCURRENT_WRITER_CONF):
            _create_writer(rows).options(**_PARTITIONED_WRITE_OPTIONS).parquet(
                self.path(name), partitionBy=list(partition_by)
            )
        return self.load(name, rows.schema).select(*rows.columns)

    def save_compact(self, rows: DataFrame, name: str) -> DataFrame:
        """Like ``save``, but with the compression settings used for partitioned tables."""
        _create_writer(rows).options(**_PARTITIONED_WRITE_OPTIONS).parquet(
            self.path(name)
        )
        return self.load(name, rows.schema)

    def save_in_buckets(
        self, rows: DataFrame, name: str, key: str, num_buckets: int
    ) -> DataFrame:
        """Like ``save``, but bucketed by ``key`` so that Spark knows the returned table's partitioning.

        Input already hash-partitioned by ``key`` into ``num_buckets`` is not shuffled. No catalog entry is retained.
        """
        table_name = f"spark_catalog.default.signalframe_{uuid.uuid4().hex}"
        file_system, path = _resolve_hadoop_path(self.spark, self.path(name))
        writer = _create_writer(rows.repartition(num_buckets, key)).bucketBy(
            num_buckets, key
        )
        with temporary_defaults(rows.sparkSession, _CONCURRENT_WRITER_CONF):
            writer.saveAsTable(
                table_name,
                "parquet",
                path=file_system.makeQualified(path).toString(),
                **_PARTITIONED_WRITE_OPTIONS,
            )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def save_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Load the table if an earlier write completed; otherwise build and save it."""
        return self.load(name) if self.finished(name) else self.save(build_fn(), name)

    def record(self, rows: DataFrame, name: str, **partition_spec: object) -> DataFrame:
        """Write ``rows`` as one partition of a table, overwriting that partition if it exists."""
        return self.save(
            rows,
            "/".join(
                [name, *(f"{key}={value}" for key, value in partition_spec.items())]
            ),
        )

    def load(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def finished(self, pattern: str) -> list[str]:
        """Return the sorted names of directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
        file_system, marker_glob = _resolve_hadoop_path(
            self.spark, f"{self.path(pattern)}/{_SUCCESS_MARKER}"
        )
        return sorted(
            marker.getPath().getParent().getName()
            for marker in file_system.globStatus(marker_glob) or ()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of files and directories that match a glob pattern."""
        file_system, path_glob = _resolve_hadoop_path(self.spark, self.path(pattern))
        return sorted(
            status.getPath().getName()
            for status in file_system.globStatus(path_glob) or ()
        )

    def write_note(self, name: str, content: Any) -> None:
        """Atomically write a small value to a JSON file, which must not already exist."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path(f"{name}.json"))
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path)) as file:
            file.write(json.dumps(content).encode())
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"another writer has stored {path}")

    def read_note(self, name: str) -> Any:
        """Return the value written by ``write_note``, or ``None`` if the file does not exist."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path(f"{name}.json"))
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as file:
            return json.loads(file.readAllBytes())


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to shared storage, where they survive executor loss."""
    return Workspace(rows.sparkSession).save(rows, "rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_dir_with_cleanup(
            spark, tempfile.mkdtemp(prefix="signalframe-")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    # Computed doubles rarely repeat, and attempting to dictionary-encode them makes writes take twice as long.
    options = {
        f"parquet.enable.dictionary#{column}": False
        for column, dtype in rows.dtypes
        if dtype == "double"
    }
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = True
    return rows.write.mode("overwrite").options(**options)


def _create_scratch_dir(spark: SparkSession) -> str:
    root = f"{get_checkpoint_dir(spark)}/signalframe-{uuid.uuid4().hex}"
    _scratch_roots.add(root)
    return _create_dir_with_cleanup(spark, root)


def _create_dir_with_cleanup(spark: SparkSession, directory: str) -> str:
    """Create a scratch directory that is deleted on application exit. Its name must be unique."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return directory


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
