"""Spark session setup, shared scratch storage, and concurrent execution of independent jobs."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder, read_parquet

# These settings only affect performance and cleanup, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_ARCHIVE = "tallyhouse.zip"
_setup_lock = threading.RLock()
_scratch_roots: dict[str, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if sc.master.partition("[")[0] != "local":
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that all executors share."
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in the shared scratch space. It is removed when the application exits."""
    root = get_scratch_root(spark)
    with _setup_lock:
        if root not in _scratch_roots:
            folder = Folder(spark, f"{root}/tallyhouse-{uuid.uuid4().hex}")
            folder.make_temporary()
            _scratch_roots[root] = folder.path
    return f"{_scratch_roots[root]}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Stage `df` as Parquet. Unlike `checkpoint`, this gives Spark accurate size statistics for join planning."""
    staging_path = new_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    return read_parquet(df.sparkSession, staging_path, df.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame of config or example rows via Arrow, so that executors need no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if package_dir.is_dir() and not any(
            path.endswith(_PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.write_bytes(_PACKAGE_ARCHIVE, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(f"{folder.path}/{_PACKAGE_ARCHIVE}")


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on each item concurrently so that the cluster is not idle between stages.

    Waits for all calls to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
