"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.folders import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, scratch_root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the scratch root, deleted when the application or current scope exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Long-running streams require this."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame that scales with traffic as compressed, prunable Parquet."""
    spark = reader or df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate, such as one row per minute. This is faster than staging it."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
