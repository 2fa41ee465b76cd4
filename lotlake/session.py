"""SparkSession setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlake.sources.folders import make_temporary_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cleaning a row costs far more than reading it, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings don't affect query results."""
    builder = SparkSession.builder.appName("lotlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that don't affect other jobs.

    Context-level settings can't be copied and are skipped. Both sessions already share the
    SparkContext, including its checkpoints.
    """
    get_shared_folder(spark)
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - clone.conf.getAll.items():
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    return clone


def tune_for_small_partitions(spark: SparkSession) -> None:
    """Use one task per core to list and write many small partitions, unless already configured.

    By default, Spark starts one listing task per folder. It also sizes tasks by bytes alone, so a
    single task would write every file of a small batch that spans hundreds of date partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    for key, value in {
        LISTING_PARALLELISM_SETTING: str(cores),
        MIN_PARTITION_SIZE_SETTING: "16k",
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lotlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Like `new_shared_folder`, but for intermediate results deleted on application exit."""
    return f"{make_temporary_folder(spark, get_shared_folder(spark), prefix)}/data"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that Spark has accurate size statistics for join planning.

    A checkpoint keeps the size estimate of its plan, which every join inflates. With the actual
    size, Spark broadcasts the data if it is under the threshold and shuffles it otherwise.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
