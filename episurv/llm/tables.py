"""Read corpus tables and assign folds that hold evaluation rows out of training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episurv.sources.tables import table_path

# Spark sends Python Arrow batches of up to 64 MB, and keeps several off-heap buffers of that size per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` with small Arrow batches."""
    configure_small_batches(spark)
    return spark.read.parquet(table_path(input_dir, table))


def configure_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured."""
    if BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
