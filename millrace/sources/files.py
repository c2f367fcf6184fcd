"""Read, stream and append data files in any Spark format."""

from __future__ import annotations

import secrets

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.frames import union_all
from millrace.sources.batch_log import BatchLog
from millrace.sources.byte_ranges import avro_header_digests

# This class is bundled with Spark, whereas the short name "avro" requires an extra package.
_AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
_AVRO_FILES = "*.avro"

BYTES_PER_BATCH = 1 << 30
# Target compressed shuffle size per task in a rebalanced write. Each task sorts its rows, which takes about eight
# times this much memory for narrow rows. The low minimum partition size keeps all cores busy on small inputs.
WRITE_SIZING = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
}


def spark_format(file_format: str) -> str:
    """Return the Spark data source name for ``file_format``."""
    return _AVRO_SOURCE if file_format.lower() == "avro" else file_format


def _read_options(file_format: str) -> dict[str, str]:
    """Return reader options that exclude incomplete uploads, such as ``.avro.tmp``, from Avro reads."""
    return (
        {"pathGlobFilter": _AVRO_FILES}
        if spark_format(file_format) == _AVRO_SOURCE
        else {}
    )


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | None = None
) -> DataFrame:
    """Read files under ``path``, excluding incomplete batches. If omitted, ``schema`` is inferred from one file."""
    batch_log = BatchLog(spark, path)
    completed_count = batch_log.done()
    rows = spark.read.load(
        path, spark_format(file_format), schema, **_read_options(file_format)
    )
    return batch_log.without_batches_from(completed_count, rows)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each file under ``path`` once, limiting micro-batches to ``BYTES_PER_BATCH`` by default."""
    # The default maxFileAge would skip files modified more than a week before the newest file.
    options = {"maxFileAge": "36500d", **_read_options(file_format)}
    options |= (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.load(path, spark_format(file_format), schema, **options)


def isolated_attempt_options() -> dict[str, str]:
    """Return options that give a write its own attempt directory for committed task output.

    By default all writes to a path share one, so a job commit would also publish output left by a killed writer.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def append_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: str | None = None,
    **options,
) -> None:
    """Append ``rows`` to ``folder`` as new files, passing ``options`` to the Spark writer."""
    rows.write.save(
        folder,
        spark_format(file_format),
        "append",
        partition_by,
        **isolated_attempt_options(),
        **options,
    )


def infer_file_schema(
    spark: SparkSession, path: str, file_format: str, merge: bool = False
) -> StructType:
    """Infer the schema of the files under ``path``, returning an empty schema if there are no non-empty files.

    With ``merge``, fields from all files are merged by name, including nested fields, at the cost of reading
    every file's header. Fields missing from a file are read as null under the merged schema.
    """
    if merge and spark_format(file_format) == _AVRO_SOURCE:
        samples = [
            read_files(spark, file, file_format)
            for file in _sample_avro_file_per_schema(spark, path)
        ]
        return union_all(samples, fill_missing=True).schema if samples else StructType()
    # Skip empty files during inference. A corrupt file still fails the job when its rows are read.
    options = {
        "mergeSchema": merge,
        "ignoreCorruptFiles": True,
        **_read_options(file_format),
    }
    try:
        return spark.read.load(path, spark_format(file_format), **options).schema
    except (AnalysisException, Py4JJavaError):
        if find_first_file(spark, path, file_format):
            raise
        return StructType()


def find_first_file(spark: SparkSession, path: str, file_format: str) -> str | None:
    """Return the lexicographically first non-empty data file under ``path``, without opening any files."""
    return _list_data_files(spark, path, file_format).agg(F.min("path")).first()[0]


def _list_data_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, **_read_options(file_format)
    )
    return files.filter(F.col("length") > 0).select("path")


def _sample_avro_file_per_schema(spark: SparkSession, path: str) -> list[str]:
    headers = _list_data_files(spark, path, "avro").withColumn(
        "header", F.arrow_udf(avro_header_digests, "string")("path")
    )
    return sorted(
        sample_path
        for _, sample_path in headers.groupBy("header").agg(F.min("path")).collect()
    )
