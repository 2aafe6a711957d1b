"""Stream sources.

``replay`` streams a stored Parquet table as new files arrive in its folder
(the file source tracks which files it has read in the checkpoint), which is
how recorded feeds are processed and reprocessed.  ``socket_lines`` reads text
lines from a host and port with their arrival time, for live demos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import storage
from quire.sources.readers import table_path


def replay(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored table ``name`` of ``folder``, a single Parquet file or a folder of them."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as ``ts, value`` (``ts`` is the arrival time)."""
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select(F.col("timestamp").alias("ts"), "value")
