"""File format selection for Purchase records, preferring Avro when it is available."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillroll.schemas import PURCHASE_AVRO_SCHEMA

# The short name requires the spark-avro module; Spark 4.1 ships the class even without it.
_AVRO_SOURCES = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
# Snappy-compressed Avro blocks already have checksums. On a local filesystem Hadoop would add a
# .crc file next to each run's small output file, and file creation dominates the load time.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_purchase_format(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Return the Avro format name and options for Purchase records, falling back to Parquet."""
    for source in _AVRO_SOURCES:
        if _is_format_available(spark, source):
            return source, {"avroSchema": PURCHASE_AVRO_SCHEMA} | _NO_CHECKSUM_FILES
    return "parquet", {}


def _is_format_available(spark: SparkSession, source: str) -> bool:
    try:
        spark.read.format(source).schema("id int").load([])
    except (PySparkException, Py4JJavaError):
        return False
    return True
