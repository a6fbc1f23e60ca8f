"""Read archived messages from JSON Lines files."""

from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from itertools import compress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FILE_READ_CONCURRENCY = 16


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each line as ``value``, with its ``file`` and a ``position`` sort key (file, then line).

    Large files are read in parallel. Row IDs increase within a file split, so the split offset
    and row ID determine line order without numbering lines across tasks.

    Spark strips a leading byte-order mark (BOM). It is restored for uncompressed files because it
    is part of the first message, which must be processed exactly as it would be from the topic.
    """
    lines_df = spark.read.text(archive_dir).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary"),
    )
    if bom_files := _find_files_with_bom(spark, lines_df.inputFiles()):
        first_row = F.min("row").over(Window.partitionBy("file", "split"))
        is_bom_stripped = (
            F.col("file").isin(bom_files)
            & (F.col("split") == 0)
            & (F.col("row") == first_row)
        )
        bom_prefix = F.when(is_bom_stripped, F.lit(BOM_UTF8)).otherwise(F.lit(b""))
        lines_df = lines_df.withColumn("value", F.concat(bom_prefix, "value"))
    return lines_df.select(
        "file", F.struct("file", "split", "row").alias("position"), "value"
    )


def _find_files_with_bom(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return the URIs of files that start with a BOM, normalized to match Spark's ``file_path``."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(spark._jvm, "java.net.URI")

    def has_bom(uri: str) -> bool:
        path = path_class(uri_class(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            return stream.readNBytes(len(BOM_UTF8)) == BOM_UTF8
        finally:
            stream.close()

    with ThreadPoolExecutor(_FILE_READ_CONCURRENCY) as pool:
        bom_files = compress(uris, pool.map(has_bom, uris))
        return [uri.replace(":///", ":/", 1) for uri in bom_files]
