"""Reader for a raw bulk download: a folder of CSV files such as ``03.csv`` and ``15_1.csv``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tianguis.functions.text import percent_decode
from tianguis.operators.joins import join_lookup
from tianguis.operators.ranking import with_running_total
from tianguis.operators.staging import stage

# Invalid file names are percent-encoded on disk. This placeholder represents the empty name.
FILE_NAME_PLACEHOLDER = "%"


def read_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read UTF-8 files into rows of ``raw_line``, ``file_name``, per-file ``line_number`` and global ``line_id``.

    Lines end at LF, CRLF or CR, even inside quotes, and a file's leading byte order mark is dropped.
    Both numbers start at 1, and ``line_id`` continues across files in file name order. Large files are
    read in parallel blocks. Lines are counted per block, so the numbering does not depend on how the
    files were split.
    """
    block_keys = ["file", "block_start"]
    lines = stage(
        spark.read.text(folder).select(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("read_as"),
            F.col("value").alias("raw_line"),
        )
    ).frame

    disk_name = percent_decode("file")
    name = F.when(disk_name == FILE_NAME_PLACEHOLDER, "").otherwise(
        F.coalesce(percent_decode(disk_name), disk_name)
    )
    blocks = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n_lines"), F.max("read_as").alias("last_read")
    )
    blocks = blocks.withColumns({"download": F.lit(0), "file_name": name})
    blocks = with_running_total(
        blocks, ["download"], ["file_name", *block_keys], F.col("n_lines"), "last_id"
    )
    file_offset = F.min(F.col("last_id") - F.col("n_lines")).over(
        Window.partitionBy("file_name")
    )

    line_id = F.col("last_id") - (F.col("last_read") - F.col("read_as"))
    return join_lookup(
        lines, stage(blocks.withColumn("before_file", file_offset)), block_keys
    ).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("before_file")).alias("line_number"),
        "raw_line",
    )
