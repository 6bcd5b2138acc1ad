"""Read and write arbitrary binary files through Spark.

Spark's text writer copies bytes unchanged. Using it instead of opening files in tasks supports every Hadoop
file system and avoids partial or duplicate files when a task fails or runs twice.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

FILE_TERMINATOR = b"\n"
MAX_CONCURRENT_RENAMES = 32


def write_files(df: DataFrame, folder: str, suffix: str) -> None:
    """Write each ``content`` value to a separate file in a new folder. The writer appends ``FILE_TERMINATOR``."""
    spark = df.sparkSession
    writer = df.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=FILE_TERMINATOR.decode())

    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    folder_path = hadoop_path(folder)
    file_system = folder_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def rename_part_file(status) -> None:
        name = status.getPath().getName()
        # Spark leaves an empty file if its first task has no rows.
        if name.endswith(".txt") and status.getLen():
            if not file_system.rename(
                status.getPath(),
                hadoop_path(folder_path, name.removesuffix(".txt") + suffix),
            ):
                raise OSError(f"could not give {name} in {folder} the suffix {suffix}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, file_system.listStatus(folder_path)))


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in ``folder`` that ends with ``suffix``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    return reader.load(folder).select("path", "content")
