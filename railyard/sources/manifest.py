"""The drop-folder manifest: which files a load may read, in which order, and which to skip.

A manifest row describes one file (id, path, name, suffix, size, drop time, content
digest, header language).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard import model
from railyard.operators.numbering import number_rows
from railyard.sources.csv_files import bind_header


def load_order() -> list:
    """Load order of files: drop time, then path in binary order."""
    return [F.col("dropped_at").asc_nulls_last(), F.col("path").asc_nulls_last()]


def loadable_files(files: DataFrame, drop_folder: str = model.DEFAULT_DROP_FOLDER) -> DataFrame:
    """Files directly in the drop folder with an exact, loadable suffix (case-sensitive)."""
    return files.filter(
        (F.col("path") == F.concat(F.lit(drop_folder), F.col("file_name")))
        & F.col("suffix").isin(*model.LOADABLE_SUFFIXES)
    )


def discover(files: DataFrame, drop_folder: str = model.DEFAULT_DROP_FOLDER) -> DataFrame:
    """Loadable files with their load rank 1..N (drop time, then path in binary order)."""
    return number_rows(loadable_files(files, drop_folder), load_order(), "load_rank")


def skip_decisions(files: DataFrame, ledger: DataFrame, drop_folder: str = model.DEFAULT_DROP_FOLDER) -> DataFrame:
    """Per loadable file: 'skip_seen' (content in the ledger), 'skip_copy' (an earlier file has it) or 'load'.

    Names play no part: a renamed copy is skipped, a changed file under an old name loads.
    """
    loadable = loadable_files(files, drop_folder)
    seen = ledger.select(F.col("message_id").alias("content_digest")).distinct().withColumn("_seen", F.lit(True))
    first_of_content = F.row_number().over(Window.partitionBy("content_digest").orderBy(*load_order())) == 1
    return (
        loadable.join(seen, "content_digest", "left")
        .withColumn(
            "action",
            F.when(F.col("_seen"), F.lit("skip_seen"))
            .when(~first_of_content, F.lit("skip_copy"))
            .otherwise(F.lit("load")),
        )
        .drop("_seen")
    )


def list_folder(spark: SparkSession, folder: str, headers: dict[str, list[str]]) -> DataFrame:
    """Manifest rows for the files directly in `folder`, whose CSV headers are given by file name.

    Content digests are SHA-256 of the bytes, computed on the executors. A file without
    a given header has no known language.
    """
    languages = [(name, bind_header(header)[1]) for name, header in headers.items()]
    known = spark.createDataFrame(languages, "file_name string, header_lang string")
    name = F.element_at(F.split("path", "/"), -1)
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.concat(F.lit(folder.rstrip("/") + "/"), name).alias("path"),
            name.alias("file_name"),
            F.regexp_extract(name, r"(\.[^.]*)$", 1).alias("suffix"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("dropped_at"),
            F.sha2("content", 256).alias("content_digest"),
        )
        .join(known, "file_name", "left")
        .withColumn("header_lang", F.coalesce("header_lang", F.lit("none")))
    )
