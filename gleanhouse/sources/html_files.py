"""Read and write pages as individual HTML files named by capture ID."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanhouse.sources.filesystem import Folder


def write_html_folder(captures_df: DataFrame, folder: str) -> int:
    """Write each non-empty capture to ``<capture_id>.html`` and return the number of files.

    Spark's writers do not support custom file names, so tasks write through Arrow. The folder
    must be new or empty. Each file is written to a temporary path and renamed once complete, so
    failed or duplicate task attempts do not change the visible output.
    """
    output_folder = Folder(captures_df.sparkSession, folder)
    if not output_folder.is_empty():
        raise FileExistsError(f"{folder} is not empty")
    output_folder.create()
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    uri = quote(output_folder.location, safe="/:@").replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.draft-{uuid4().hex}"
        for batch in batches:
            for capture_id, html in zip(batch["capture_id"].to_pylist(), batch["html"]):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                filesystem.move(temp_path, f"{root}/{capture_id}.html")
            yield batch.select(["capture_id"])

    pages_df = captures_df.where(F.col("html") != "").select("capture_id", "html")
    return (
        pages_df.dropDuplicates(["capture_id"])
        .mapInArrow(write_partition, "capture_id bigint")
        .count()
    )


def read_html_folder(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """Read a folder of HTML files as ``(capture_id, url, html)``, one row per file.

    The files do not store their URLs, so ``url`` is looked up in ``index`` by ``capture_id``.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    )
    pages_df = files_df.select(
        F.regexp_extract("path", r"/(-?[0-9]+)\.html\z", 1)
        .try_cast("bigint")
        .alias("capture_id"),
        F.col("content").cast("string").alias("html"),
    )
    urls_df = index.select("capture_id", "url").distinct()
    return pages_df.join(urls_df, "capture_id", "left").select(
        "capture_id", "url", "html"
    )
