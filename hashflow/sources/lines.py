"""Line sources: text files, a line socket, landed feed files, and tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str | None = None, format: str = "text",
               streaming: bool = False, **options) -> DataFrame:
    """One record per text line, in column ``line``.

    ``format='text'`` reads files under ``path`` in parallel; ``format='socket'``
    reads a line socket (pass ``host`` and ``port``), which Spark supports on
    streams only and which cannot replay after a failure.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(format).options(**{k: str(v) for k, v in options.items()})
    df = reader.load(path) if path is not None else reader.load()
    return df.withColumnRenamed("value", "line")


def _batch_size(size: int | str | None) -> dict[str, str]:
    """The reader option for a micro-batch of at most so many files (a number) or bytes (`"512m"`, `"2g"`)."""
    if size is None:
        return {}
    if isinstance(size, int):
        return {"maxFilesPerTrigger": str(size)}
    units = {"k": 10, "m": 20, "g": 30, "t": 40}
    return {"maxBytesPerTrigger": str(int(size[:-1]) << units[size[-1].lower()])}


def read_feed(spark: SparkSession, path: str | list[str], streaming: bool = False, batch_size: int | str | None = None, **options) -> DataFrame:
    """Raw landed JSON-lines files as ``value STRING`` rows, scanned in parallel.

    Lines end at a line feed only, so a carriage return that landed with a
    line stays part of it.  On a stream each landed file is picked up once;
    ``batch_size`` bounds a micro-batch, in files or in bytes (``"1g"``).
    """
    reader = spark.readStream if streaming else spark.read
    if streaming:
        options |= _batch_size(batch_size)
    return reader.format("text").options(lineSep="\n", **options).load(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, batch_size: int | str | None = "1g",
                 fmt: str = "parquet") -> DataFrame:
    """A folder of table files read as a stream, oldest file first.

    Streaming a folder (not a single file) with a declared schema is what
    the file source supports; new files are picked up as they land, also in
    sub-folders.  A batch takes what has landed, up to ``batch_size`` files or
    bytes, so a long backlog is worked off in large batches.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(latestFirst="false", recursiveFileLookup="true", **_batch_size(batch_size))
    return reader.load(path)
