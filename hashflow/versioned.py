"""Append-only output folders: every write goes to a new folder, readers take the newest complete one.

Jobs never delete or overwrite what is already in an output folder.  A
table is a folder of versions ``v-<time>-<id>``; rerunning a job adds a
version and readers see only the newest one that finished (has
``_SUCCESS``), so a rerun leaves one copy in view and a failed run leaves
the previous one.  A per-batch table is a folder of attempts
``b-<batch>-<time>-<id>``; a batch replayed after a restart adds an attempt,
and readers take the newest attempt of each batch.  A table of small results
(boards, series) is partitioned by what names a result, such as board and
batch, and any Parquet reader can read it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _name(prefix: str) -> str:
    return f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "-") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def new_version() -> str:
    return _name("v")


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: tuple[str, ...] = (),
                  version: str | None = None) -> str:
    """Write ``df`` as a new version of the table in ``table_dir``; returns the version folder."""
    path = f"{table_dir.rstrip('/')}/{version or new_version()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    names = _complete_children(spark, table_dir, "v")
    return f"{table_dir.rstrip('/')}/{names[-1]}" if names else None


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    return _complete_children(spark, table_dir, "v")


def read_current(spark: SparkSession, table_dir: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a table (empty with ``schema`` when there is none)."""
    path = current_version(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no complete version under {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write one micro-batch's rows as a new attempt of that batch."""
    path = f"{table_dir.rstrip('/')}/{_name(f'b-{int(batch_id):012d}')}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Rows of the newest attempt of every batch written with :func:`write_batch`."""
    latest: dict[str, str] = {}
    for name in _complete_children(spark, table_dir, "b"):
        latest[name.split("-")[1]] = name
    if not latest:
        return spark.createDataFrame([], schema)
    base = table_dir.rstrip("/")
    return spark.read.schema(schema).parquet(*[f"{base}/{n}" for n in sorted(latest.values())])


def _visible(fs, folder) -> list:
    """The files and folders in a folder that readers don't skip."""
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return [f for f in found if not f.getPath().getName().startswith(("_", "."))]


def _partition(table_dir: str, keys: dict) -> str:
    return "/".join([table_dir.rstrip("/"), *(f"{name}={value}" for name, value in keys.items())])


def _newest_file(spark: SparkSession, folder: str) -> str | None:
    files = _visible(*_fs(spark, folder))
    return max(files, key=lambda f: (f.getModificationTime(), f.getPath().getName())).getPath().toString() if files else None


def read_partition(spark: SparkSession, table_dir: str, schema: str, **keys) -> DataFrame | None:
    """What was last written to the partition that ``keys`` name; None if nothing was."""
    newest = _newest_file(spark, _partition(table_dir, keys))
    return spark.read.schema(schema).option("basePath", table_dir).parquet(newest) if newest else None


def write_partition(df: DataFrame, table_dir: str, **keys) -> None:
    """Write a small result as one file in the partition that ``keys`` name; it replaces what readers see there.

    A batch replayed after a restart gives the same rows again; those are not
    written twice.  Other rows go to a new file beside the earlier one, which
    stays on disk as everything does here, and :func:`read_partition` and
    :func:`read_newest_partition` read the new one only.
    """
    path = _partition(table_dir, keys)
    newest = _newest_file(df.sparkSession, path)
    if newest is None or df.sparkSession.read.schema(df.schema).parquet(newest).collect() != df.collect():
        df.coalesce(1).write.mode("append").parquet(path)


def read_newest_partition(spark: SparkSession, table_dir: str, schema: str, key: str, **parents) -> DataFrame:
    """The partition of the greatest integer ``key`` below the ``parents`` partition; only that one is read."""
    names = [f.getPath().getName() for f in _visible(*_fs(spark, _partition(table_dir, parents)))]
    for value in sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{key}=")), reverse=True):
        found = read_partition(spark, table_dir, schema, **parents, **{key: value})
        if found is not None:
            return found
    return spark.createDataFrame([], schema)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream is to read before anything has landed in it."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


def current_parts(spark: SparkSession, root: str, table: str = "rows") -> dict[str, str | None]:
    """For each part of a table, the version that holds its rows; None for a part without rows."""
    held = read_current(spark, f"{root}/parts", "table STRING, part STRING, version STRING").where(F.col("table") == table)
    return {r.part: r.version for r in held.collect()}


def write_parts(root: str, changes: dict[str, tuple[DataFrame, str, set[str]]], fmt: str = "parquet", **options) -> None:
    """Replace parts of one or more tables under ``root``, all of them at once.

    ``changes`` gives for each table the new rows, the column that names the
    part of each row, and the parts that they replace.  All other parts stay
    as they are and are not read.  Rows go to new folders; which folder holds
    each part is written last, so readers see all of the changes or none.
    """
    version, found = new_version(), []
    for table, (df, key, parts) in changes.items():
        folder = f"{root}/{table}/version={version}"
        df.write.mode("errorifexists").format(fmt).options(**options).partitionBy(key).save(folder)
        written = {f.getPath().getName().split("=", 1)[1] for f in _visible(*_fs(df.sparkSession, folder))}
        found += [(table, part, version if part in written else None) for part in sorted(parts | written)]
    spark, schema = df.sparkSession, "table STRING, part STRING, version STRING"
    new = {(table, part) for table, part, _ in found}
    held = [tuple(r) for r in read_current(spark, f"{root}/parts", schema).collect() if (r.table, r.part) not in new]
    write_version(spark.createDataFrame(held + found, schema).coalesce(1), f"{root}/parts")


def part_paths(spark: SparkSession, root: str, key: str, only: set[str] | None = None, table: str = "rows") -> list[str]:
    """The folders that hold the parts of a table, or the parts ``only``; their ``basePath`` is the table's folder."""
    return [f"{root}/{table}/version={version}/{key}={part}" for part, version in sorted(current_parts(spark, root, table).items())
            if version and (only is None or part in only)]


def read_parts(spark: SparkSession, root: str, schema: str, key: str, only: set[str] | None = None, table: str = "rows") -> DataFrame:
    """The rows of a table in parts, or of the parts ``only``; ``schema`` includes the column ``key``."""
    paths = part_paths(spark, root, key, only, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths)
