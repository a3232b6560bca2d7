"""An archive of raw status lines as text files per landing day, for later replay, without deleted statuses.

A line of a file is a line id, a tab, and the status exactly as it landed.
Beside the files, an index tells which status ids are on which day, so a
delete notice leads to the days to write anew without reading any text.
Days without new or deleted lines are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.parse import classify_lines, distinct_lines
from hashflow.operators.timeline import utc_day
from hashflow.sources.lines import read_feed
from hashflow.versioned import complete_versions, part_paths, write_parts, write_version

_INDEX = "line_id BIGINT, status_id BIGINT, day STRING"


def _all_versions(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows that all runs have added to a table."""
    paths = [f"{table_dir}/{name}" for name in complete_versions(spark, table_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def archive_statuses(spark: SparkSession, lines: DataFrame, archive_dir: str) -> set[str]:
    """Add the statuses of a batch of landed lines, take out those that delete notices name; returns the days written.

    A notice also holds for statuses that land after it.  Lines that are
    archived already are not added again.
    """
    seen = classify_lines(lines, extra=("delete_id",))
    index = _all_versions(spark, f"{archive_dir}/index", _INDEX)
    known = _all_versions(spark, f"{archive_dir}/deleted", "status_id BIGINT")
    named = seen.where(F.col("delete_id").isNotNull()).select(F.col("delete_id").alias("status_id")).distinct()
    named = named.join(known, "status_id", "left_anti").persist()
    deleted = known.unionByName(named)

    ok = seen.where(F.col("parse_status") == "ok").select("line_id", "status_id", "value", utc_day(F.col("landed_at")).cast("string").alias("day"))
    new = distinct_lines(ok).join(index, "line_id", "left_anti").join(deleted, "status_id", "left_anti").persist()
    touched = {r.day for r in new.select("day").union(index.join(named, "status_id").select("day")).distinct().collect()}
    if touched:
        kept = read_archive(spark, archive_dir, touched).join(index.join(deleted, "status_id").select("line_id"), "line_id", "left_anti")
        rows = kept.select("line_id", F.col("day").cast("string").alias("day"), "value").unionByName(new.select("line_id", "day", "value"))
        rows = distinct_lines(rows)  # a run that broke off may have left lines without their index
        text = rows.select(F.concat_ws("\t", F.col("line_id").cast("string"), "value").alias("value"), "day")
        write_parts(archive_dir, {"lines": (text, "day", touched)}, "text", lineSep="\n")
        write_version(new.select("line_id", "status_id", "day"), f"{archive_dir}/index")
    if not named.isEmpty():
        write_version(named, f"{archive_dir}/deleted")
    named.unpersist()
    new.unpersist()
    return touched


def read_archive(spark: SparkSession, archive_dir: str, days: set[str] | None = None) -> DataFrame:
    """``line_id, day, value`` of every archived line, or of the given days, read from the text files."""
    paths = part_paths(spark, archive_dir, "day", days, "lines")
    if not paths:
        return spark.createDataFrame([], "line_id BIGINT, day DATE, value STRING")
    lines, tab = read_feed(spark, paths, basePath=f"{archive_dir}/lines"), F.instr("value", "\t")
    return lines.select(F.expr("substring(value, 1, instr(value, '\t') - 1)").cast("bigint").alias("line_id"), F.col("day").cast("date").alias("day"),
                        F.col("value").substr(tab + 1, F.length("value")).alias("value"))
