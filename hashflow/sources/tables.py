"""Declared schemas of the feed tables and a reader that applies them.

Reading with a declared schema keeps column types stable across files and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("landed_file", T.StringType()),
        T.StructField("author_key", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SOCKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

BOARD_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("board", T.StringType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

MESSAGE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("negative", T.IntegerType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("subjectivity", T.IntegerType()),
        T.StructField("intensity", T.IntegerType()),
    ]
)

BOX_TYPE = T.StructType(
    [
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
    ]
)

TRACK_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("boxes", T.ArrayType(BOX_TYPE)),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("combine", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "feed_lines": FEED_LINES_SCHEMA,
    "socket_lines": SOCKET_LINES_SCHEMA,
    "board_posts": BOARD_POSTS_SCHEMA,
    "message_labels": MESSAGE_LABELS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "track_rules": TRACK_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_files(data_dir: str, name: str) -> str:
    """A pattern for the files of a table, for streams: unlike a path, it may name a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


# Tables whose rows carry a delivery id that copies share; spreading them by
# that id lets the later de-duplication reuse the partitioning.
DELIVERY_KEYS = {"feed_lines": "line_id", "socket_lines": "line_id", "board_posts": "post_id"}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan by ``key`` when it has fewer splits than the session's parallelism.

    A small table stored as one row group is read by a single task; spreading
    it lets every core parse.  Large inputs already have many splits and are
    left alone, so they pay no extra shuffle.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the context (Spark Connect) keep the scan as it is.
        return df
    if splits < parallelism:
        return df.repartition(parallelism, key)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table stored as Parquet under ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return spread(df, DELIVERY_KEYS[name]) if name in DELIVERY_KEYS else df
