"""The SQL statements of the rules, run in DuckDB, must give what the Spark jobs give."""

import duckdb
import pytest

from hashflow.plans import feed_boards, feed_sql, feed_tables, labels, socket_boards


def run_sql(data_dir, sql):
    con = duckdb.connect()
    for t in ("feed_lines", "socket_lines", "message_labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return sorted(con.execute(sql).fetchall(), key=repr)


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job, sql", [
    (feed_tables.count_rejects, feed_sql.COUNT_REJECTS_SQL),
    (feed_boards.trending_hashtags, feed_sql.TRENDING_HASHTAGS_SQL),
    (feed_boards.language_hashtags, feed_sql.LANGUAGE_HASHTAGS_SQL),
    (feed_boards.repeated_messages, feed_sql.REPEATED_MESSAGES_SQL),
    (feed_tables.hashtag_totals, feed_sql.COUNT_HASHTAGS_SQL),
    (feed_tables.message_totals, feed_sql.COUNT_MESSAGES_SQL),
    (feed_tables.repeated_lines, feed_sql.FILTER_REPEATED_SQL),
    (feed_boards.hashtags_by_language, feed_sql.HASHTAGS_BY_LANGUAGE_SQL),
    (feed_tables.select_language, feed_sql.FILTER_LANGUAGE_SQL),
    (feed_tables.select_bbox, feed_sql.FILTER_BBOX_SQL),
    (socket_boards.socket_trending_hashtags, socket_boards.SOCKET_TRENDING_HASHTAGS_SQL),
    (socket_boards.socket_repeated_messages, socket_boards.SOCKET_REPEATED_MESSAGES_SQL),
])
def test_sql_matches(spark, sf01, job, sql):
    assert spark_rows(job(spark, sf01)) == run_sql(sf01, sql)


def test_label_agreement_sql(spark, sf01):
    got = spark_rows(labels.label_agreement(spark, sf01))
    expect = run_sql(sf01, labels.LABEL_AGREEMENT_SQL)
    assert [r[:2] + r[3:] for r in got] == [r[:2] + r[3:] for r in expect]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expect])
