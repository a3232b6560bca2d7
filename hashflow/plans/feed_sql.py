"""The parse classes and the wide-box board written as SQL over the raw table, as an independent statement of the rules.

The statements are in DuckDB's dialect (its JSON functions) and read a view
``feed_lines``; tests run them and compare with the Spark jobs.
"""

# Statuses of the landed feed: one row per distinct line id, with its parse class and typed fields.
STATUS_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, value FROM feed_lines),
trimmed AS (SELECT line_id, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM lines),
classed AS (
  SELECT line_id, v,
    CASE WHEN v = '' THEN 'blank'
         WHEN NOT json_valid(v) THEN 'malformed'
         WHEN json_type(v) <> 'OBJECT' OR json_type(v, '$.text') IS NULL THEN 'no_text'
         WHEN json_type(v, '$.text') <> 'VARCHAR' THEN 'bad_text'
         ELSE 'ok' END AS parse_status
  FROM trimmed)
SELECT line_id, parse_status,
  CASE WHEN parse_status = 'ok' AND json_type(v, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(v, '$.id') AS BIGINT) END AS status_id,
  CASE WHEN parse_status = 'ok' THEN json_extract_string(v, '$.text') END AS text,
  CASE WHEN parse_status = 'ok' AND json_type(v, '$.lang') = 'VARCHAR' THEN json_extract_string(v, '$.lang') END AS lang,
  CASE WHEN parse_status = 'ok' AND json_type(v, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(v, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
  CASE WHEN parse_status = 'ok' AND json_type(v, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(v, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat
FROM classed
"""

COUNT_REJECTS_SQL = f"""
WITH s AS ({STATUS_LINES_SQL})
SELECT parse_status, count(*) AS lines FROM s GROUP BY parse_status
"""

TRENDING_HASHTAGS_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT text FROM s WHERE parse_status = 'ok' AND lang = 'en'
        AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50),
pieces AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM sel),
tokens AS (SELECT unnest(string_split(line, ' ')) AS tok FROM pieces),
totals AS (SELECT tok AS hashtag, count(*) AS hashtag_count FROM tokens WHERE contains(tok, '#') GROUP BY tok)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS BIGINT) AS rank, hashtag,
       CAST(hashtag_count AS BIGINT) AS hashtag_count
FROM totals ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

_TOKENS = r"""
pieces AS (SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM sel),
tokens AS (SELECT unnest(string_split(line, ' ')) AS tok FROM pieces)
"""

COUNT_HASHTAGS_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT text FROM s WHERE parse_status = 'ok'),
{_TOKENS}
SELECT tok AS hashtag, CAST(count(*) AS BIGINT) AS hashtag_count FROM tokens WHERE contains(tok, '#') GROUP BY tok
"""

COUNT_MESSAGES_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT text FROM s WHERE parse_status = 'ok'),
pieces AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM sel)
SELECT line AS tweet, CAST(count(*) AS BIGINT) AS tweet_count FROM pieces GROUP BY line
"""

FILTER_REPEATED_SQL = f"""
WITH totals AS ({COUNT_MESSAGES_SQL})
SELECT tweet, tweet_count FROM totals WHERE tweet_count >= 3 AND tweet <> ''
"""

LANGUAGE_HASHTAGS_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT text FROM s WHERE parse_status = 'ok' AND lang = 'en'),
{_TOKENS},
totals AS (SELECT tok AS hashtag, count(*) AS hashtag_count FROM tokens WHERE contains(tok, '#') GROUP BY tok)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS BIGINT) AS rank, hashtag,
       CAST(hashtag_count AS BIGINT) AS hashtag_count
FROM totals ORDER BY hashtag_count DESC, hashtag LIMIT 10
"""

REPEATED_MESSAGES_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT text FROM s WHERE parse_status = 'ok' AND lang = 'en'
        AND lon BETWEEN -166.7 AND -49.2 AND lat BETWEEN 9.1 AND 72.2),
pieces AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM sel),
totals AS (SELECT line AS tweet, count(*) AS tweet_count FROM pieces GROUP BY line)
SELECT CAST(row_number() OVER (ORDER BY tweet_count DESC, tweet) AS BIGINT) AS rank, tweet,
       CAST(tweet_count AS BIGINT) AS tweet_count
FROM totals WHERE tweet_count >= 3 AND tweet <> '' ORDER BY tweet_count DESC, tweet LIMIT 10
"""

HASHTAGS_BY_LANGUAGE_SQL = f"""
WITH s AS ({STATUS_LINES_SQL}),
sel AS (SELECT lang, text FROM s WHERE parse_status = 'ok'),
pieces AS (SELECT lang, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM sel),
tokens AS (SELECT lang, unnest(string_split(line, ' ')) AS tok FROM pieces),
totals AS (SELECT lang, tok AS hashtag, count(*) AS hashtag_count FROM tokens WHERE contains(tok, '#') GROUP BY lang, tok),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY hashtag_count DESC, hashtag) AS rank FROM totals)
SELECT lang, CAST(rank AS BIGINT) AS rank, hashtag, CAST(hashtag_count AS BIGINT) AS hashtag_count
FROM ranked WHERE rank <= 10
"""

FILTER_LANGUAGE_SQL = f"""
WITH s AS ({STATUS_LINES_SQL})
SELECT line_id, status_id, lang, lon, lat, text FROM s WHERE parse_status = 'ok' AND lang IN ('en')
"""

FILTER_BBOX_SQL = f"""
WITH s AS ({STATUS_LINES_SQL})
SELECT line_id, status_id, lang, lon, lat, text FROM s
WHERE parse_status = 'ok' AND lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
"""
