"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` plus keyword
parameters, reads the feed tables stored under ``data_dir``, and returns a
DataFrame; jobs that maintain tables or streams also write them under the
session's checkpoint root."""
