"""Queries on the log files that feed the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signtally.jobs.publishing import republish_missing
from signtally.operators import logs
from signtally.session import new_job_folder
from signtally.sources.brokers import FolderBroker
from signtally.sources.inputs import read_table, read_topic


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded log files into numbered lines, handling LF, CRLF and CR line endings."""
    return logs.explode_upload_lines(read_table(spark, data_dir, "log_uploads"))


UPLOAD_LINES_SQL = """
WITH files AS (
    SELECT DISTINCT upload_id, file_name,
           replace(replace(if(starts_with(file_text, chr(65279)), file_text[2:], file_text),
                           chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS body
    FROM log_uploads
), split AS (
    SELECT *, string_split(if(ends_with(body, chr(10)), body[:-2], body), chr(10)) AS lines
    FROM files WHERE body <> ''
)
SELECT upload_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM split
"""


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per log file as a data quality check before publishing."""
    return logs.summarise_line_quality(read_table(spark, data_dir, "log_lines"))


LINE_QUALITY_SQL = """
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (fields = 3) AS n_valid,
       count(*) FILTER (trimmed = '') AS n_empty,
       count(*) FILTER (trimmed <> '' AND fields < 3) AS n_short,
       count(*) FILTER (fields > 3) AS n_long,
       max(strlen(line_text)) AS max_bytes
FROM (SELECT *, rtrim(line_text, chr(9)) AS trimmed, len(string_split(trimmed, chr(9))) AS fields
      FROM log_lines)
GROUP BY file_id
"""


def reconcile_log_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log lines lost or duplicated by the publisher, and messages with no matching line."""
    log_df = read_table(spark, data_dir, "log_lines")
    return logs.find_delivery_mismatches(log_df, read_topic(spark, data_dir))


DELIVERY_FAULTS_SQL = """
WITH logged AS (
    SELECT line_text, count(*) AS n FROM log_lines GROUP BY 1
), published AS (
    SELECT msg_value AS line_text, count(*) AS n FROM topic_messages
    WHERE topic = 'register_topic' AND msg_key IS NULL AND msg_value IS NOT NULL GROUP BY 1
)
SELECT line_text, coalesce(logged.n, 0) AS n_logged, coalesce(published.n, 0) AS n_published,
       CASE WHEN n_published < n_logged THEN 'lost' WHEN n_logged = 0 THEN 'unlogged'
            ELSE 'duplicated' END AS finding
FROM logged FULL JOIN published USING (line_text)
WHERE logged.n IS DISTINCT FROM published.n
"""


def republish_lost_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Republish log lines missing from the topic and return all messages republished so far.

    Existing messages are not modified; new ones are written to a broker in ``folder``.
    """
    broker = FolderBroker(spark, f"{folder or new_job_folder(spark)}/topics")
    log_df = read_table(spark, data_dir, "log_lines")
    republish_missing(log_df, broker, archived=read_topic(spark, data_dir))
    return broker.read().select("topic", "msg_key", "msg_value")


LOST_LINES_SQL = f"""
SELECT 'register_topic' AS topic, NULL::VARCHAR AS msg_key,
       unnest(repeat([line_text], n_logged - n_published)) AS msg_value
FROM ({DELIVERY_FAULTS_SQL}) WHERE finding = 'lost'
"""
