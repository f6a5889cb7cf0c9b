"""Common table expressions for the ``*_SQL`` constants of this package.

Those constants are DuckDB reference implementations of each query. They are not optimised for
scale; the tests use them to verify the Spark results.
"""

MESSAGES = """
WITH split AS (
    SELECT *, string_split(rtrim(msg_value, chr(9)), chr(9)) AS fields FROM topic_messages
), parsed AS (
    SELECT *, coalesce(len(fields) = 3, false) AS valid, fields[1] AS user_id, fields[2] AS app_id,
           CASE fields[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS app_name
    FROM split
), messages AS (
    SELECT m.*, coalesce(m.msg_offset >= l.until_offset, true) AS pending
    FROM parsed m LEFT JOIN offset_manager l
      ON l.groupid = 'register_group_test' AND l.topic = m.topic AND l.partition_id = m.partition_id
    WHERE m.topic = 'register_topic'
), signups AS (
    SELECT * FROM messages WHERE valid
)"""

BATCHED = f"""{MESSAGES}, batched AS (
    SELECT *,
           (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 300 + 1
               AS batch_no
    FROM messages
)"""


def windowed_subquery(source: str, length: int = 60, slide: int = 6) -> str:
    """Build a subquery that explodes each timestamped ``source`` row into its sliding windows."""
    return f"""(
    SELECT *,
           time_bucket(INTERVAL {slide} SECOND, msg_time, TIMESTAMP '1970-01-01')
               - to_seconds({slide} * back) AS window_start,
           window_start + INTERVAL {length} SECOND AS window_end
    FROM (SELECT *, unnest(range({length // slide})) AS back FROM {source})
    WHERE msg_time IS NOT NULL
)"""


WINDOWED = f"{MESSAGES}, windowed AS {windowed_subquery('signups')}"
