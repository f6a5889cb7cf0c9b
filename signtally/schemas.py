"""Schemas and keys of the input tables. Timestamps are timezone-naive and represent UTC."""

MESSAGES_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key string, msg_value string"
)
RECEIVED_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, received_at timestamp_ntz, "
    "msg_value string"
)
LOG_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
UPLOADS_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_text string"
)
RECORDS_SCHEMA = (
    "sender_id bigint, seq_no bigint, topic string, partition_id bigint, "
    "msg_key string, msg_value string"
)
POSITIONS_SCHEMA = "topic string, partition_id bigint, until_offset bigint"
LEDGER_SCHEMA = f"groupid string, {POSITIONS_SCHEMA}"
COMMITS_SCHEMA = (
    "groupid string, topic string, partition_id bigint, batch_time timestamp_ntz, "
    "from_offset bigint, until_offset bigint"
)

INPUT_TABLES = {
    "topic_messages": MESSAGES_SCHEMA,
    "received_messages": RECEIVED_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "log_uploads": UPLOADS_SCHEMA,
    "producer_records": RECORDS_SCHEMA,
    "offset_manager": LEDGER_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
}

PARTITION_KEY = ["topic", "partition_id"]
MESSAGE_KEY = [*PARTITION_KEY, "msg_offset"]
LEDGER_KEY = ["groupid", *PARTITION_KEY]
RECORD_KEY = ["sender_id", "seq_no"]
