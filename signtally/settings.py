"""Default configuration for the sign-up service."""

# Registration topic, consumer group and partition count.
TOPIC = "register_topic"
GROUP = "register_group_test"
PARTITIONS = 10

# Labels for known app codes; every other code is counted under OTHER_APP.
APP_BY_CODE = {"1": "PC", "2": "APP"}
OTHER_APP = "Other"
APPS = (*APP_BY_CODE.values(), OTHER_APP)

# Batch interval and rate limit (messages per second per partition) of the counting job.
BATCH_SECONDS = 3
MAX_RATE = 100
MAX_MESSAGES_PER_PARTITION = MAX_RATE * BATCH_SECONDS

# Live view: window length, slide interval and number of rows shown on the console.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 6
PREVIEW_ROWS = 10

# Round-robin assignment: target partitions and the starting index for every producer.
TARGET_PARTITIONS = (0, 1, 2, 3, 4)
ROUND_ROBIN_START = 2

# Number of salt buckets per key in a salted aggregation.
NUM_SALTS = 3
