"""Small edge-case tables. All names, lines and corrupted text are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from signtally.settings import GROUP, TOPIC
from tests.support import time_at, registration_line

CODES = [
    "1",
    "2",
    "1",
    "2",
    "2",
    "3",
    "",
    " 1",
    "01",
    "１",
    "ch_4",
    "4",
    "CH_4",
    "é",
    "é",
    "😀",
    "ﬁ",
]
USERS = ["7", "7", "8", "", " ", "007", "guest", *map(str, range(100, 130))]
EDGE_CASE_LINES = [
    "",
    "\t",
    "\t\t",
    "7",
    "7\t1",
    "7\t1\t",
    "7 1 x",
    "7\t1\tx\ty",
    "7\t1\t\ty",
    "\t\tx",
    "\t1\tx",
    "7\t2\tx\t\t",
    "7\t3\t1\t",
    '"7\t1\tx',
    "\ufeff7\t1\tx",
    "7\t1\t2025-02-30 08:00:00",
    "7\t1\t0000-01-01 00:00:00",
    "7\t1\t0001-01-01 00:00:00",
    "7\t1\t2025-03-09 02:30:00",
    "7\t1\t2025-03-09 24:00:00",
    "7\t1\t2025-03-09 23:59:60",
    "7\t1\t2025-03-09T02:30:00",
    "7\t2\t" + "長" * 9000,
]
EDGE_CASE_VALUES = [
    *EDGE_CASE_LINES,
    None,
    "7\t1\t\n",
    "7\t1\t2025-03-09 02:30:00\n",
    "7\r\n\t2\tx",
]
EDGE_CASE_TIMES = [
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999000),
    datetime(1970, 1, 1),
]

# Start offsets include values just below word and block boundaries, and beyond 32 bits.
PARTITIONS = {
    (TOPIC, 0): (65_000, 1000),
    (TOPIC, 1): (0, 600),
    (TOPIC, 2): (2**40 - 70, 320),
    (TOPIC, 3): (-20, 40),
    (TOPIC, 7): (63, 1),
    ("register_partner", 0): (262_100, 120),
    ("Register_Topic", 0): (5, 30),
}
GROUPS = [GROUP, f"{GROUP} ", GROUP.upper(), "signup_archive", "ops' replay"]


def generate_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    messages = _messages(rng)
    offsets = {
        key: [row[2] for row in messages if row[:2] == key] for key in PARTITIONS
    }
    tables = {
        "topic_messages": messages,
        "log_lines": _generate_log_lines(rng),
        "log_uploads": _generate_uploads(rng),
        "producer_records": _generate_records(rng),
        "offset_manager": _generate_ledger(rng, offsets),
        "offset_commits": _generate_commits(rng, offsets),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {
        **tables,
        "received_messages": _generate_received_messages(rng, messages[:200]),
    }


def _generate_line(rng: random.Random, edge_cases: list) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(edge_cases)
    return registration_line(rng.choice(CODES), rng.choice(USERS))


def _messages(rng: random.Random) -> list[tuple]:
    rows = []
    for (topic, partition), (offset, count) in PARTITIONS.items():
        second, message = -200_000.0, None
        for _ in range(count):
            second += rng.choice(
                [0, 0, 0.000001, 1, 3, 6, 6, 59.999999, 60, 60.000001, 4000]
            )
            timestamp = time_at(second - rng.choice([0] * 12 + [6, 60, 61, 100_000]))
            if message is None or rng.random() > 0.1:
                timestamp = (
                    rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.05 else timestamp
                )
                message = (
                    timestamp,
                    rng.choice([None, None, "", "7", "8"]),
                    _generate_line(rng, EDGE_CASE_VALUES),
                )
            rows.append((topic, partition, offset, *message))
            offset += rng.choice([1] * 40 + [2, 2, 64, 65, 5000, 300_000])
    burst_rows = [
        (TOPIC, 4, offset, time_at(offset / 200), None, registration_line("2"))
        for offset in range(330)
    ]
    invalid_rows = [(TOPIC, 5, offset, None, None, None) for offset in range(3)]
    return rows + burst_rows + invalid_rows


def _generate_received_messages(
    rng: random.Random, messages: list[tuple]
) -> list[tuple]:
    """Assign receive times on and near batch boundaries, in bursts separated by idle minutes."""
    seconds = [0, 0, 2.999999, 3, 3.000001, 6, 57, 60, 63]
    return [
        (*row[:3], time_at(rng.choice([0, 60, 130, 600]) + rng.choice(seconds)), row[5])
        for row in messages
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    line_counts = {1: 400, 2: 30, 2**40: 1}
    return [
        (file_id, line_number, _generate_line(rng, EDGE_CASE_LINES))
        for file_id, n_lines in line_counts.items()
        for line_number in range(1, n_lines + 1)
    ]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    fragments = [
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
        "\u2028",
        "\x85",
        "\x0b",
        " ",
        registration_line(),
        registration_line("2"),
    ]
    texts = [None, "", "\ufeff", "\n", "\ufeff\ufeff", "\n\r", "a\n\n", "a", "a"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(60)]
    rows = [
        (
            upload_id,
            f"site {upload_id % 3}/sign up.log",
            time_at(rng.randrange(1000)),
            text,
        )
        for upload_id, text in enumerate(texts)
    ]
    return rows + rng.choices(rows, k=25)


def _generate_records(rng: random.Random) -> list[tuple]:
    rows = []
    for producer_id, (sequence_number, count) in {
        1: (262_000, 500),
        2: (-5, 40),
        2**35: (0, 1),
    }.items():
        for _ in range(count):
            topic = rng.choice([TOPIC, TOPIC, "Register_Topic", "007", "", "a/b=c %"])
            partition = rng.choice([None] * 8 + [0, 9, 10, -1, 2**33])
            key = rng.choice([None] * 6 + ["", "7", "8"])
            rows.append(
                (
                    producer_id,
                    sequence_number,
                    topic,
                    partition,
                    key,
                    _generate_line(rng, EDGE_CASE_VALUES),
                )
            )
            sequence_number += rng.choice([1] * 20 + [2, 70, 300_000])
    return rows + rng.choices(rows, k=60)


def _pick_nearby_offset(rng: random.Random, offsets: list[int]) -> int:
    boundary_offsets = [
        offsets[0] - 9,
        offsets[0],
        offsets[-1],
        offsets[-1] + 1,
        offsets[-1] + 2,
    ]
    return rng.choice(boundary_offsets if rng.random() < 0.2 else offsets) + rng.choice(
        [0, 0, 1]
    )


def _generate_ledger(rng: random.Random, offsets: dict) -> list[tuple]:
    rows = [
        (GROUP, TOPIC, 0, offsets[TOPIC, 0][250]),
        (GROUP, TOPIC, 1, None),
        (GROUP, TOPIC, 3, offsets[TOPIC, 3][-1] + 50),
        (GROUP, TOPIC, 4, 100),
        (GROUP, TOPIC, 1000, 5),
        (GROUP, TOPIC, 1001, None),
        (GROUP, TOPIC, -3, 1),
        (GROUP, f"{TOPIC} ", 0, 1),
        (GROUP, "Register_Topic", 0, 10),
    ]
    for group in [*GROUPS[1:], *(f"trial_{i}" for i in range(20))]:
        for key, partition_offsets in offsets.items():
            if rng.random() < 0.8:
                rows.append(
                    (
                        group,
                        *key,
                        (
                            None
                            if rng.random() < 0.1
                            else _pick_nearby_offset(rng, partition_offsets)
                        ),
                    )
                )
    return rows


def _generate_commits(rng: random.Random, offsets: dict) -> list[tuple]:
    rows = [("new_group", "gone_topic", 0, time_at(0), 3, 9)]
    for group in GROUPS:
        for key, partition_offsets in offsets.items():
            end = _pick_nearby_offset(rng, partition_offsets)
            for _ in range(rng.choice([0, 1, 25]) if group != GROUP else 25):
                start = (
                    end
                    if rng.random() < 0.5
                    else _pick_nearby_offset(rng, partition_offsets)
                )
                end = start + rng.choice(
                    [0, 1, 5, 5, 20, 64, 130, 4096, 4097, 700_000, -4]
                )
                rows.append(
                    (group, *key, time_at(rng.randrange(30) * 9000), start, end)
                )
    return rows + rng.choices(rows, k=40)
