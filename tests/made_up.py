"""Synthetic helpdesk data for tests. No row comes from a real system, and the data quality issues are deliberate."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    DAYLIGHT,
    EVENT_LOG,
    FEED,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SCHEMAS,
    SLA_EVENTS,
    TICKETS,
    TIME_ENTRIES,
    USERS,
    ZONES,
)

Tables = Mapping[str, Sequence[tuple]]

HOT_TICKET_ID = 1

# Extract time and initial sync time of both the sample and the synthetic helpdesks.
EXTRACT_TIME = datetime(2024, 2, 15)
FIRST_SYNC = datetime(2024, 2, 1)


def at(text: str) -> datetime:
    """Parse an ISO timestamp."""
    return datetime.fromisoformat(text)


def write_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_source(source_dir: Path, tables: Tables) -> str:
    """Write a source directory with one file per table; omitted tables are written empty."""
    for table in SCHEMAS:
        write_file(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def add_delivery(source_dir: Path, tables: Tables) -> str:
    """Append one Parquet file to each table of a source that stores its tables as directories."""
    for table in SCHEMAS:
        table_dir = source_dir / f"{table}.parquet"
        write_file(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
            table,
            tables.get(table, []),
        )
    return str(source_dir)


def build_schedule_rows(
    schedule_id: int, zone: str, offset_hours: int, intervals: Sequence[tuple[int, int]]
) -> list[tuple]:
    """Build schedule rows from local-time intervals in a time zone `offset_hours` ahead of UTC."""
    return [
        (
            schedule_id,
            zone,
            start,
            end,
            start - 60 * offset_hours,
            end - 60 * offset_hours,
        )
        for start, end in intervals
    ]


def office_hours(days: Sequence[int] = range(1, 6)) -> list[tuple[int, int]]:
    """Return a 09:00 to 17:00 interval, in minutes of the week, for each day, where 0 is Sunday."""
    return [(day * 1440 + 540, day * 1440 + 1020) for day in days]


def edge_case_calendars() -> dict[str, list[tuple]]:
    """Return schedules that touch, cross or lie beyond the UTC week boundary, in zones with DST transitions."""
    return {
        ZONES: [("West", -5), ("East", 12), ("Plain", 0)],
        DAYLIGHT: [
            ("West", at("2023-03-12 07:00"), at("2023-11-05 06:00"), -4),
            ("West", at("2024-01-08 00:00"), at("2024-01-22 00:00"), -4),
            ("East", at("2023-09-30 14:00"), at("2024-02-03 13:00"), 13),
            ("Nowhere", at("2023-01-01"), at("2025-01-01"), 3),
        ],
        SCHEDULES: [
            *build_schedule_rows(1, "West", -5, office_hours()),
            *build_schedule_rows(
                2, "East", 12, [(day * 1440, (day + 1) * 1440) for day in range(7)]
            ),
            *build_schedule_rows(
                3, "East", 12, [(60, 300), (600, 720), (840, 1080), (9000, 9240)]
            ),
            *build_schedule_rows(
                4, "West", -5, [(4000, 4600), (9780, 9840), (9900, 10080)]
            ),
            *build_schedule_rows(5, "Plain", 0, [(0, 90), (10020, 10080)]),
            *build_schedule_rows(6, "Nowhere", 2, office_hours()),
        ],
    }


def generate_edge_case_helpdesk(
    seed: int = 7, ticket_count: int = 150
) -> dict[str, list[tuple]]:
    """Generate a small helpdesk with ties, boundary timestamps, nulls, invalid values, duplicates and orphaned keys.

    The data is skewed: `HOT_TICKET_ID` has about a third of the rows of every event table, as do one requester
    and one agent.
    """
    return _EdgeCaseHelpdeskGenerator(random.Random(seed), ticket_count).tables


# Timestamps at the start of a week, month, day, business-hours interval or DST period, or at a parameter default.
_BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2023-09-30 14:00",
        "2023-10-01 00:00",
        "2023-10-04 00:00",
        "2023-10-16 14:00",
        "2023-11-01 00:00",
        "2023-11-05 06:00",
        "2024-01-06 16:00",
        "2024-01-08 22:00",
        "2024-02-01 00:00",
        "2024-02-04 00:00",
        "2024-02-14 00:00",
    )
]
_TIME_STEPS_SECONDS = [
    0,
    0,
    0,
    1,
    5,
    6,
    29,
    30,
    600,
    601,
    1800,
    1801,
    3600,
    3600,
    8 * 3600,
    86400,
    86400,
    7 * 86400,
]
_FIELD_VALUES = {
    "status": [
        "new",
        *["open", "pending", "solved"] * 2,
        "hold",
        "closed",
        None,
        "Solved",
        "wait",
    ],
    "priority": [*["low", "high"] * 4, "High", None],
    "group_id": ["9", "10", "é", "\U0001f600", "￮", None],
    "assignee_id": ["1", "1", "1", "2", "3", "4", "5", "", None],
    "odd field/ü=": ["solved", "", None],
    "": ["x"],
}
_METRICS = [
    "reply_time",
    "agent_work_time",
    "requester_wait_time",
    "periodic_update_time",
]


class _EdgeCaseHelpdeskGenerator:
    def __init__(self, rng: random.Random, ticket_count: int):
        self.chance, self.pick = rng, rng.choice
        self.tables = {table: [] for table in SCHEMAS} | edge_case_calendars()
        roles = ["agent", "admin", "Agent", None, "system", *["end-user"] * 4]
        self.tables[USERS] = [
            (user_id, role, None if user_id == 9 else user_id % 2)
            for user_id, role in enumerate(roles, 1)
        ]
        self._add_policies()
        for ticket_id in range(1, ticket_count + 1):
            self._add_ticket(ticket_id, ticket_count)
            self._add_message(ticket_id, ticket_count)
        self._add_withdrawn_clocks(ticket_count + 1)
        for rows in self.tables.values():
            rng.shuffle(rows)
        self._add_timers()
        self._add_event_log()

    def _add_policies(self) -> None:
        for policy_id in (1, 2):
            for metric in ("first_reply_time", "next_reply_time", *_METRICS[1:]):
                for priority in ("low", "high"):
                    for updated_at in self.chance.sample(
                        _BOUNDARY_TIMESTAMPS, self.pick([0, 1, 1, 2, 2, 2, 3, 3, 3, 3])
                    ):
                        target = self.pick([1, 45, 60, 480, 900])
                        in_business_hours = self.pick([True, True, False, None])
                        self.tables[POLICIES].append(
                            (
                                policy_id,
                                metric,
                                priority,
                                target,
                                in_business_hours,
                                updated_at,
                            )
                        )

    def _add_ticket(self, ticket_id: int, ticket_count: int) -> None:
        created_at = self.pick(_BOUNDARY_TIMESTAMPS) - timedelta(
            seconds=self.pick(_TIME_STEPS_SECONDS)
        )
        if ticket_id % 12:
            foreign_keys = self.pick([6, 6, 6, 7, 8, 9, 99, None]), self.pick(
                [1, 2, None]
            )
            followup_id = self.pick(
                [
                    None,
                    None,
                    ticket_id - 1,
                    ticket_id - 1,
                    ticket_id,
                    self.chance.randint(1, ticket_count),
                ]
            )
            channel_and_subject = self.pick(["email", "email", "web", None]), self.pick(
                ["Printer on fire", " HELP ", "", None]
            )
            self.tables[TICKETS].append(
                (
                    ticket_id,
                    created_at,
                    *foreign_keys,
                    *channel_and_subject,
                    followup_id,
                    self._synced(created_at),
                )
            )
        if ticket_id == HOT_TICKET_ID:
            for boundary in _BOUNDARY_TIMESTAMPS:
                self._add_events(ticket_id, boundary, ticket_count)
        elif ticket_id % 10 == 0:
            for step, status in enumerate(("new", "open", "solved")):
                self._add(
                    HISTORY,
                    ticket_id,
                    "status",
                    status,
                    created_at + timedelta(minutes=step),
                    1,
                )
        elif ticket_id % 7:
            self._add_events(
                ticket_id,
                created_at - timedelta(seconds=self.pick([0, 0, 0, 3600])),
                self.pick([4, 20, 45]),
            )

    def _add_events(self, ticket_id: int, event_time: datetime, count: int) -> None:
        self._add(
            HISTORY,
            ticket_id,
            "priority",
            self.pick(_FIELD_VALUES["priority"]),
            event_time,
            None,
        )
        steps = self.pick(
            [_TIME_STEPS_SECONDS, _TIME_STEPS_SECONDS, _TIME_STEPS_SECONDS[:10]]
        )
        for _ in range(count):
            event_time = min(
                event_time + timedelta(seconds=self.pick(steps)), EXTRACT_TIME
            )
            user_id = self.pick([1, 1, 1, 2, 3, 4, 5, 6, 6, 7, 99, None])
            type_draw = self.chance.random()
            if type_draw < 0.55:
                field = self.chance.choices(list(_FIELD_VALUES), [12, 5, 3, 4, 1, 0.2])[
                    0
                ]
                self._add(
                    HISTORY,
                    ticket_id,
                    field,
                    self.pick(_FIELD_VALUES[field]),
                    event_time,
                    user_id,
                )
            elif type_draw < 0.72:
                comment_id = self.chance.getrandbits(48)
                self._add(
                    COMMENTS,
                    comment_id,
                    ticket_id,
                    user_id,
                    event_time,
                    self.pick([True, True, True, False, None]),
                    "text",
                )
            elif type_draw < 0.82:
                self._add(
                    ASSIGNMENTS,
                    ticket_id,
                    self.pick([1, 1, 2, 2, 3, 4, 5, 6, 77]),
                    event_time,
                )
            else:
                instance_id = self.pick([1, self.chance.randint(0, 3 + count // 4)])
                self._add(
                    SLA_EVENTS,
                    ticket_id,
                    self.pick(_METRICS),
                    instance_id,
                    event_time,
                    self.pick([1, 1, 1, 2, 2, 9, None]),
                )

    def _add_withdrawn_clocks(self, ticket_id: int) -> None:
        """Add SLA clocks that have a target until a late-arriving row shows that their priority had been cleared."""
        prioritized_at, cleared_at = _BOUNDARY_TIMESTAMPS[:2]
        self.tables[HISTORY].append(
            (ticket_id, "priority", "low", prioritized_at, None, prioritized_at)
        )
        self.tables[HISTORY].append(
            (ticket_id, "priority", None, cleared_at, None, EXTRACT_TIME)
        )
        self.tables[SLA_EVENTS] += [
            (ticket_id, metric, 1, cleared_at, 1, cleared_at) for metric in _METRICS
        ]

    def _add_timers(self) -> None:
        """Add time entries near history rows, so that they overlap, are adjacent and span solve events."""
        for entry_id, (ticket_id, _, _, event_time, user_id, _) in enumerate(
            self.tables[HISTORY][:900]
        ):
            started_at = event_time - timedelta(seconds=self.pick(_TIME_STEPS_SECONDS))
            seconds = self.pick([*_TIME_STEPS_SECONDS, None, -5])
            time_entry = (
                entry_id,
                ticket_id,
                user_id,
                "9",
                self.pick(["reply", None]),
                started_at,
                seconds,
                event_time,
            )
            self.tables[TIME_ENTRIES] += [time_entry] * self.pick([1] * 9 + [2])

    def _add_event_log(self) -> None:
        """Add events on or near the hour, so that countdowns expire as pauses start. One user has a third of them."""
        event_types = [
            "signup",
            "purchase",
            "error",
            "error",
            "click",
            "view",
            "Error",
            None,
        ]
        values = [0.99, 1.0, 1.5, 2.5, 3.0, 5.49, 1000.0, 1000.5, float("nan"), None]
        for _ in range(2400):
            user_id = self.pick([HOT_TICKET_ID] * 20 + [None, *range(2, 40)])
            hours = self.chance.randrange(200)
            microseconds = self.pick([0, 0, 0, 1, -1, 500_000])
            event_time = at("2024-01-07") + timedelta(
                hours=hours, microseconds=microseconds
            )
            event = (
                self.pick([event_time] * 30 + [None]),
                user_id,
                self.pick(event_types),
                self.pick(values),
            )
            self.tables[EVENT_LOG] += [event] * self.pick([1] * 9 + [2])

    def _add_message(self, message_id: int, ticket_count: int) -> None:
        created_at = self.pick(
            ["2024-02-01T09:30:00Z"] * 5
            + ["2023-02-29T00:00:00Z", "2024-02-01", 5, None]
        )
        body = {
            "created_at": created_at,
            "requester_id": self.pick([6, 6, -7, None, "6", 1.5]),
            "subject": 'é\n"x"',
        }
        payload = self.pick(
            [json.dumps(body)] * 6 + [json.dumps(body)[:-1], "[]", "", None]
        )
        ticket_id = self.pick([None, *range(ticket_count - 15, ticket_count + 5)])
        op = self.pick(["upsert", "upsert", "upsert", "delete", "DELETE", None])
        self.tables[FEED] += [
            (message_id, ticket_id, op, payload, self.pick(_BOUNDARY_TIMESTAMPS))
        ] * self.pick([1, 1, 2])

    def _add(self, table: str, *row: object) -> None:
        event_time = next(value for value in row if isinstance(value, datetime))
        self.tables[table] += [(*row, self._synced(event_time))] * self.pick(
            [1] * 9 + [3]
        )
        if table != COMMENTS and self.chance.random() < 0.05:
            self.tables[table].append((*row, self._synced(event_time)))

    def _synced(self, event_time: datetime) -> datetime:
        return min(
            event_time
            + timedelta(seconds=self.pick([0] * 30 + [86400, 86401, 100 * 86400])),
            EXTRACT_TIME,
        )
