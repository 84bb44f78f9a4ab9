"""Constants and enums of the helpdesk data model. All values are matched exactly and are case-sensitive."""

from datetime import datetime
from enum import StrEnum

# Ticket statuses, in lifecycle order.
UNSOLVED_STATUSES = ("new", "open", "pending", "hold")
FINISHED_STATUSES = ("solved", "closed")
STATUSES = UNSOLVED_STATUSES + FINISHED_STATUSES

# Statuses that count toward each wait metric. Time on hold counts toward two of them.
WAIT_STATUSES = {
    "agent_wait": ("pending",),
    "requester_wait": ("new", "open", "hold"),
    "on_hold": ("hold",),
}

# The history fields that make up a ticket's state.
STATE_FIELDS = ("status", "priority", "group_id", "assignee_id")

# Account roles.
STAFF_ROLES = ("agent", "admin")
CUSTOMER_ROLE = "end-user"

# SLA metrics.
FIRST_REPLY = "first_reply_time"
NEXT_REPLY = "next_reply_time"
AGENT_WORK = "agent_work_time"
REQUESTER_WAIT = "requester_wait_time"
PERIODIC_UPDATE = "periodic_update_time"
REPLY_METRICS = (FIRST_REPLY, NEXT_REPLY)

# Report labels for missing values and subtotals.
NONE_LABEL = "(none)"
ALL_LABEL = "(all)"

# Sentinel end timestamp for open-ended versions and pauses.
END_OF_TIME = datetime(2999, 12, 31, 23, 59, 59)


class ScheduleMode(StrEnum):
    """Selects which of a ticket's business schedules are used to compute its durations."""

    MULTIPLE = "multiple"
    SINGLE = "single"


class OverlapRule(StrEnum):
    """How to handle minutes where a schedule's shifts overlap: raise an error, count once per shift, or count once."""

    REFUSE = "refuse"
    SUM = "sum"
    MERGE = "merge"
