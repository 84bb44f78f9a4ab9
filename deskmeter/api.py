"""Public API for all reports and jobs. Each is called as `report(spark, source, ...)` and returns a DataFrame."""

from deskmeter.jobs.backfill import wait_times_backfill
from deskmeter.jobs.compaction import history_compaction
from deskmeter.jobs.feed import ticket_feed_load, ticket_feed_merge
from deskmeter.jobs.live_readings import live_metric_views
from deskmeter.jobs.publish import publish_all_metrics, warehouse_views
from deskmeter.jobs.refresh import sla_targets_refresh, ticket_metrics_refresh
from deskmeter.jobs.store_load import ticket_store_load
from deskmeter.jobs.validation import source_validation
from deskmeter.models.breach_factors import sla_breach_drivers
from deskmeter.models.forecast import ticket_volume_forecast
from deskmeter.models.risks import reopen_risk, reply_breach_risk
from deskmeter.models.segments import lifecycle_segments
from deskmeter.models.staffing import staffing_needs
from deskmeter.models.triage import group_routing, resolution_time_estimate
from deskmeter.plans.customers.contacts import followup_chains, repeat_contacts
from deskmeter.plans.customers.conversations import (
    next_reply_business_minutes,
    next_reply_times,
)
from deskmeter.plans.customers.organizations import (
    organization_service_report,
    organization_waiting_spans,
)
from deskmeter.plans.lifecycle.allowances import backlog_burn_down
from deskmeter.plans.lifecycle.backlog import backlog_aging, daily_backlog
from deskmeter.plans.lifecycle.flow import (
    expected_time_to_solve,
    reopen_cycles,
    status_paths,
    status_transitions,
)
from deskmeter.plans.lifecycle.states import (
    field_validity_intervals,
    state_at_comment,
    ticket_state_as_of,
)
from deskmeter.plans.metrics.durations import (
    first_assignment_time,
    first_resolution_multi,
    first_resolution_single,
    full_resolution_multi,
    full_resolution_single,
    reply_time_multi,
    reply_time_single,
)
from deskmeter.plans.metrics.rollup import (
    ticket_metrics_multi,
    ticket_metrics_single,
    ticket_milestones,
)
from deskmeter.plans.metrics.waits import wait_times_multi, wait_times_single
from deskmeter.plans.reports.distributions import (
    resolution_percentiles,
    resolution_survival,
    slowest_tickets,
)
from deskmeter.plans.reports.sketches import (
    approx_active_tickets,
    approx_busiest_keys,
    approx_status_percentiles,
)
from deskmeter.plans.reports.trends import reply_time_trend, ticket_surge_days
from deskmeter.plans.schedules.audits import (
    resolution_business_periods,
    schedule_before_event,
    schedule_mode_drift,
    schedule_race_audit,
)
from deskmeter.plans.schedules.local_time import (
    arrival_coverage,
    resolution_local_hours,
)
from deskmeter.plans.schedules.shifts import overlapping_shift_minutes
from deskmeter.plans.schedules.slices import (
    schedule_validity_intervals,
    status_schedule_slices,
    status_weekly_minutes,
)
from deskmeter.plans.sla.breaches import (
    sla_breach_times,
    sla_dropped_clocks,
    sla_response_time_targets,
)
from deskmeter.plans.sla.clocks import (
    sla_clock_starts,
    sla_metric_by_ticket,
    sla_targets_as_applied,
)
from deskmeter.plans.sla.due_times import sla_deadline_drift, sla_due_times_precise
from deskmeter.plans.sla.effort import sla_clock_effort
from deskmeter.plans.sla.event_logs import event_log_deadlines
from deskmeter.plans.sla.horizons import sla_business_intervals
from deskmeter.plans.sla.ledger import sla_time_left
from deskmeter.plans.sla.outcomes import (
    sla_at_risk_queue,
    sla_attainment_weekly,
    sla_breach_attribution,
    sla_outcomes,
)
from deskmeter.plans.sla.pauses import sla_pause_sessions, sla_pause_totals
from deskmeter.plans.sla.policy_edits import policy_edit_priorities
from deskmeter.plans.sla.target_reviews import (
    sla_priority_changes,
    sla_target_calibration,
)
from deskmeter.plans.teams.agents import (
    agent_peak_load,
    agent_scorecard,
    agent_work_sessions,
    review_sample,
)
from deskmeter.plans.teams.groups import group_dwell_times, group_transfers
from deskmeter.plans.teams.handling import ticket_handling_time
from deskmeter.plans.teams.handoffs import handoff_rank, handoff_teams
from deskmeter.streaming.history import (
    stream_history_ingest,
    stream_hourly_status_counts,
    stream_ticket_state,
)
from deskmeter.streaming.metrics import stream_ticket_metrics
from deskmeter.streaming.replies import stream_first_reply, stream_reply_breach_alerts
from deskmeter.streaming.statuses import stream_reopen_alerts, stream_wait_times
from deskmeter.streaming.storms import stream_update_storms
from deskmeter.streaming.targets import stream_sla_targets

__all__ = [
    "agent_peak_load",
    "agent_scorecard",
    "agent_work_sessions",
    "approx_active_tickets",
    "approx_busiest_keys",
    "approx_status_percentiles",
    "arrival_coverage",
    "backlog_aging",
    "backlog_burn_down",
    "daily_backlog",
    "event_log_deadlines",
    "expected_time_to_solve",
    "field_validity_intervals",
    "first_assignment_time",
    "first_resolution_multi",
    "first_resolution_single",
    "followup_chains",
    "full_resolution_multi",
    "full_resolution_single",
    "group_dwell_times",
    "group_routing",
    "group_transfers",
    "handoff_rank",
    "handoff_teams",
    "history_compaction",
    "lifecycle_segments",
    "live_metric_views",
    "next_reply_business_minutes",
    "next_reply_times",
    "organization_service_report",
    "organization_waiting_spans",
    "overlapping_shift_minutes",
    "policy_edit_priorities",
    "publish_all_metrics",
    "reopen_cycles",
    "reopen_risk",
    "repeat_contacts",
    "reply_breach_risk",
    "reply_time_multi",
    "reply_time_single",
    "reply_time_trend",
    "resolution_business_periods",
    "resolution_local_hours",
    "resolution_percentiles",
    "resolution_survival",
    "resolution_time_estimate",
    "review_sample",
    "schedule_before_event",
    "schedule_mode_drift",
    "schedule_race_audit",
    "schedule_validity_intervals",
    "sla_at_risk_queue",
    "sla_attainment_weekly",
    "sla_breach_attribution",
    "sla_breach_drivers",
    "sla_breach_times",
    "sla_business_intervals",
    "sla_clock_effort",
    "sla_clock_starts",
    "sla_deadline_drift",
    "sla_dropped_clocks",
    "sla_due_times_precise",
    "sla_metric_by_ticket",
    "sla_outcomes",
    "sla_pause_sessions",
    "sla_pause_totals",
    "sla_priority_changes",
    "sla_response_time_targets",
    "sla_target_calibration",
    "sla_targets_as_applied",
    "sla_targets_refresh",
    "sla_time_left",
    "slowest_tickets",
    "source_validation",
    "staffing_needs",
    "state_at_comment",
    "status_paths",
    "status_schedule_slices",
    "status_transitions",
    "status_weekly_minutes",
    "stream_first_reply",
    "stream_history_ingest",
    "stream_hourly_status_counts",
    "stream_reopen_alerts",
    "stream_reply_breach_alerts",
    "stream_sla_targets",
    "stream_ticket_metrics",
    "stream_ticket_state",
    "stream_update_storms",
    "stream_wait_times",
    "ticket_feed_load",
    "ticket_feed_merge",
    "ticket_handling_time",
    "ticket_metrics_multi",
    "ticket_metrics_refresh",
    "ticket_metrics_single",
    "ticket_milestones",
    "ticket_state_as_of",
    "ticket_store_load",
    "ticket_surge_days",
    "ticket_volume_forecast",
    "wait_times_backfill",
    "wait_times_multi",
    "wait_times_single",
    "warehouse_views",
]
