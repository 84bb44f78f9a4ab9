"""Business schedule reports: the intervals underlying the metrics, audits, and DST-aware local time."""
