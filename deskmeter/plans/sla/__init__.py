"""SLA clocks: targets, pauses, breach times and outcomes."""
