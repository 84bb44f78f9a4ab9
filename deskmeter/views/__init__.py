"""Non-materialized Spark SQL views for the outputs, and SQL functions for the time rules.

A view cannot detect hot keys before it runs. To limit skew, order-dependent steps partition by ticket and hour, and
get cross-hour state from a window over one summary row per hour, so no window partition holds all rows of a ticket.
"""
