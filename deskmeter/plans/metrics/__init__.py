"""Per-ticket metrics: reply, resolution and wait times, and the table that combines them."""
