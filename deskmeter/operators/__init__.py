"""Generic DataFrame operators for keys, time and business hours, with no ticket-specific logic."""
