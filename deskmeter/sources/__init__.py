"""Read the helpdesk tables, and store and publish results."""
