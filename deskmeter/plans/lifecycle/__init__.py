"""Ticket lifecycle plans: historical state, backlog and status flow."""
