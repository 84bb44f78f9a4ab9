SELECT DISTINCT ticket_id, field_name, value, updated, user_id FROM ticket_field_history
