"""Customer experience reports: conversations, repeat contacts, cases and organizations."""
