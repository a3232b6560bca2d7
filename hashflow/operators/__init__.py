"""Relational operators over landed lines, statuses, hashtags, lines and boards."""
