"""Subscriber usage analytics: summaries, daily totals, reports and traffic profiles."""
