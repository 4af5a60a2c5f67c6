"""Subscriber billing: hourly bills, statements, spend analysis and revenue assurance."""
