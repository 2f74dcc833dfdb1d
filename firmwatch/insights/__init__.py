"""Analytical views over the report and registers for investigating alerts."""
