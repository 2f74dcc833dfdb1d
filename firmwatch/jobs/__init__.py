"""Warehouse batch jobs: staging, history tables, the report and maintenance."""
