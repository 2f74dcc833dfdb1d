"""Supervision of securities firms on Spark: register histories and monthly trigger reports."""
