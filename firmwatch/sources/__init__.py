"""Schemas and readers for the ten source files of a monthly delivery."""
