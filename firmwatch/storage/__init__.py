"""Table storage: per-application scratch space and the published warehouse."""
