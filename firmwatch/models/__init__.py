"""Statistical and machine learning models for calibrating thresholds and prioritizing reviews."""
