"""Models trained on historical fleet data."""
