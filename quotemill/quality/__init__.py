"""Data quality checks for the raw responses, the topic and the stored history."""
