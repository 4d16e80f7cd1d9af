"""Models trained on alarms and stored results."""
