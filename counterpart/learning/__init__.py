"""Models trained on comparison results to prioritize differences, find their root causes and link records."""
