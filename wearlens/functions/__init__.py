"""Column expressions for sensor physics, quality metrics, status labels, and CSV and JSON parsing."""
