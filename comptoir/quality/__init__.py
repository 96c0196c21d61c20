"""Data quality checks. Failures are reported as rows; they never modify a model or fail a build."""
