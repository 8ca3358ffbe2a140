"""Data quality checks: raw layer profiling, validations and data tests."""
