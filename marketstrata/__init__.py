"""A layered marketplace warehouse on PySpark: raw, staging, core and BI, with data quality checks and analytics."""

__version__ = "0.1.0"
