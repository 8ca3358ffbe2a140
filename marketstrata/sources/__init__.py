"""Source declarations and CSV ingestion into the raw layer."""
