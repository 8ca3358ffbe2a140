"""Incremental table updates that apply new loads and write only changed data."""
