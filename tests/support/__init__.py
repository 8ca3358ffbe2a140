"""Test data builders and naive reference implementations used to verify the library."""
