"""Test data builders and comparison helpers. All people, numbers and files are synthetic."""
