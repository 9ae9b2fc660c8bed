"""Fraud detection rules and alert reporting."""
