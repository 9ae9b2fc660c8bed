"""Analytical queries on the warehouse tables for data stewards and investigators."""
