"""Readers and writers for the star tables, carrier CSV files and the dashboard extract."""
