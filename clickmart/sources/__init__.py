"""Readers for raw tables and for the hourly feed archives."""
