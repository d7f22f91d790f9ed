"""Readers and writers for loan tables, incoming CSV files, reports and keyed tables."""
