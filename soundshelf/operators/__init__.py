"""Reusable operators that take and return DataFrames, without accessing any job's directories."""
