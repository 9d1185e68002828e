"""Readers: lake tables, raw API responses, keyed REST requests and JDBC."""
