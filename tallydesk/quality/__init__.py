"""Warehouse data tests, source audits and PII-masked exports."""
