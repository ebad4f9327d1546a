"""Standard reports for the support, success, product and revenue teams.

Every report takes a session and a folder. If the folder contains source tables, Catalyst computes
only what the report needs. If it contains a built warehouse, the report reads the published tables.
"""
