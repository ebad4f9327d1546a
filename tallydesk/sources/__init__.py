"""Read source tables and CSV exports, and write output tables."""
