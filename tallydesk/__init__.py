"""Support, customer-health and revenue analytics for a B2B support desk, on Spark."""

__version__ = "0.1.0"
