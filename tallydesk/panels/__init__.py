"""The three company-scoped reports, computed for a single request or a batch of requests."""
