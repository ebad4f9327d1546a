"""Historical state reconstructed from extracts, record versions and events."""
