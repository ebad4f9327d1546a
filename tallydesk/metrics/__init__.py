"""The metrics layer: each business metric is defined once and can be queried for any slice."""
