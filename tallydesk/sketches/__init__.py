"""Bounded-size sketches for non-additive metrics: percentiles and distinct counts."""
