"""Small, immutable fitted model objects. Their size depends on the scorecard design, not on data volume."""
