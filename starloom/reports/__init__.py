"""Sales and healthcare reports computed from the source tables."""
