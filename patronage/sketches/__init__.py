"""Approximate reports with documented error bounds, built from fixed-size, mergeable sketches over all rows."""
