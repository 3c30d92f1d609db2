"""Dashboard metrics computed from stored order lines."""
