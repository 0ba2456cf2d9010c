"""I/O for deliveries, label files, stored tables, saved models and scratch space."""
