"""Jobs that load, prepare, profile and split sensor readings."""
