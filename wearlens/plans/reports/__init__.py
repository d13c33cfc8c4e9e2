"""Jobs that build report sections and dashboard tables from the artifacts of past runs."""
