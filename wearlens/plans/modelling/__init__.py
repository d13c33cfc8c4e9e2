"""Jobs that train, apply, inspect and explain forest models for failure prediction."""
