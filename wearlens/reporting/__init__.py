"""Compliance report and monitoring dashboard content, computed from model run artifacts."""
