"""Data quality: generic checks, raw layer audits, and the quality gate for the models."""
