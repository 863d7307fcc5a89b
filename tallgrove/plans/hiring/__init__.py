"""Hiring jobs: file ingestion, monthly champion model selection and candidate decisions."""
