"""Diabetes risk jobs: patient data profiling, classifier training and model explainability."""
