"""Experiment tracking jobs for training runs and stored tree models."""
