"""Feature preprocessing, and training, tuning, calibration, scoring and comparison of binary classifiers."""
