"""Model explanations as DataFrames: feature importance, Shapley values and partial dependence."""
