"""Water potability jobs: model tuning on lab samples and inference on sensor requests."""
