"""Multi-step jobs composed from operators: scoring, reports and the training stages."""
