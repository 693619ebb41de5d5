"""Risk and churn models: training, persistence, scoring and explanation."""
