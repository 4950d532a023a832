"""Train Spark ML models on manual labels to predict semantic types, including types that no rule detects."""
