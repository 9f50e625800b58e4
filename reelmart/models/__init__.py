"""Genre, rating and revenue models, with training and inference on Spark."""
