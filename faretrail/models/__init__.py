"""Models trained on traffic data. Feature engineering and fitting run in Spark; only parameters are collected."""
