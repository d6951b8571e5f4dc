"""Feature engineering, training, persistence and scoring for the anomaly model."""
