"""Statistical and machine learning models trained on feed data."""
