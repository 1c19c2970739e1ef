"""Model training and inference on the event history."""
