"""Models trained on raw events. Each job writes its model and metrics to a new directory."""
