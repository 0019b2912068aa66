"""Models fitted to telemetry: ratings, predictions and account segmentation."""
