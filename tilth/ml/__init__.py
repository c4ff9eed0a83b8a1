"""Features, models and metrics for yield prediction and crop recommendation."""
