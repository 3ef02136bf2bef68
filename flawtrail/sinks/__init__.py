"""Export file writers and the output folder that publishes each run atomically."""
