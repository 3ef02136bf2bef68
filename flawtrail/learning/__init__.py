"""Models trained on commits, analyst labels and module descriptions."""
