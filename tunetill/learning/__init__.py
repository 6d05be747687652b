"""Models trained on plays and orders."""
