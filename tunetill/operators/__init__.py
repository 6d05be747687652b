"""Skew-resistant DataFrame operators that keep tasks balanced on data with hot keys."""
