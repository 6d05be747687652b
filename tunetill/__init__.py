"""Spark jobs that turn raw music and retail deliveries into tables, reports and models."""

__version__ = "0.1.0"
