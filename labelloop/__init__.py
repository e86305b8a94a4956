"""Spark jobs for sentiment classification of short posts with active learning."""

__version__ = "0.1.0"
