"""Ingest, transform and analyse a catalogue of code repositories on Spark."""

__version__ = "0.1.0"
