"""Maintain a catalogue of university courses from captured listing pages using Apache Spark."""
