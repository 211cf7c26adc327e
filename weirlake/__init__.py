"""Ingest logs of create, update and delete events into data lake tables with Apache Spark."""

__version__ = "0.1.0"
