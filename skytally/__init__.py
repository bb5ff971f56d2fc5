"""Collect, analyse, stream and forecast aircraft observations on Apache Spark."""

__version__ = "0.1.0"
