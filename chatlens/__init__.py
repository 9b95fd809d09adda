"""Language and sentiment labels for chat messages, on Spark tables and streams."""

__version__ = "0.2.0"
