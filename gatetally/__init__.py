"""Login-event publishing, decoding, counting and auditing on Apache Spark."""

__version__ = "0.1.0"
