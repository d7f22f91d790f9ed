"""Credit-risk features, default models and score evaluation on Apache Spark."""

__version__ = "0.1.0"
