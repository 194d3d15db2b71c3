"""Event-time soak analytics on Spark: keyed one-minute window counts over
out-of-order events, their checks, and the tools around a soak run."""

__version__ = "0.1.0"
