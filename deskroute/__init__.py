"""Task triage on Spark: clean and explore tasks, predict their labels and route them to agents."""

__version__ = "0.1.0"
