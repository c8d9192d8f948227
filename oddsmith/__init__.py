"""Credit scorecards on Spark: from raw mortgage files to a monitored, calibrated scorecard."""

__version__ = "0.1.0"
