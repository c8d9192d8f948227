"""Input readers and output writers for any Hadoop-compatible file system."""
