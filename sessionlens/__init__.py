"""Session analytics on search and event logs, built on Spark DataFrames."""
