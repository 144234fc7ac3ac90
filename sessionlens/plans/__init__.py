"""Ready-made queries of (spark, data folder) and the file-to-file batch jobs."""
