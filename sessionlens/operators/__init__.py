"""DataFrame-to-DataFrame operators: sessionization, statistics, grouping, ordered scans and checks."""
