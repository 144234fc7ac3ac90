"""Reading tables and log files, writing text, and shared scratch folders."""
