"""Data sources and sinks: input tables, topics, log files, stored tables and the serving table."""
