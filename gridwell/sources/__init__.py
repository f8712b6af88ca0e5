"""Sources and sinks: stored tables, landing files and relational databases."""
