"""Sources and sinks: input tables, stored tables, CSV files, message topics and the run log."""
