"""Sources and sinks: input tables, the daily delivery envelope and stored panels."""
