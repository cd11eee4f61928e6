"""Sources and sinks: input tables, CSV exports, message topics and job output tables."""
