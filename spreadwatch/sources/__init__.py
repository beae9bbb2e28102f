"""Sources and sinks: stored tables, captured replies, the NDJSON landing zone."""
