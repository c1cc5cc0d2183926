"""Sources and sinks: typed table scans, incremental loading, layer writes and publishing."""
