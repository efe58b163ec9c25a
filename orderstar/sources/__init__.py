"""Sources and sinks: raw order tables, pipe-delimited order files, the warehouse store."""
