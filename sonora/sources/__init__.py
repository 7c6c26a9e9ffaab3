"""Sources and sinks: table reads, zipped CSV extracts, CSV exports, table writes."""
