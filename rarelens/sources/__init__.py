"""Sources and sinks: input files, ingested tables, reports and saved models."""
