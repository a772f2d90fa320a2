"""Sources and sinks: delivered tables, CSV landing files, named tables."""
