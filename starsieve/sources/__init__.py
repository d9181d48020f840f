"""Sources and sinks: catalogue tables, CSV exports and keyed output tables."""
