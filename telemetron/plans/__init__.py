"""Jobs: each reads the telemetry tables of one folder and runs one report end to end."""
