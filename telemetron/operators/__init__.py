"""DataFrame -> DataFrame operators over metric updates, event logs and documents."""
