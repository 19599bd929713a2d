"""Sources and sinks: incoming files, the table store and JSON documents."""
