"""Sources and sinks: review tables, JSON-lines folders and feeds, file
streams, and the text output of rankings."""
