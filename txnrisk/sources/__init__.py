"""Reading tables, CSV uploads and topic messages, and writing to sinks."""
