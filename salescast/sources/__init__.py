"""Table readers, file readers and sinks."""
