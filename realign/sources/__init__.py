"""Table schemas, readers, item codecs and sinks."""
