"""Sources and sinks: table readers, file scans, annotation parsers and stores."""
