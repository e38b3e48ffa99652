"""Sources and sinks: declared raw schemas, readers, CSV hand-off and table publishing."""
