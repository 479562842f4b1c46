"""Sources and sinks: the trip tables, CSV decoding and encoding, text output."""
