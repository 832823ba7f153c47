"""Where data comes from and goes to: tables, topic messages and streams, sinks."""
