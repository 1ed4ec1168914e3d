"""sinks of ledgerloom."""
