"""sources of ledgerloom."""
