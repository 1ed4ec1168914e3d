"""operators of ledgerloom."""
