"""functions of ledgerloom."""
