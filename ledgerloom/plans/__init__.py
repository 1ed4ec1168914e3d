"""plans of ledgerloom."""
