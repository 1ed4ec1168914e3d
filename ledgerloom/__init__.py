"""ledgerloom: a Spark-native daily warehouse for payment transactions.

The package stages payment status logs and exchange rates, validates and
quarantines bad rows, loads dimensions and facts incrementally with
deterministic keys and constraint checks, and publishes a daily per-currency
mart valued in a reporting currency.  All data work is expressed with the
DataFrame API so that Catalyst and adaptive execution plan it.

Layout:

- ``functions``: column expressions (run windows, surrogate keys, exact
  decimals, text normal forms, CSV field parsing).
- ``sources``: readers for the warehouse tables, CSV line files and JDBC.
- ``operators``: relational building blocks (append-only-new, size-checked
  broadcast, constraint checks).
- ``plans``: the warehouse loads, the mart and the analytic and audit jobs.
- ``sinks``: day-partitioned writes and safe day publishing.
- ``streaming``: Structured Streaming versions of staging and daily counts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
