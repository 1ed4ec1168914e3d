"""Declared tables of the warehouse: columns, keys, widths and layout.

Types follow the warehouse DDL: integers are 64-bit, timestamps carry no zone,
rates are ``decimal(5,3)`` and mart measures ``decimal(16,2)`` and
``decimal(10,2)``.  Text widths count UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
RATE = T.DecimalType(5, 3)
AMOUNT_TOTAL = T.DecimalType(16, 2)
AVG_PER_ACCOUNT = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns plus the rules the warehouse enforces on it.

    ``day_of`` names the timestamp whose date is stored as partition column ``day``.
    """

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    day_of: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{n}` {t.simpleString()}" for n, t in self.columns)


AUDIT = (("load_dt", TS), ("load_src", TEXT))

# The nine fields of a payment status row, in extract (source) order.
STATUS_COLUMNS = (
    ("operation_id", TEXT),
    ("account_number_from", BIGINT),
    ("account_number_to", BIGINT),
    ("currency_code", BIGINT),
    ("country", TEXT),
    ("status", TEXT),
    ("transaction_type", TEXT),
    ("amount", BIGINT),
    ("transaction_dt", TS),
)
STATUS_FIELDS = tuple(n for n, _ in STATUS_COLUMNS)

STATUS_LOG = TableSpec(
    "payment_status_log", STATUS_COLUMNS,
    key=("transaction_dt", "operation_id", "account_number_from", "account_number_to"),
    not_null=STATUS_FIELDS,
    widths={"operation_id": 100, "country": 50, "status": 50, "transaction_type": 50},
    sort_by=("transaction_dt", "operation_id"))

STAGED_STATUS = TableSpec(
    "staged_status", STATUS_COLUMNS + (("day", DATE),),
    not_null=STATUS_FIELDS, partition_by=("day",), sort_by=("transaction_dt", "operation_id"))

EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    (("date_update", TS), ("currency_code", BIGINT), ("currency_code_with", BIGINT),
     ("currency_with_div", RATE)),
    key=("date_update", "currency_code", "currency_with_div"),
    sort_by=("date_update", "currency_code", "currency_with_div"))

ACCOUNTS = TableSpec(
    "wh_accounts", (("account_id", BIGINT), ("account_number", BIGINT)) + AUDIT,
    key=("account_id",), not_null=("account_id", "account_number", "load_dt", "load_src"),
    widths={"load_src": 20}, sort_by=("account_number",))

COUNTRIES = TableSpec(
    "wh_countries", (("country_id", BIGINT), ("country_name", TEXT)) + AUDIT,
    key=("country_id",), not_null=("country_id", "country_name", "load_dt", "load_src"),
    widths={"country_name": 30, "load_src": 20}, sort_by=("country_name",))

CURRENCIES = TableSpec(
    "wh_currencies", (("currency_id", BIGINT), ("currency_code", BIGINT)) + AUDIT,
    key=("currency_id",), not_null=("currency_id", "currency_code", "load_dt", "load_src"),
    widths={"load_src": 20}, sort_by=("currency_code",))

TRANS_TYPES = TableSpec(
    "wh_trans_types", (("trans_type_id", BIGINT), ("trans_type", TEXT)) + AUDIT,
    key=("trans_type_id",), not_null=("trans_type_id", "trans_type", "load_dt", "load_src"),
    widths={"trans_type": 30, "load_src": 20}, sort_by=("trans_type",))

OPERATIONS = TableSpec(
    "wh_operations",
    (("transaction_id", BIGINT), ("operation_id", TEXT), ("trans_type_id", BIGINT),
     ("trans_start_ts", TS)) + AUDIT,
    key=("transaction_id",),
    not_null=("transaction_id", "operation_id", "trans_type_id", "trans_start_ts", "load_dt",
              "load_src"),
    widths={"operation_id": 60, "load_src": 20}, sort_by=("operation_id",))

RATE_FACTS = TableSpec(
    "wh_rate_facts",
    (("id", BIGINT), ("currency_id", BIGINT), ("currency_id_with", BIGINT), ("update_dt", TS),
     ("currency_with_div", RATE)) + AUDIT,
    key=("id",),
    not_null=("id", "currency_id", "currency_id_with", "update_dt", "currency_with_div",
              "load_dt", "load_src"),
    widths={"load_src": 20}, partition_by=("day",), sort_by=("update_dt",), day_of="update_dt")

AMOUNT_STATUS = TableSpec(
    "wh_amount_status",
    (("id", BIGINT), ("transaction_id", BIGINT), ("account_from", BIGINT),
     ("account_to", BIGINT), ("currency_id", BIGINT), ("country_id", BIGINT),
     ("transaction_dt", TS), ("amount", BIGINT), ("transaction_status", TEXT)) + AUDIT,
    key=("id",),
    not_null=("id", "transaction_id", "account_from", "account_to", "currency_id", "country_id",
              "transaction_dt", "amount", "load_dt", "load_src"),
    widths={"transaction_status": 30, "load_src": 20}, partition_by=("day",),
    sort_by=("transaction_dt", "transaction_status"), day_of="transaction_dt")

METRICS = TableSpec(
    "metrics_live",
    (("date_update", DATE), ("currency_from", BIGINT), ("amount_total", AMOUNT_TOTAL),
     ("cnt_transactions", BIGINT), ("avg_transactions_per_account", AVG_PER_ACCOUNT),
     ("cnt_accounts_make_transactions", BIGINT)),
    key=("date_update", "currency_from"),
    not_null=("date_update", "currency_from", "amount_total", "cnt_transactions",
              "avg_transactions_per_account", "cnt_accounts_make_transactions"),
    partition_by=("date_update",), sort_by=("date_update", "currency_from"))

PUBLICATIONS = TableSpec(
    "mart_publications",
    (("publication_id", BIGINT), ("date_update", DATE), ("folder", TEXT), ("published_at", TS)),
    key=("publication_id",), sort_by=("publication_id",))

# The rows of every published version of a mart day; a version is named by its folder.
MART_VERSIONS = TableSpec(
    "mart_version_rows", (("folder", TEXT),) + METRICS.columns[1:], key=("folder", "currency_from"), sort_by=("folder",))

WAREHOUSE_TABLES = (ACCOUNTS, COUNTRIES, CURRENCIES, TRANS_TYPES, OPERATIONS, RATE_FACTS,
                    AMOUNT_STATUS)

# What tells one member or fact from another; a load appends only those that are not there yet.
NATURAL_KEYS = {
    "wh_accounts": ("account_number",), "wh_countries": ("country_name",), "wh_currencies": ("currency_code",),
    "wh_trans_types": ("trans_type",), "wh_operations": ("operation_id",),
    "wh_rate_facts": ("currency_id", "currency_id_with", "update_dt"),
    "wh_amount_status": ("transaction_id", "account_from", "account_to", "currency_id", "transaction_status")}

STATUS_LINE_TABLE = TableSpec(
    "staged_status_lines", (("source_file", TEXT), ("line_no", BIGINT)) + STATUS_COLUMNS,
    key=("source_file", "line_no"), partition_by=("day",), sort_by=("source_file", "line_no"),
    day_of="transaction_dt")

RATE_LINE_TABLE = TableSpec(
    "staged_rates",
    (("source_file", TEXT), ("line_no", BIGINT), ("date_update", TS), ("currency_code", BIGINT),
     ("currency_code_with", BIGINT), ("currency_with_div", RATE)),
    key=("source_file", "line_no"))

REJECTS = TableSpec(
    "rejected_lines",
    (("source_file", TEXT), ("line_no", BIGINT), ("raw_line", TEXT), ("reason", TEXT)),
    key=("source_file", "line_no"))

FILE_REPORTS = TableSpec(
    "file_load_reports",
    (("source_file", TEXT), ("kind", TEXT), ("lines_read", BIGINT), ("lines_accepted", BIGINT),
     ("lines_rejected", BIGINT), ("first_reject_line", BIGINT)))

ALL_INPUTS = {spec.name: spec for spec in (STATUS_LOG, EXCHANGE_RATES, METRICS) + WAREHOUSE_TABLES}
