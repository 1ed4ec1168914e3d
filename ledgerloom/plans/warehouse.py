"""The seven incremental warehouse loads of one daily run.

Each load reads the run's closed window of staged status rows (or rates),
derives candidate members, keeps only those absent from its target by natural
key (so a rerun adds nothing), assigns a deterministic surrogate key and stamps
lineage.  Each returns a :class:`Batch`: the new rows plus the rules they must
satisfy before they may be appended.

Order matters: the four dimensions first, then operations (which needs the
types), then the rate and status facts (which need every dimension).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.windows import RunWindow, as_timestamp
from ledgerloom.operators.checks import enforce
from ledgerloom.operators.identity import separate_ids
from ledgerloom.operators.relational import absent_from, with_audit
from ledgerloom.sources.tables import Tables

DEFAULT_DAY = dt.date(2025, 3, 5)
DEFAULT_LOAD_TS = dt.datetime(2025, 6, 1)
DEFAULT_LOAD_SRC = "pg-extract"

FACT_KEY = schemas.NATURAL_KEYS["wh_amount_status"]
RATE_KEY = schemas.NATURAL_KEYS["wh_rate_facts"]
LOAD_SRC_WIDTH = 20


@dataclass(frozen=True)
class Audit:
    """Lineage stamped on every loaded row; the load time is a parameter."""

    load_ts: dt.datetime = DEFAULT_LOAD_TS
    load_src: str = DEFAULT_LOAD_SRC

    def __post_init__(self):
        if len(self.load_src.encode()) > LOAD_SRC_WIDTH:
            raise ValueError(f"load source {self.load_src!r} is over {LOAD_SRC_WIDTH} bytes wide")


@dataclass
class Batch:
    """Rows that ``target`` lacks, and the rules they must pass before appending."""

    spec: schemas.TableSpec
    rows: DataFrame
    target: DataFrame
    rules: dict = field(default_factory=dict)

    def checked(self) -> DataFrame:
        return enforce(self.spec.name, separate_ids(self.rows, self.target, self.spec), **self.rules)


def positive(col: str):
    return F.col(col) > 0


def both_accounts_valid():
    return positive("account_number_from") & positive("account_number_to")


def window_rows(staging: DataFrame, window: RunWindow) -> DataFrame:
    return staging.filter(window.closed("transaction_dt"))


# -- dimensions -------------------------------------------------------------------------------

def dim_accounts(staging: DataFrame, accounts: DataFrame, window: RunWindow,
                 audit: Audit = Audit()) -> Batch:
    """Valid account numbers on either side of the window's rows, each side alone."""
    numbers = (window_rows(staging, window)
               .select(F.explode(F.array("account_number_from", "account_number_to"))
                       .alias("account_number"))
               .filter(positive("account_number"))
               .distinct())
    new = absent_from(numbers, accounts, ["account_number"])
    rows = with_audit(new.select(surrogate_key("account_number").alias("account_id"),
                                 "account_number"), audit.load_ts, audit.load_src)
    return Batch(schemas.ACCOUNTS, rows, accounts, {"key": ("account_id",)})


def _named_dimension(staging: DataFrame, target: DataFrame, window: RunWindow, audit: Audit,
                     source_col: str, name_col: str, id_col: str, spec) -> Batch:
    names = window_rows(staging, window).select(F.col(source_col).alias(name_col)).distinct()
    new = absent_from(names, target, [name_col])
    rows = with_audit(new.select(surrogate_key(name_col).alias(id_col), name_col),
                      audit.load_ts, audit.load_src)
    return Batch(spec, rows, target, {"key": (id_col,), "not_null": (name_col,),
                                      "widths": {name_col: spec.widths[name_col]}})


def dim_countries(staging: DataFrame, countries: DataFrame, window: RunWindow,
                  audit: Audit = Audit()) -> Batch:
    """Distinct country names of the window, compared exactly, never trimmed."""
    return _named_dimension(staging, countries, window, audit, "country", "country_name",
                            "country_id", schemas.COUNTRIES)


def dim_trans_types(staging: DataFrame, types: DataFrame, window: RunWindow,
                    audit: Audit = Audit()) -> Batch:
    """Distinct transaction types of the window, compared exactly."""
    return _named_dimension(staging, types, window, audit, "transaction_type", "trans_type",
                            "trans_type_id", schemas.TRANS_TYPES)


def dim_currencies(staging: DataFrame, rates: DataFrame, currencies: DataFrame,
                   window: RunWindow, audit: Audit = Audit()) -> Batch:
    """Codes of rates stamped exactly at the run's midnight plus codes of its status rows.

    A code first quoted at the next midnight is not added by this run; rates
    stamped later in the day do not introduce codes at all.
    """
    at_midnight = rates.filter(window.at_since("date_update"))
    codes = (at_midnight.select(F.explode(F.array("currency_code", "currency_code_with"))
                                .alias("currency_code"))
             .unionByName(window_rows(staging, window).select("currency_code"))
             .distinct())
    new = absent_from(codes, currencies, ["currency_code"])
    rows = with_audit(new.select(surrogate_key("currency_code").alias("currency_id"),
                                 "currency_code"), audit.load_ts, audit.load_src)
    return Batch(schemas.CURRENCIES, rows, currencies, {"key": ("currency_id",), "not_null": ("currency_code",)})


def dim_operations(staging: DataFrame, types: DataFrame, operations: DataFrame,
                   window: RunWindow, audit: Audit = Audit()) -> Batch:
    """One row per new operation from its ``queued`` row; that row's time is the start.

    Two differing queued rows of one new operation share a key and reject the
    load; an operation already loaded keeps its first start time.
    """
    queued = (window_rows(staging, window)
              .filter((F.col("status") == "queued") & both_accounts_valid())
              .select("operation_id", "transaction_type", "transaction_dt")
              .distinct())
    typed = queued.join((types.select(F.col("trans_type").alias("transaction_type"),
                                                "trans_type_id")),
                        "transaction_type", "inner")
    new = absent_from(typed, operations, ["operation_id"])
    rows = with_audit(new.select(surrogate_key("operation_id").alias("transaction_id"),
                                 "operation_id", "trans_type_id",
                                 F.col("transaction_dt").alias("trans_start_ts")),
                      audit.load_ts, audit.load_src)
    return Batch(schemas.OPERATIONS, rows, operations,
                 {"key": ("transaction_id",), "conflict_key": ("operation_id",),
                  "widths": {"operation_id": 60}})


# -- facts ------------------------------------------------------------------------------------

def _currency_ids(currencies: DataFrame, code_alias: str, id_alias: str) -> DataFrame:
    return (currencies.select(F.col("currency_code").alias(code_alias),
                                        F.col("currency_id").alias(id_alias)))


def fact_rates(rates: DataFrame, currencies: DataFrame, rate_facts: DataFrame,
               window: RunWindow, audit: Audit = Audit()) -> Batch:
    """Distinct rates of the window with both codes resolved, keyed by pair and stamp.

    A stamp already loaded is kept whatever its rate, so later corrections are
    ignored; two new values for one stamp reject the load.
    """
    in_window = rates.filter(window.closed("date_update")).distinct()
    resolved = (in_window
                .join(_currency_ids(currencies, "currency_code", "currency_id"),
                      "currency_code", "inner")
                .join(_currency_ids(currencies, "currency_code_with", "currency_id_with"),
                      "currency_code_with", "inner")
                .select("currency_id", "currency_id_with",
                        F.col("date_update").alias("update_dt"), "currency_with_div"))
    new = absent_from(resolved, rate_facts, list(RATE_KEY))
    rows = with_audit(new.select(surrogate_key(*RATE_KEY).alias("id"), *RATE_KEY,
                                 "currency_with_div"), audit.load_ts, audit.load_src)
    return Batch(schemas.RATE_FACTS, rows, rate_facts,
                 {"key": ("id",), "conflict_key": RATE_KEY, "not_null": ("currency_with_div",)})


FACT_SOURCE_COLUMNS = ("operation_id", "account_number_from", "account_number_to",
                       "transaction_dt", "currency_code", "country", "status", "amount")


def fact_candidates(staging: DataFrame, window: RunWindow) -> DataFrame:
    """Distinct window rows (all columns but the type) with both accounts valid."""
    return (window_rows(staging, window).filter(both_accounts_valid())
            .select(*FACT_SOURCE_COLUMNS).distinct())


def resolve_fact_rows(candidates: DataFrame, operations: DataFrame, accounts: DataFrame,
                      currencies: DataFrame, countries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner lookups from natural values to surrogate ids; unresolved rows drop out.

    Columns of the candidates named in ``keep`` are passed on.

    Operations and accounts grow with the data, so their joins are left to the
    planner (shuffle joins, with adaptive skew splitting for the aggregator
    account); currencies and countries are small, which adaptive execution sees.
    """
    ops = operations.select("operation_id", "transaction_id")
    acc_from = accounts.select(F.col("account_number").alias("account_number_from"),
                               F.col("account_id").alias("account_from"))
    acc_to = accounts.select(F.col("account_number").alias("account_number_to"),
                             F.col("account_id").alias("account_to"))
    cur = _currency_ids(currencies, "currency_code", "currency_id")
    ctry = (countries.select(F.col("country_name").alias("country"), "country_id"))
    return (candidates
            .join(ops, "operation_id", "inner")
            .join(acc_from, "account_number_from", "inner")
            .join(acc_to, "account_number_to", "inner")
            .join(cur, "currency_code", "inner")
            .join(ctry, "country", "inner")
            .select("transaction_id", "account_from", "account_to", "currency_id", "country_id",
                    "transaction_dt", "amount", F.col("status").alias("transaction_status"), *keep))


def fact_status(staging: DataFrame, operations: DataFrame, accounts: DataFrame,
                currencies: DataFrame, countries: DataFrame, amount_status: DataFrame,
                window: RunWindow, audit: Audit = Audit()) -> Batch:
    """Distinct status rows of the window resolved to ids, keyed by the fact grain.

    The grain is (operation, both accounts, currency, status); time, amount and
    country are not part of it.  Keys already loaded are skipped on any day, so
    the anti-join against the target is never pruned by date.
    """
    resolved = resolve_fact_rows(fact_candidates(staging, window), operations, accounts,
                                 currencies, countries)
    new = absent_from(resolved, amount_status, FACT_KEY, null_safe=("transaction_status",))
    rows = with_audit(new.select(surrogate_key(*FACT_KEY).alias("id"), "transaction_id",
                                 "account_from", "account_to", "currency_id", "country_id",
                                 "transaction_dt", "amount", "transaction_status"),
                      audit.load_ts, audit.load_src)
    return Batch(schemas.AMOUNT_STATUS, rows, amount_status,
                 {"key": ("id",), "conflict_key": FACT_KEY, "not_null": ("amount",),
                  "widths": {"transaction_status": 30}})


# -- query entry points over a folder of tables -----------------------------------------------

def _params(day, load_ts, load_src) -> tuple[RunWindow, Audit]:
    return RunWindow.of(day), Audit(as_timestamp(load_ts), load_src)


def dim_accounts_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                      load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New account dimension rows of day ``day``; raises if the batch breaks a rule."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return dim_accounts(t.payment_status_log, t.wh_accounts, window, audit).checked()


def dim_countries_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                       load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New country dimension rows of day ``day``; raises on NULL or over-wide names."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return dim_countries(t.payment_status_log, t.wh_countries, window, audit).checked()


def dim_currencies_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                        load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New currency dimension rows of day ``day``."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return dim_currencies(t.payment_status_log, t.exchange_rates, t.wh_currencies, window,
                          audit).checked()


def dim_trans_types_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                         load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New transaction type dimension rows of day ``day``."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return dim_trans_types(t.payment_status_log, t.wh_trans_types, window, audit).checked()


def dim_operations_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                        load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New operation rows of day ``day``; raises on a repeated or over-wide operation."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return dim_operations(t.payment_status_log, t.wh_trans_types, t.wh_operations, window,
                          audit).checked()


def fact_rates_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                    load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New rate facts of day ``day``; raises on conflicting or NULL rates."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return fact_rates(t.exchange_rates, t.wh_currencies, t.wh_rate_facts, window,
                      audit).checked()


def fact_status_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                     load_ts=DEFAULT_LOAD_TS, load_src: str = DEFAULT_LOAD_SRC) -> DataFrame:
    """New status facts of day ``day``; raises on a repeated fact key or NULL amount."""
    t = Tables(spark, tables_dir)
    window, audit = _params(day, load_ts, load_src)
    return fact_status(t.payment_status_log, t.wh_operations, t.wh_accounts, t.wh_currencies,
                       t.wh_countries, t.wh_amount_status, window, audit).checked()


# -- reference SQL (DuckDB) for the default day, used to test the loads ------------------------

# The surrogate key in DuckDB: first 15 hex digits of MD5 over "<length>:<text>".
_KEY = "((('0x' || substr(md5(length({c}::VARCHAR)::VARCHAR || ':' || {c}::VARCHAR), 1, 16))::UBIGINT::HUGEINT + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT"
_WINDOW = ("transaction_dt BETWEEN TIMESTAMP '2025-03-05 00:00:00' "
           "AND TIMESTAMP '2025-03-06 00:00:00'")
_AUDIT = "TIMESTAMP '2025-06-01 00:00:00' AS load_dt, 'pg-extract' AS load_src"

NEW_ACCOUNTS_SQL = f"""
WITH n AS (
  SELECT account_number_from AS account_number FROM payment_status_log
  WHERE {_WINDOW} AND account_number_from > 0
  UNION
  SELECT account_number_to FROM payment_status_log
  WHERE {_WINDOW} AND account_number_to > 0)
SELECT {_KEY.format(c='account_number')} AS account_id, account_number, {_AUDIT}
FROM n WHERE NOT EXISTS (SELECT 1 FROM wh_accounts a WHERE a.account_number = n.account_number)
"""

NEW_COUNTRIES_SQL = f"""
WITH n AS (SELECT DISTINCT country AS country_name FROM payment_status_log WHERE {_WINDOW})
SELECT {_KEY.format(c='country_name')} AS country_id, country_name, {_AUDIT}
FROM n WHERE NOT EXISTS (SELECT 1 FROM wh_countries c WHERE c.country_name = n.country_name)
"""

NEW_TRANS_TYPES_SQL = f"""
WITH n AS (SELECT DISTINCT transaction_type AS trans_type FROM payment_status_log
           WHERE {_WINDOW})
SELECT {_KEY.format(c='trans_type')} AS trans_type_id, trans_type, {_AUDIT}
FROM n WHERE NOT EXISTS (SELECT 1 FROM wh_trans_types t WHERE t.trans_type = n.trans_type)
"""

NEW_CURRENCIES_SQL = f"""
WITH n AS (
  SELECT currency_code FROM exchange_rates WHERE date_update = TIMESTAMP '2025-03-05 00:00:00'
  UNION
  SELECT currency_code_with FROM exchange_rates
  WHERE date_update = TIMESTAMP '2025-03-05 00:00:00'
  UNION
  SELECT currency_code FROM payment_status_log WHERE {_WINDOW})
SELECT {_KEY.format(c='currency_code')} AS currency_id, currency_code, {_AUDIT}
FROM n WHERE NOT EXISTS (SELECT 1 FROM wh_currencies c WHERE c.currency_code = n.currency_code)
"""

NEW_OPERATIONS_SQL = f"""
WITH q AS (
  SELECT DISTINCT operation_id, transaction_type, transaction_dt FROM payment_status_log
  WHERE {_WINDOW} AND status = 'queued' AND account_number_from > 0 AND account_number_to > 0)
SELECT {_KEY.format(c='q.operation_id')} AS transaction_id, q.operation_id, t.trans_type_id,
       q.transaction_dt AS trans_start_ts, {_AUDIT}
FROM q JOIN wh_trans_types t ON t.trans_type = q.transaction_type
WHERE NOT EXISTS (SELECT 1 FROM wh_operations o WHERE o.operation_id = q.operation_id)
"""

_RATE_KEY = ("((('0x' || substr(md5(concat_ws('|', "
             "length(r.currency_id::VARCHAR)::VARCHAR || ':' || r.currency_id::VARCHAR, "
             "length(r.currency_id_with::VARCHAR)::VARCHAR || ':' || r.currency_id_with::VARCHAR, "
             "length(r.update_dt::VARCHAR)::VARCHAR || ':' || r.update_dt::VARCHAR)), 1, 16))"
             "::UBIGINT::HUGEINT + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT")

NEW_RATE_FACTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM exchange_rates
  WHERE date_update BETWEEN TIMESTAMP '2025-03-05 00:00:00' AND TIMESTAMP '2025-03-06 00:00:00'),
r AS (
  SELECT a.currency_id, b.currency_id AS currency_id_with, d.date_update AS update_dt,
         d.currency_with_div
  FROM d JOIN wh_currencies a ON a.currency_code = d.currency_code
         JOIN wh_currencies b ON b.currency_code = d.currency_code_with)
SELECT {_RATE_KEY} AS id, r.currency_id, r.currency_id_with, r.update_dt, r.currency_with_div,
       {_AUDIT}
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM wh_rate_facts f WHERE f.currency_id = r.currency_id
  AND f.currency_id_with = r.currency_id_with AND f.update_dt = r.update_dt)
"""


def _part(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'N' ELSE "
            f"length({c}::VARCHAR)::VARCHAR || ':' || {c}::VARCHAR END")
