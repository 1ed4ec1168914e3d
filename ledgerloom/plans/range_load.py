"""Load a range of days in one pass, with the result of loading them one by one.

Every candidate row is tagged with the runs that read it.  A run's load fails when it
would add a row that breaks a rule, or two versions of one key.  What an earlier run has
added is not new any more, so a failure can depend on the runs before it.  Only the
distinct patterns of runs that faulty keys occur in go to the driver, which settles the
runs in order; their number depends on the range, not on the rows.  Each key is then
added by its first sound run.  The number of Spark jobs is the same for any range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.windows import date_lit, days_between, is_midnight, range_closed, run_dates
from ledgerloom.operators.identity import separate_ids
from ledgerloom.operators.relational import absent_from, null_safe_on, union_all, with_audit
from ledgerloom.plans import warehouse as W
from ledgerloom.plans.backfill import tag_runs
from ledgerloom.sinks.catalog import Warehouse
from ledgerloom.sources.tables import Tables

DEFAULT_PLAN_FIRST = dt.date(2025, 3, 1)
DEFAULT_PLAN_LAST = dt.date(2025, 5, 15)


@dataclass
class RangeBatch:
    """New rows of one table, each with the run that adds it, and the runs that fail or are skipped."""

    rows: DataFrame
    failed: set[dt.date]
    skipped: set[dt.date]


def failing_runs(patterns: list[list[tuple[dt.date, bool]]], skipped: set[dt.date]) -> set[dt.date]:
    """Runs that fail, given the (run, faulty) pairs of each faulty key.

    A faulty key fails its run unless an earlier sound run has added the key.
    """
    failed: set[dt.date] = set()
    for run in sorted({run for pattern in patterns for run, faulty in pattern if faulty} - skipped):
        if any((run, True) in pattern and all(r >= run or r in failed or r in skipped for r, _ in pattern)
               for pattern in patterns):
            failed.add(run)
    return failed


def settle(wh: Warehouse, spec: schemas.TableSpec, candidates: DataFrame, target: DataFrame, key: tuple[str, ...],
           values: tuple[str, ...] = (), faulty: Column | None = None, skipped: set[dt.date] = frozenset(),
           null_safe: tuple[str, ...] = ()) -> RangeBatch:
    """Decide which run adds each key of ``candidates`` (key, values, run) that ``target`` lacks."""
    version = F.struct(*(values or key))
    broken = F.lit(False) if faulty is None else F.coalesce(faulty, F.lit(True))
    per_run = (candidates.groupBy(*key, "run")
               .agg(F.min(version).alias("version"), F.max(version).alias("other"), F.bool_or(broken).alias("broken"))
               .select(*key, "run", "version", (F.col("broken") | (F.col("version") != F.col("other"))).alias("faulty")))
    new = absent_from(per_run, target, key, null_safe)
    new = wh.persist(new, f"{spec.name}-candidates")
    # few keys are faulty, and the others need not be shuffled to find their runs
    doubtful = wh.persist(new.where("faulty").select(*key).distinct(), f"{spec.name}-faulty")
    patterns = (new.join(doubtful, null_safe_on(new, doubtful, key), "left_semi")
                .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("run", "faulty"))).alias("runs"))
                .select("runs").distinct())
    failed = failing_runs([[(r.run, r.faulty) for r in p.runs] for p in patterns.collect()], set(skipped))
    unsound = [date_lit(d) for d in sorted(failed | set(skipped))]
    sound = new.where(~F.col("run").isin(unsound)) if unsound else new
    first = sound.groupBy(*key).agg(F.min(F.struct("run", "version")).alias("first"))
    return RangeBatch(first.select(*key, "first.run", *[F.col("first.version")[v].alias(v) for v in values]),
                      failed, set(skipped))


def settle_range(wh: Warehouse, staging: DataFrame, rates: DataFrame, first, last,
                 audit: W.Audit = W.Audit()) -> dict[str, RangeBatch]:
    """The new rows and the failing runs of all seven tables; nothing is appended yet."""
    given = {spec.name: wh.table(spec) for spec in schemas.WAREHOUSE_TABLES}
    tagged = tag_runs(staging, first, last)
    valid = tagged.where(W.both_accounts_valid())
    done: dict[str, RangeBatch] = {}

    def finish(spec, batch: RangeBatch, id_col: str, id_parts: tuple[str, ...]) -> None:
        rows = with_audit(batch.rows.withColumn(id_col, surrogate_key(*id_parts)), audit.load_ts, audit.load_src)
        rows = separate_ids(wh.persist(rows.select(*spec.names, "run"), f"{spec.name}-range"), given[spec.name], spec,
                            lambda df: wh.persist(df, f"{spec.name}-range"))
        done[spec.name] = RangeBatch(rows, batch.failed, batch.skipped)

    def known(name: str, *cols: str) -> DataFrame:
        """Given and new members, with the first run that can look them up."""
        return (given[name].select(*cols, date_lit(first).alias("since"))
                .unionByName(done[name].rows.select(*cols, F.col("run").alias("since"))))

    def too_wide(col: str, width: int) -> Column:
        return F.octet_length(col) > width

    numbers = (tagged.select("run", F.explode(F.array("account_number_from", "account_number_to")).alias("account_number"))
               .where(W.positive("account_number")))
    finish(schemas.ACCOUNTS, settle(wh, schemas.ACCOUNTS, numbers, given["wh_accounts"], ("account_number",)),
           "account_id", ("account_number",))
    for spec, source, name, id_col in ((schemas.COUNTRIES, "country", "country_name", "country_id"),
                                       (schemas.TRANS_TYPES, "transaction_type", "trans_type", "trans_type_id")):
        names = tagged.select("run", F.col(source).alias(name))
        finish(spec, settle(wh, spec, names, given[spec.name], (name,), faulty=too_wide(name, spec.widths[name])),
               id_col, (name,))
    # a rate introduces its codes only at the midnight that opens a run
    quoted = (rates.where(is_midnight("date_update")).withColumn("run", F.to_date("date_update"))
              .where(F.col("run").between(date_lit(first), date_lit(last)))
              .select("run", F.explode(F.array("currency_code", "currency_code_with")).alias("currency_code")))
    codes = tagged.select("run", "currency_code").unionByName(quoted)
    finish(schemas.CURRENCIES, settle(wh, schemas.CURRENCIES, codes, given["wh_currencies"], ("currency_code",),
                                      faulty=F.col("currency_code").isNull()), "currency_id", ("currency_code",))

    skipped = set().union(*(batch.failed for batch in done.values()))
    types = known("wh_trans_types", "trans_type", "trans_type_id").drop("since")
    starts = (valid.where("status = 'queued'")
              .join(types.withColumnRenamed("trans_type", "transaction_type"), "transaction_type")
              .select("run", "operation_id", "trans_type_id", F.col("transaction_dt").alias("trans_start_ts")))
    finish(schemas.OPERATIONS, settle(wh, schemas.OPERATIONS, starts, given["wh_operations"], ("operation_id",),
                                      ("trans_type_id", "trans_start_ts"), too_wide("operation_id", 60), skipped),
           "transaction_id", ("operation_id",))

    skipped = skipped | done["wh_operations"].failed
    currencies = known("wh_currencies", "currency_code", "currency_id")
    paired = (rates.where(range_closed("date_update", first, last))
              .withColumn("run", F.explode(run_dates("date_update", first, last)))
              .join(currencies, "currency_code").where("since <= run").drop("since")
              .join(currencies.select(F.col("currency_code").alias("currency_code_with"),
                                      F.col("currency_id").alias("currency_id_with"), "since"), "currency_code_with")
              .where("since <= run").withColumnRenamed("date_update", "update_dt"))
    finish(schemas.RATE_FACTS, settle(wh, schemas.RATE_FACTS, paired, given["wh_rate_facts"], W.RATE_KEY,
                                      ("currency_with_div",), F.col("currency_with_div").isNull(), skipped),
           "id", W.RATE_KEY)

    # the other lookups of a run that is not skipped are complete, as its dimension loads succeeded
    started = done["wh_operations"].rows.select("operation_id", F.col("run").alias("since"))
    # repeated rows are versions of one key that do not differ, so they need no pass of their own
    candidates = (valid.select("run", *W.FACT_SOURCE_COLUMNS)
                  .join(started, "operation_id", "left").where("since IS NULL OR since <= run"))
    resolved = W.resolve_fact_rows(candidates, known("wh_operations", "operation_id", "transaction_id"),
                                   known("wh_accounts", "account_number", "account_id"), currencies,
                                   known("wh_countries", "country_name", "country_id"), keep=("run",))
    finish(schemas.AMOUNT_STATUS, settle(wh, schemas.AMOUNT_STATUS, resolved, given["wh_amount_status"], W.FACT_KEY,
                                         ("country_id", "transaction_dt", "amount"),
                                         F.col("amount").isNull() | F.coalesce(too_wide("transaction_status", 30), F.lit(False)),
                                         skipped, ("transaction_status",)), "id", W.FACT_KEY)
    return done


def range_report(spark: SparkSession, batches: dict[str, RangeBatch], first, last) -> DataFrame:
    """One row per day and table: loaded, failed or skipped, and the rows added."""
    added = union_all([batch.rows.groupBy("run").agg(F.count(F.lit(1)).alias("n")).withColumn("name", F.lit(name))
                       for name, batch in batches.items()])
    counts = {(r.run, r.name): r.n for r in added.collect()}        # one row per day and table at most
    states = [(day, name, "skipped" if day in batch.skipped else "failed" if day in batch.failed else "loaded",
               counts.get((day, name), 0))
              for name, batch in batches.items() for day in days_between(first, last)]
    return spark.createDataFrame(states, "run_date date, table_name string, outcome string, rows_added bigint")


def load_warehouse_range(wh: Warehouse, staging: DataFrame, rates: DataFrame, first, last,
                         audit: W.Audit = W.Audit()) -> DataFrame:
    """Settle all days of the range, then append each table's new rows once; returns the report.

    If the job stops between two appends, running it again adds what is missing.
    """
    with wh.temporary():
        batches = settle_range(wh, staging, rates, first, last, audit)
        for spec in schemas.WAREHOUSE_TABLES:
            wh.append(spec, batches[spec.name].rows)
        return range_report(wh.spark, batches, first, last)


def warehouse_backfill_plan(spark: SparkSession, tables_dir: str, first=DEFAULT_PLAN_FIRST,
                            last=DEFAULT_PLAN_LAST) -> DataFrame:
    """What a backfill of the range would do on each day and table; the warehouse stays as it is."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark)
    for spec in schemas.WAREHOUSE_TABLES:
        wh.attach(spec, t.get(spec.name))
    with wh.temporary():
        return range_report(spark, settle_range(wh, t.payment_status_log, t.exchange_rates, first, last), first, last)
