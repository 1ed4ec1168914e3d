"""Typed parsing of CSV extract and rate lines, with quarantine reasons.

Lines are read as text (one record per line) and split into strings by CSV rules: a field
wrapped in double quotes loses them, may hold commas, and doubles its inner
quotes.  Every field is then validated and typed with built-in expressions;
a line that fails gets the first failing check as its reason.  Accepted and
rejected lines are two filters of the same parsed frame, so together they are
all lines and never overlap.

Extract lines carry nine positional fields in source order; rate lines carry
``currency_code, currency_code_with, date_update, currency_with_div``, which
is re-ordered to the staging table's column order after parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import join_path

# A comma and the field after it; commas between quotes belong to the field.  A quote without
# a partner is an ordinary character.  Possessive matching takes one pass and no stack.
FIELD = r',((?:[^",]++|"[^"]*+")*+(?=,|\z)|[^,]*+)'

INTEGER = r"^-?[0-9]+$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

STATUS_TEXT_FIELDS = (0, 4, 5, 6)
STATUS_INTEGER_FIELDS = (1, 2, 3, 7)
STATUS_NAMES = ("operation_id", "account_number_from", "account_number_to", "currency_code",
                "country", "status", "transaction_type", "amount", "transaction_dt")

STATUS_REASONS = ("empty", "field_count", "missing_text", "bad_integer", "bad_timestamp")
RATE_REASONS = ("empty", "field_count", "bad_integer", "bad_timestamp", "bad_rate", "rate_range")


def _clean(raw: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)


def _unquote(field: Column) -> Column:
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(wrapped, F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)


def tokenize(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    """Adds ``line`` (cleaned text), ``fields`` (array of strings) and ``n_fields``.

    A field in double quotes loses them, may hold commas, and doubles its inner
    quotes.  Empty fields count like any other, quoted line or not.  With ``trimmed``,
    spaces around a field, quoted or not, are no part of it.
    """
    parts = F.when(F.col("line").contains('"'), F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), F.lit(1))
                   ).otherwise(F.split("line", ",", -1))
    return (lines.withColumn("line", _clean(F.col("raw_line")))
            .withColumn("fields", F.transform(parts, lambda x: _unquote(F.trim(x) if trimmed else x)))
            .withColumn("n_fields", F.size("fields")))


def _field(i: int) -> Column:
    return F.col("fields")[i]


def _is_integer(text: Column) -> Column:
    trimmed = F.trim(text)
    return trimmed.rlike(INTEGER) & trimmed.try_cast("bigint").isNotNull()


def _to_timestamp(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP),
                  F.regexp_replace(trimmed, "T", " ").try_cast("timestamp_ntz"))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def parse_status_lines(lines: DataFrame) -> DataFrame:
    """Extract lines with their typed fields and ``reason`` (NULL when accepted)."""
    t = tokenize(lines)
    nine = F.col("n_fields") == 9
    missing_text = F.lit(False)
    for i in STATUS_TEXT_FIELDS:
        missing_text = missing_text | (F.coalesce(F.length(_field(i)), F.lit(0)) == 0)
    bad_integer = F.lit(False)
    for i in STATUS_INTEGER_FIELDS:
        bad_integer = bad_integer | ~F.coalesce(_is_integer(_field(i)), F.lit(False))
    ts = _to_timestamp(_field(8))
    reason = _first_reason([
        ("empty", F.col("line") == ""),
        ("field_count", ~nine),
        ("missing_text", missing_text),
        ("bad_integer", bad_integer),
        ("bad_timestamp", ts.isNull()),
    ])
    typed = []
    for i, name in enumerate(STATUS_NAMES):
        if i in STATUS_INTEGER_FIELDS:
            typed.append(F.when(nine, F.trim(_field(i)).try_cast("bigint")).alias(name))
        elif name == "transaction_dt":
            typed.append(F.when(nine, ts).alias(name))
        else:
            typed.append(F.when(nine, _field(i)).alias(name))
    return t.select("source_file", "line_no", "raw_line", reason.alias("reason"), *typed)


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Rate lines with typed fields in table order and ``reason`` (NULL when accepted)."""
    t = tokenize(lines, trimmed=True)
    four = F.col("n_fields") == 4
    f = [_field(i) for i in range(4)]
    bad_integer = ~(F.coalesce(_is_integer(f[0]), F.lit(False))
                    & F.coalesce(_is_integer(f[1]), F.lit(False)))
    ts = _to_timestamp(f[2])
    is_number = F.coalesce(f[3].rlike(DECIMAL), F.lit(False))
    wide = f[3].try_cast("decimal(38,10)")
    # fits decimal(5,3) exactly: below 100 and nothing but zeros past the third digit
    fits = (wide == wide.try_cast("decimal(5,3)")) & ~f[3].rlike(r"\.[0-9]{3}[0-9]*[1-9]")
    reason = _first_reason([
        ("empty", F.col("line") == ""),
        ("field_count", ~four),
        ("bad_integer", bad_integer),
        ("bad_timestamp", ts.isNull()),
        ("bad_rate", ~is_number),
        ("rate_range", ~F.coalesce(fits, F.lit(False))),
    ])
    ok = reason.isNull()
    return t.select(
        "source_file", "line_no", "raw_line", reason.alias("reason"),
        F.when(four, ts).alias("date_update"),
        F.when(four, F.trim(f[0]).try_cast("bigint")).alias("currency_code"),
        F.when(four, F.trim(f[1]).try_cast("bigint")).alias("currency_code_with"),
        F.when(ok, wide.cast("decimal(5,3)")).alias("currency_with_div"))


STATUS_TYPED = ("source_file", "line_no") + STATUS_NAMES
RATE_TYPED = ("source_file", "line_no", "date_update", "currency_code", "currency_code_with",
              "currency_with_div")
REJECT_COLUMNS = ("source_file", "line_no", "raw_line", "reason")


def accepted(parsed: DataFrame, columns) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def lines_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet")).select(
        "source_file", "line_no", "raw_line")
