"""Row validation: required fields, schema conformance, typed coercion and constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import utf16_length, utf16_longer_than
from tidemark.functions.parsing import (
    TYPE_LABELS,
    conversion_message,
    empty_to_null,
    failed,
    parser_for,
)
from tidemark.operators.merge import apart, possible_matches
from tidemark.schemas import max_length

ERROR_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("column", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("message", T.StringType()),
        ]
    )
)


def missing_text(c: Column) -> Column:
    """A text field is missing when NULL or empty; a blank of spaces is present."""
    return c.isNull() | (c == "")


def require_fields(df: DataFrame, text_fields: list[str], null_fields: list[str] = (),
                   order: list[str] | None = None) -> DataFrame:
    """Add ``missing`` and ``reason`` (``Skipped: No <Field>. ...`` listing every gap).

    Text fields fail on NULL or the empty string, ``null_fields`` only on NULL.
    Reasons follow ``order`` (by default text fields, then the others).
    """
    checks = {f: missing_text(F.col(f)) for f in text_fields}
    checks.update({f: F.col(f).isNull() for f in null_fields})
    order = list(order or [*text_fields, *null_fields])
    parts = [F.when(checks[f], F.lit(f"No {f}.")) for f in order]
    any_missing = F.lit(False)
    for f in order:
        any_missing = any_missing | checks[f]
    return df.withColumn("missing", any_missing).withColumn(
        "reason", F.when(F.col("missing"), F.concat(F.lit("Skipped: "), F.concat_ws(" ", *parts)))
    )


def conform(df: DataFrame, schema: T.StructType, as_text: bool = False) -> DataFrame:
    """Pick the schema's columns by name, ignoring case; missing ones are NULL, extra ones dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    select = []
    for field in schema.fields:
        data_type = T.StringType() if as_text else field.dataType
        source = by_lower.get(field.name.lower())
        value = F.col(f"`{source}`") if source else F.lit(None)
        select.append(value.cast(data_type).alias(field.name))
    return df.select(*select)


def coerce(df: DataFrame, schema: T.StructType, keep: list[str] = ()) -> DataFrame:
    """Convert text columns to the schema's types in one projection.

    Empty cells become NULL without error.  A cell that does not parse becomes
    NULL and adds ``{column, value, message}`` to the row's ``errors`` array, in
    schema order; every error of the row is kept.  ``keep`` carries extra input
    columns through unchanged.
    """
    typed, errors = [], []
    for field in schema.fields:
        raw = F.col(field.name)
        parse = parser_for(field.dataType)
        if parse is None:
            typed.append(empty_to_null(raw).cast(field.dataType).alias(field.name))
            continue
        value = parse(raw)
        typed.append(value.alias(field.name))
        errors.append(
            F.when(
                failed(raw, value),
                F.struct(
                    F.lit(field.name).alias("column"),
                    raw.alias("value"),
                    conversion_message(raw, TYPE_LABELS[field.dataType], field.name).alias("message"),
                ),
            )
        )
    error_array = F.array_compact(F.array(*errors)) if errors else F.array().cast(ERROR_TYPE)
    return df.select(*typed, *[F.col(k) for k in keep], error_array.cast(ERROR_TYPE).alias("errors"))


def split_rejects(coerced: DataFrame, flag: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (no error and no ``flag``) and the rest; any error rejects the whole row."""
    bad = F.size("errors") > 0
    if flag is not None:
        bad = bad | F.coalesce(flag, F.lit(False))
    return coerced.where(~bad), coerced.where(bad)


def long_string_columns(schema: T.StructType) -> list[tuple[str, int]]:
    """String columns with a declared length."""
    return [
        (f.name, max_length(f))
        for f in schema.fields
        if isinstance(f.dataType, T.StringType) and max_length(f) is not None
    ]


def constraint_flags(df: DataFrame, schema: T.StructType, key: str,
                     existing_keys: DataFrame | None = None) -> DataFrame:
    """Add per-row constraint columns to rows already cleaned of empty cells.

    ``null_key``, ``duplicate_key`` (the key is on two or more input rows),
    ``existing_key`` (the key is in ``existing_keys``) and ``too_long`` (an array
    of ``{column, length}`` for strings over their declared UTF-16 length).
    Only the keys that break a rule are joined back to the rows, and rows
    without a key are spread over the tasks.
    """
    keys = df.select(F.col(key).alias("__tm_key"), F.lit(1).alias("__tm_copies"), F.lit(False).alias("__tm_present"))
    if existing_keys is not None:
        # Of the stored keys only those among the rows matter.
        existing_keys = possible_matches(existing_keys.select(key), df, key)
        keys = keys.unionByName(existing_keys.select(
            F.col(key).alias("__tm_key"), F.lit(0).alias("__tm_copies"), F.lit(True).alias("__tm_present")))
    broken = (
        keys.where(F.col("__tm_key").isNotNull()).groupBy("__tm_key")
        .agg(F.sum("__tm_copies").alias("__tm_copies"), F.max("__tm_present").alias("__tm_present"))
        .where((F.col("__tm_copies") > 1) | ((F.col("__tm_copies") > 0) & F.col("__tm_present")))
        .withColumn("__tm_key", apart(F.concat(F.lit("k"), F.col("__tm_key"))))
    )
    spread = F.concat(F.lit("n"), F.monotonically_increasing_id().cast("string"))
    out = df.withColumn("__tm_row", F.coalesce(F.concat(F.lit("k"), F.col(key)), spread))
    out = out.join(broken, F.col("__tm_row") == F.col("__tm_key"), "left")
    too_long = [
        F.when(
            utf16_longer_than(F.col(name), limit),
            F.struct(F.lit(name).alias("column"), utf16_length(F.col(name)).alias("length")),
        )
        for name, limit in long_string_columns(schema)
    ]
    return (
        out.withColumn("null_key", F.col(key).isNull())
        .withColumn("duplicate_key", F.coalesce(F.col("__tm_copies") > 1, F.lit(False)))
        .withColumn("existing_key", F.coalesce(F.col("__tm_present"), F.lit(False)))
        .withColumn("too_long", F.array_compact(F.array(*too_long)))
        .drop("__tm_copies", "__tm_present", "__tm_key", "__tm_row")
    )


def constraint_violation(flagged: DataFrame) -> Column:
    """True for a row that breaks any key or length constraint."""
    return (
        F.col("null_key") | F.col("duplicate_key") | F.col("existing_key") | (F.size("too_long") > 0)
    )


def check_constraints(flagged: DataFrame, key: str) -> DataFrame:
    """Violations as rows ``(key, kind, column, n_rows, max_length)``, one per distinct triple."""
    key_kinds = flagged.select(
        F.col(key),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("null_key"), F.lit("null_key")),
                    F.when(F.col("duplicate_key"), F.lit("duplicate_in_input")),
                    F.when(F.col("existing_key"), F.lit("exists_in_target")),
                )
            )
        ).alias("kind"),
    ).select(key, "kind", F.lit(None).cast("string").alias("column"), F.lit(None).cast("int").alias("length"))
    lengths = flagged.select(F.col(key), F.explode("too_long").alias("v")).select(
        key, F.lit("too_long").alias("kind"), F.col("v.column").alias("column"), F.col("v.length").alias("length")
    )
    return (
        key_kinds.unionByName(lengths)
        .groupBy(key, "kind", "column")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("length").alias("max_length"))
    )
