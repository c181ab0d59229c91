"""Data-quality checks. Each returns a DataFrame of findings instead of printing or
raising, so checks run distributed over whole exports and their findings can be
written, joined or counted like any other table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.sources import readers


def field_counts(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Add ``fields``: one plus the number of separators (trailing ones count)."""
    return lines.withColumn("fields", F.size(F.split(F.col("value"), _regex_literal(sep), -1)))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def check_field_count(lines: DataFrame, expected: int, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """(per-file report, bad lines) for lines whose field count is not ``expected``.

    ``lines`` has ``value`` and ``file`` columns (see ``readers.read_lines``). The
    report has one row per file: ``file, lines, bad, good``.
    """
    counted = field_counts(lines, sep).withColumn("bad", F.col("fields") != F.lit(expected))
    report = counted.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("bad")).alias("bad")
    ).withColumn("good", F.col("lines") - F.col("bad"))
    bad_lines = counted.where(F.col("bad")).select("file", "value", "fields")
    return report, bad_lines


def check_line_counts(
    spark: SparkSession, path: str, schema: str, sep: str = ",", quote: str = '"'
) -> DataFrame:
    """Parsed rows against physical lines (split on LF only) per file of a headed export.

    ``extra = lines - 1 - rows`` is the number of line breaks inside quoted values.
    """
    parsed = (
        readers.read_delimited(spark, path, schema, sep=sep, header=True, quote=quote, multi_line=True)
        .select(F.col("_metadata.file_path").alias("file"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    physical = readers.read_lines(spark, path).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    joined = physical.join(parsed, on="file", how="left").fillna(0, ["rows"])
    return joined.select("file", "rows", "lines", (F.col("lines") - 1 - F.col("rows")).alias("extra"))


def check_manifest(actual: DataFrame, manifest: DataFrame) -> DataFrame:
    """Loaded row counts ``(table_name, actual)`` against ``(table_name, expected)``.

    Full outer match on the exact name; ``ok`` only when both are present and equal.
    """
    joined = manifest.join(actual, on="table_name", how="full")
    ok = F.coalesce(F.col("expected") == F.col("actual"), F.lit(False))
    return joined.select(
        "table_name", F.col("expected").cast("long"), F.col("actual").cast("long"), ok.alias("ok")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, actual)`` row counts, one aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("actual")).select(F.lit(name).alias("table_name"), "actual") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_by_byte_length(df: DataFrame, col: str, limit: int = 32766) -> tuple[DataFrame, DataFrame]:
    """(kept, excluded): rows whose ``col`` has ``limit`` UTF-8 bytes or more are excluded
    (a search index rejects terms that long); null values are kept. Kept plus excluded
    is the input."""
    too_long = F.coalesce(F.octet_length(F.col(col)) >= limit, F.lit(False))
    return df.where(~too_long), df.where(too_long)


def check_key_format(df: DataFrame, col: str, pattern: str = r"^[0-9]+\z") -> DataFrame:
    """Rows whose key is present but does not match ``pattern`` (a record split by a
    stray newline shows up this way)."""
    return df.where(F.col(col).isNotNull() & ~F.regexp_like(F.col(col), F.lit(pattern)))


def check_unique(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def check_stray_quotes(df: DataFrame, id_col: str) -> DataFrame:
    """``(id, column_name)`` for each text value starting or ending with ``"``; all of them."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != id_col]
    flagged = F.filter(
        F.array(
            *[
                F.when(F.startswith(F.col(c), F.lit('"')) | F.endswith(F.col(c), F.lit('"')), F.lit(c))
                for c in text_cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return df.select(id_col, F.explode(flagged).alias("column_name"))


# JSON record shapes: key -> expected variant type name (``schema_of_variant`` names).
def check_json_records(lines: DataFrame, shape: Mapping[str, str], id_key: str | None = None) -> DataFrame:
    """Findings for JSON objects with missing, extra or mistyped keys.

    ``lines`` has ``value`` (one JSON object text per row) and ``file``. ``shape`` maps
    each expected key to its type name as ``schema_of_variant`` reports it (``STRING``,
    ``BIGINT``, ``BOOLEAN`` ...). A JSON null counts as a present value of any type.
    Text that is not a JSON object is reported once as ``unparsable``. Output:
    ``file, record_id, problem, key, found``.
    """
    parsed = lines.select(
        "file",
        "value",
        F.try_parse_json(F.col("value")).alias("v"),
        F.json_object_keys(F.col("value")).alias("keys"),
    )
    rid = F.try_variant_get(F.col("v"), f"$.{id_key}", "string") if id_key else F.lit(None).cast("string")
    expected = F.array(*[F.lit(k) for k in shape])
    findings: list[Column] = []
    for k, t in shape.items():
        present = F.array_contains(F.col("keys"), F.lit(k))
        field_type = F.schema_of_variant(F.variant_get(F.col("v"), f"$.{k}", "variant"))
        mistyped = present & (field_type != F.lit(t)) & (field_type != F.lit("VOID"))
        findings.append(
            F.when(~present, F.struct(F.lit("missing").alias("problem"), F.lit(k).alias("key"), F.lit(None).cast("string").alias("found")))
        )
        findings.append(
            F.when(mistyped, F.struct(F.lit("mistyped").alias("problem"), F.lit(k).alias("key"), field_type.alias("found")))
        )
    extra = F.transform(
        F.array_except(F.coalesce(F.col("keys"), F.array().cast("array<string>")), expected),
        lambda k: F.struct(F.lit("extra").alias("problem"), k.alias("key"), F.lit(None).cast("string").alias("found")),
    )
    per_row = F.when(
        F.col("v").isNull() | F.col("keys").isNull(),
        F.array(F.struct(F.lit("unparsable").alias("problem"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("found"))),
    ).otherwise(F.concat(F.filter(F.array(*findings), lambda x: x.isNotNull()), extra))
    return parsed.select("file", rid.alias("record_id"), F.explode(per_row).alias("f")).select(
        "file", "record_id", "f.problem", "f.key", "f.found"
    )
