"""Writers: Parquet staging, delimited dialects, JSON lines, per-year folders, JDBC.

Every writer overwrites its target, so rerunning a job after a failure replaces the
output instead of appending a second copy. File counts are parameters; they default to
whatever the plan's partitioning gives, never to one file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.sources.readers import read_delimited

# Delimited dialects.
#   quote_all        every value quoted, inner quotes doubled; null and empty text
#                    are both written as an empty quoted field
#   quote_as_needed  values holding the separator, a quote, CR or LF quoted; quotes
#                    doubled; null is an empty field, empty text is ""
#   never_quote      no quoting at all; separators and line breaks are removed from
#                    values first so every line keeps its field count
#   crlf_null        quote as needed, CRLF line ends, null written as the NULL token
DIALECTS = ("quote_all", "quote_as_needed", "never_quote", "crlf_null")


def _sized(df: DataFrame, files: int | None) -> DataFrame:
    if files is None:
        return df
    return df.repartition(files)


def write_parquet(df: DataFrame, uri: str, files: int | None = None, partition_by: Sequence[str] = ()) -> str:
    """Stage a DataFrame as Parquet, with a chosen file count."""
    writer = _sized(df, files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def delimited_ready(df: DataFrame, sep: str, strip: str = "\n\r") -> DataFrame:
    """Cast every column to text and delete ``sep`` and line breaks from the values."""
    remove = sep + strip
    return df.select(*[F.translate(F.col(f"`{c}`").cast("string"), remove, "").alias(c) for c in df.columns])


def write_delimited(
    df: DataFrame,
    uri: str,
    dialect: str = "quote_as_needed",
    sep: str = "\t",
    header: bool = True,
    files: int | None = None,
    gzip: bool = False,
) -> str:
    """Write delimited text with a header in one of ``DIALECTS``.

    Leading and trailing spaces are kept and the empty string stays distinguishable
    from null where the dialect allows it.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")
    out = df
    opts: dict[str, str] = {
        "sep": sep,
        "header": str(header).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }
    if dialect == "quote_all":
        opts.update(quote='"', escape='"', quoteAll="true", nullValue="", emptyValue='""')
    elif dialect == "quote_as_needed":
        opts.update(quote='"', escape='"', escapeQuotes="true", nullValue="", emptyValue='""')
    elif dialect == "never_quote":
        out = delimited_ready(df, sep)
        opts.update(quote="\u0000", escapeQuotes="false", nullValue="", emptyValue="")
    else:
        opts.update(quote='"', escape='"', nullValue="NULL", emptyValue='""', lineSep="\r\n")
    if gzip:
        opts["compression"] = "gzip"
    _sized(out, files).write.mode("overwrite").options(**opts).csv(uri)
    return uri


def write_lines(df: DataFrame, uri: str, sep: str = "\t", files: int | None = None) -> str:
    """Write rows as raw lines: values as stored, joined by ``sep``, null as ``''``.

    Nothing is quoted or removed, so a value holding ``sep`` or a line break damages
    its line; used to produce exports as loaders receive them.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns])
    _sized(df.select(line.alias("value")), files).write.mode("overwrite").option("lineSep", "\n").text(uri)
    return uri


def write_json(df: DataFrame, uri: str, files: int | None = None) -> str:
    """Write nested records as JSON lines."""
    _sized(df, files).write.mode("overwrite").json(uri)
    return uri


def clustered(df: DataFrame, by: str) -> DataFrame:
    """Rows with one value of ``by`` side by side, so that each task writes few folders.

    Adaptive execution cuts a value that holds far more than the advisory partition size
    (one busy year) into as many tasks as its measured bytes need, and joins small ones.
    Small values whose hash puts them beside a busy one are cut along with it.
    """
    return df.hint("rebalance", F.col(f"`{by}`"))


def write_partitioned(df: DataFrame, uri: str, by: str, fmt: str = "parquet") -> str:
    """Write one output folder per value of ``by`` in a single pass over the data.

    A null value goes to the folder Spark names ``__HIVE_DEFAULT_PARTITION__``.
    """
    clustered(df, by).write.mode("overwrite").partitionBy(by).format(fmt).save(uri)
    return uri


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Bulk-load a DataFrame into a relational table over JDBC (overwriting it)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def convert_delimited(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: str,
    in_sep: str = ",",
    out_sep: str = "\t",
    files: int | None = None,
    header: bool = True,
    dialect: str = "quote_as_needed",
) -> str:
    """Compact delimited part files into ``files`` outputs and change the delimiter.

    The input is parsed as CSV (quotes, doubled quotes and quoted line breaks honoured),
    never split on every separator, and a data line that happens to contain the header
    word stays a data line.
    """
    table = read_delimited(spark, src, schema, sep=in_sep, header=header, quote='"', multi_line=True)
    return write_delimited(table, dst, dialect=dialect, sep=out_sep, header=header, files=files)
