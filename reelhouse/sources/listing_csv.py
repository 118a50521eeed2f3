"""Partner CSV deliveries: files of listings held as one text line per row.

Two readers:

* :func:`read_csv_listing` / :func:`parse_lines_default_dialect` read CSV the way
  a plain ``spark.read.csv(header=True)`` does: default quote and backslash
  escape, one record per line, lenient field counts, every column text.
* :func:`parse_lines_strict` reads RFC 4180: quoted fields may hold commas,
  doubled quotes and line breaks, so a record can span several lines.  Records
  without exactly twelve fields are set aside for quarantine.

Strict parsing needs to know, for every line, whether it starts inside a quoted
field.  Each line is a function from "inside/outside quotes at its start" to
the same at its end (found JVM-side with two regular expressions), and such
functions compose; so the state at every line is a prefix composition,
computed within chunks of a file and carried across chunks through a small
per-chunk summary.  No file is ever read by one task, and everything is built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.tables import LISTING_COLUMNS
from reelhouse.storage import written

LISTING_HEADER = ",".join(LISTING_COLUMNS)

LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

# Lines per chunk for the quote-state scan: bounds the rows one window sees.
CHUNK_LINES = 4096


def read_csv_listing(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with a header, every column as text, in Spark's default dialect.

    Extra reader options (``escape``, ``multiLine``, ...) pass through.
    """
    return spark.read.options(header="true", inferSchema="false", **options).csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the files at ``path``, one file or a folder; many tasks read a large file.

    Only line feeds end lines.  A task knows how far into its part of a file a line is; what the
    parts before hold is added from a summary with one row per part, which grows with the number
    of parts, not of lines.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = written(parts, "csv-lines")
    sizes = parts.groupBy("file_name", "part").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    line_no = F.col("before") + F.col("row") - F.col("first") + 1
    return parts.join(sizes, ["file_name", "part"]).select("file_name", line_no.alias("line_no"), "line")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without the trailing carriage return, and line 1 without a byte-order mark."""
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("line"))


def parse_lines_default_dialect(lines: DataFrame, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Parse each line as one CSV record with Spark's default reader options.

    Line 1 of each file is its header and blank lines are skipped, as a file
    read with ``header=True`` would be; a short record is padded with NULL and a
    long one cut.  Runs as one JVM-side ``from_csv`` projection.
    """
    body = clean_lines(lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = F.from_csv(F.col("line"), schema.simpleString(), {"mode": "PERMISSIVE"})
    return body.select("file_name", "line_no", parsed.alias("r")).select(
        "file_name", "line_no", *[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields]
    )


# ---------------------------------------------------------------- strict RFC 4180


# Line grammar for the quote state.  A quoted section runs from an opening quote
# to its closing quote, with doubled quotes inside; text after it up to the next
# comma belongs to the same field.  Possessive quantifiers make each match a
# single left-to-right pass.
_QUOTED = r'"(?:[^"]++|"")*+"'
_OPENED = r'"(?:[^"]++|"")*+'
_FIELD = rf"(?:{_QUOTED}[^,]*+|[^,\"][^,]*+)?"
_CONTENT = r'(?:[^"]++|"")*+'
# From outside quotes: complete fields, then a quote that is still open at the end.
ENDS_INSIDE_FROM_OUTSIDE = rf"^(?:{_FIELD},)*+{_OPENED}$"
# From inside quotes: all quoted content, or a close, more fields and a new open quote.
ENDS_INSIDE_FROM_INSIDE = rf"^{_CONTENT}$|^{_CONTENT}\"[^,]*+,(?:{_FIELD},)*+{_OPENED}$"


def transition_code(line: Column | str) -> Column:
    """How a line maps the quote state: bit 0 is the end state from outside, bit 1 from inside."""
    line = F.col(line) if isinstance(line, str) else line
    out = line.rlike(ENDS_INSIDE_FROM_OUTSIDE).cast("int")
    inside = line.rlike(ENDS_INSIDE_FROM_INSIDE).cast("int")
    return out + 2 * inside


# A whole field: quoted to its closing quote, or without a quote at its start.
_WHOLE_FIELD = rf'(?:{_QUOTED}|[^",][^,]*+|)'
_WELL_QUOTED = rf"^(?:,{_WHOLE_FIELD})++\z"


def split_fields(record: Column) -> Column:
    """The fields of a record: NULL for an empty one without quotes, and NULL for all if text follows a closing quote."""
    led = F.concat(F.lit(","), record)  # every field then follows a comma
    fields = F.regexp_extract_all(led, F.lit(rf",({_WHOLE_FIELD})(?=,|\z)"), F.lit(1))
    quoted = F.transform(
        fields,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f),
    )
    return F.when(led.rlike(_WELL_QUOTED), quoted)


def _after(const: Column, flips: Column, start: Column) -> Column:
    """State after a run of lines summarised as (last constant, flips since), from ``start``."""
    return F.coalesce(const, start).bitwiseXOR(F.pmod(flips, F.lit(2)).cast("int"))


def split_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> tuple[DataFrame, DataFrame]:
    """Group lines into records.

    Returns ``(records, states)``: records are ``(file_name, line_no, text,
    n_lines, open_quote)`` keyed by the line a record starts on, and states are
    the cleaned lines with ``inside`` (1 when the line starts inside a quoted
    field) and ``kind`` ('header', 'blank', 'start' or 'inside').

    A line maps the quote state at its start to the state at its end by one of
    four functions: always outside, always inside, keep, or flip; a run of lines
    is summarised by its last constant function and the flips after it.  Each
    chunk of a file is first read under both possible starting states; one pass
    over the small per-chunk summaries then fixes every chunk's real starting
    state and carries the latest record start into it.  A record whose quote
    never closes runs to the end of its file; it is recognised from the file's
    final state and not assembled, since it is malformed whatever it holds.
    """
    rows = clean_lines(lines).withColumn("_code", transition_code("line"))
    rows = rows.withColumns(
        {
            "_chunk": F.floor((F.col("line_no") - 1) / chunk_lines),
            "_const": F.when(F.col("_code") == 0, F.lit(0)).when(F.col("_code") == 3, F.lit(1)),
            "_neg": (F.col("_code") == 1).cast("long"),
        }
    )
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    negs_at_const = F.when(F.col("_const").isNotNull(), F.col("_cneg"))
    rows = rows.withColumn("_cneg", F.sum("_neg").over(upto)).withColumns(
        {
            "_b_const": F.last("_const", ignorenulls=True).over(before),
            "_b_flips": F.col("_cneg")
            - F.col("_neg")
            - F.coalesce(F.last(negs_at_const, ignorenulls=True).over(before), F.lit(0)),
            "_u_const": F.last("_const", ignorenulls=True).over(upto),
            "_u_flips": F.col("_cneg") - F.coalesce(F.last(negs_at_const, ignorenulls=True).over(upto), F.lit(0)),
        }
    )
    body = (F.col("line_no") > 1) & (F.col("line") != "")
    for s in (0, 1):
        rows = rows.withColumn(f"_in{s}", _after(F.col("_b_const"), F.col("_b_flips"), F.lit(s)))
        rows = rows.withColumn(f"_st{s}", F.when(body & (F.col(f"_in{s}") == 0), F.col("line_no")))
        rows = rows.withColumn(f"_ls{s}", F.max(f"_st{s}").over(upto))

    chunks = rows.groupBy("file_name", "_chunk").agg(
        F.max_by(F.struct(F.col("_u_const").alias("c"), F.col("_u_flips").alias("n")), "line_no").alias("_f"),
        F.max("_st0").alias("_last0"),
        F.max("_st1").alias("_last1"),
    )
    order = Window.partitionBy("file_name").orderBy("_chunk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunks = chunks.withColumn("_cum_n", F.sum("_f.n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    base_at_const = F.when(F.col("_f.c").isNotNull(), F.col("_cum_n") - F.col("_f.n"))
    chunks = chunks.withColumn(
        "_start_state",
        _after(
            F.last("_f.c", ignorenulls=True).over(earlier),
            F.col("_cum_n") - F.col("_f.n") - F.coalesce(F.last(base_at_const, ignorenulls=True).over(earlier), F.lit(0)),
            F.lit(0),
        ),
    )
    chunks = chunks.withColumns(
        {
            "_last": F.when(F.col("_start_state") == 0, F.col("_last0")).otherwise(F.col("_last1")),
            "_end_state": _after(F.col("_f.c"), F.col("_f.n"), F.col("_start_state")),
        }
    )
    chunks = chunks.select(
        "file_name",
        "_chunk",
        "_start_state",
        F.max("_last").over(earlier).alias("_carried"),
        F.max("_last").over(whole).alias("_file_last_start"),
        F.last("_end_state").over(whole).alias("_file_end_state"),
    )

    joined = rows.join(chunks, ["file_name", "_chunk"])
    from_start = F.col("_start_state") == 0
    inside = F.when(from_start, F.col("_in0")).otherwise(F.col("_in1"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(inside == 1, F.lit("inside"))
        .when(F.col("line") == "", F.lit("blank"))
        .otherwise(F.lit("start"))
    )
    record = F.coalesce(F.when(from_start, F.col("_ls0")).otherwise(F.col("_ls1")), F.col("_carried"))
    states = joined.select(
        "file_name",
        "line_no",
        "line",
        inside.alias("inside"),
        kind.alias("kind"),
        record.alias("record"),
        ((record == F.col("_file_last_start")) & (F.col("_file_end_state") == 1)).alias("open_quote"),
    )
    member = states.where(F.col("kind").isin("start", "inside") & F.col("record").isNotNull())
    closed_line = F.when(~F.col("open_quote"), F.struct("line_no", "line"))
    records = member.groupBy("file_name", "record").agg(
        F.count("*").alias("n_lines"),
        F.max("open_quote").alias("open_quote"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(closed_line)), lambda r: r["line"]), "\n"
        ).alias("_text"),
    )
    records = records.select(
        "file_name",
        F.col("record").alias("line_no"),
        F.when(~F.col("open_quote"), F.col("_text")).alias("text"),
        "n_lines",
        "open_quote",
    )
    return records, states.drop("record", "open_quote")


def parse_lines_strict(
    lines: DataFrame, columns: tuple[str, ...] = LISTING_COLUMNS, chunk_lines: int = CHUNK_LINES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse partner files as RFC 4180 CSV.

    Returns ``(good, bad, states)``: good records with exactly ``len(columns)``
    fields as ``(file_name, line_no, *columns)`` (empty unquoted fields NULL,
    empty quoted fields ''), malformed records as ``(file_name, line_no,
    n_fields, reason, text)``, and the per-line states used for auditing.
    """
    records, states = split_records(lines, chunk_lines)
    parsed = records.withColumn("fields", split_fields(F.col("text")))
    n_fields = F.when(F.col("fields").isNotNull(), F.size("fields"))
    ok = F.col("fields").isNotNull() & (F.size("fields") == len(columns))
    parsed = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = parsed.where("_ok").select(
        "file_name", "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)]
    )
    reason = (
        F.when(F.col("open_quote"), F.lit("unterminated quote"))
        .when(F.col("fields").isNull(), F.lit("bad quoting"))
        .otherwise(F.lit("field count"))
    )
    bad = parsed.where(~F.col("_ok")).select(
        "file_name", "line_no", n_fields.alias("n_fields"), reason.alias("reason"), "text"
    )
    return good, bad, states


def audit_files(lines: DataFrame, chunk_lines: int = CHUNK_LINES, header: str = LISTING_HEADER) -> DataFrame:
    """Per file: lines, whether the header is the expected one, good, bad and blank records."""
    good, bad, states = parse_lines_strict(lines, chunk_lines=chunk_lines)
    per_file = states.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(header))).alias("header_ok"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
    )
    n_good = good.groupBy("file_name").agg(F.count("*").alias("n_good"))
    n_bad = bad.groupBy("file_name").agg(F.count("*").alias("n_bad"))
    return (
        per_file.join(n_good, "file_name", "left")
        .join(n_bad, "file_name", "left")
        .select(
            "file_name",
            "n_lines",
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            F.coalesce("n_good", F.lit(0)).cast("long").alias("n_good"),
            F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
            "n_blank",
        )
    )
