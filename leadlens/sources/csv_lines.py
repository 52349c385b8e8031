"""CSV parsing of landed objects stored one physical line per row.

Input is ``(key, line_no, line)``. A document is its lines in ``line_no`` order,
each followed by a line break; only keys ending ``.csv`` are parsed. Records
follow RFC 4180 with the lenient reading common CSV readers use: a quote opens a
quoted field only at the start of a field, ``""`` inside quotes is one quote,
text after a closing quote is kept as it is, and a quoted field may span lines.

Scale design. Where a record starts depends on the quote state carried over from
earlier lines, a sequential property. Each line is summarised on its own by two
booleans: whether it ends inside a quoted field when it starts outside one, and
when it starts inside one. Those per-line transfer functions compose, so the
state at every line is a prefix scan. The scan runs per block of
``block_lines`` consecutive lines (a window over ``(key, block)``, bounded in
size however large a single file is), then over the short sequence of block
summaries per file, then back within blocks. No file is ever held by one task.
Files small enough for one task are a single block, which needs no summaries.
Only multi-line records are grouped; single-line records are split in place.
Fields are split by a JVM regular expression, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadlens.functions import presets as P
from leadlens.session import reliable_checkpoint

BLOCK_LINES = 1 << 16

# A closed quoted field, possibly followed by unquoted text, or an unquoted/empty field.
_QUOTED = r'"(?:[^"]++|"")*+"'
_OPEN_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED}[^,]*+|[^,"][^,]*+|)'
# Line ends inside a quoted field when it starts at a field boundary.
_ENDS_OPEN_FROM_START = rf'^(?:{_FIELD},)*+{_OPEN_QUOTED}$'
# Line ends inside a quoted field when it starts inside one.
_ENDS_OPEN_FROM_QUOTE = rf'^(?:[^"]++|"")*+(?:$|"[^,]*+,(?:{_FIELD},)*+{_OPEN_QUOTED}$)'
# One field token and its terminator; the record text gets a trailing NUL sentinel.
_FIELD_TOKEN = (r'\G((?s:"(?:[^"\x00]++|"")*+"[^,\x00]*+|"(?:[^"\x00]++|"")*+(?=\x00)'
                r'|[^,"\x00][^,\x00]*+|))[,\x00]')


def _parity(c: Column) -> Column:
    return (c % 2).cast("int")


def _na_tokens() -> Column:
    return F.array(*[F.lit(t) for t in P.CSV_NA_TOKENS])


def csv_lines(lines: DataFrame, *, suffix: str = ".csv") -> DataFrame:
    """The lines of parseable keys: BOM removed from the first line, one trailing
    ``\\r`` moved to the line break (``body``), ``raw`` kept as written."""
    lines = lines.where(F.col("key").endswith(suffix))
    raw = F.col("line")
    body = F.when(F.col("line_no") == 0, F.regexp_replace(raw, "^﻿", "")).otherwise(raw)
    body = F.regexp_replace(body, "\r$", "")
    return lines.select("key", "line_no", raw.alias("raw"), body.alias("body"))


def _line_states(lines: DataFrame, block_lines: int | None) -> DataFrame:
    """Per line: ``start_open`` (the line starts inside a quoted field) and ``end_open``."""
    t = F.col("body").rlike(_ENDS_OPEN_FROM_START)
    u = F.col("body").rlike(_ENDS_OPEN_FROM_QUOTE)
    df = lines.withColumns({"_t": t.cast("int"), "_u": u.cast("int"),
                            "block": F.floor(F.col("line_no") / block_lines).cast("long") if block_lines else F.lit(0)})
    df = df.withColumns({"_neg": ((F.col("_t") == 1) & (F.col("_u") == 0)).cast("int"),
                         "_reset": F.col("_t") == F.col("_u")})
    w_block = Window.partitionBy("key", "block").orderBy("line_no")
    before = w_block.rowsBetween(Window.unboundedPreceding, -1)
    # Negations seen earlier in the block, and the value a reset line pins (corrected for them).
    df = df.withColumn("_pl", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    df = df.withColumn("_h", F.when(F.col("_reset"), F.col("_t").bitwiseXOR(_parity(F.col("_pl")))))
    df = df.withColumn("_h_last", F.last("_h", ignorenulls=True).over(before))

    if block_lines:
        df = df.join(_block_starts(df), ["key", "block"], "left")
    base = F.coalesce(F.col("_h_last"), F.col("block_start") if block_lines else F.lit(0))
    s = base.bitwiseXOR(_parity(F.col("_pl")))
    e = F.when(s == 1, F.col("_u")).otherwise(F.col("_t"))
    return df.select("key", "line_no", "raw", "body", "block",
                     (s == 1).alias("start_open"), (e == 1).alias("end_open"))


def _block_starts(df: DataFrame) -> DataFrame:
    """The quote state at the start of each block: composite function of each block, then a scan over blocks per file."""
    last_reset = F.max(F.when(F.col("_reset"), F.struct("line_no", "_t", "_pl")))
    blocks = (df.groupBy("key", "block")
                .agg(F.sum("_neg").alias("n_neg"), last_reset.alias("lr")))
    v = F.col("lr._t").bitwiseXOR(_parity(F.col("n_neg") - F.col("lr._pl")))
    blocks = blocks.select("key", "block", "n_neg",
                           F.when(F.col("lr").isNotNull(), v).alias("v"))
    w_file = Window.partitionBy("key").orderBy("block")
    fb = w_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("pb", F.coalesce(F.sum("n_neg").over(fb), F.lit(0)))
    g = F.col("v").bitwiseXOR(_parity(F.col("pb") + F.col("n_neg")))
    blocks = blocks.withColumn("g", F.when(F.col("v").isNotNull(), g))
    blocks = blocks.withColumn("g_last", F.last("g", ignorenulls=True).over(fb))
    start_state = F.coalesce(F.col("g_last"), F.lit(0)).bitwiseXOR(_parity(F.col("pb")))
    return blocks.select("key", "block", start_state.alias("block_start"))


def _record_numbers(states: DataFrame, several_blocks: bool) -> DataFrame:
    """Attach ``record_idx`` (0 = header) by a blocked prefix count of record starts."""
    df = states.withColumn("_start", (~F.col("start_open")).cast("int"))
    w_block = Window.partitionBy("key", "block").orderBy("line_no")
    df = df.withColumn("_local", F.sum("_start").over(
        w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if not several_blocks:
        return df.withColumn("record_idx", (F.col("_local") - 1).cast("long")).drop("_start", "_local")
    totals = df.groupBy("key", "block").agg(F.sum("_start").alias("_n"))
    w_file = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("key", "block", F.coalesce(F.sum("_n").over(w_file), F.lit(0)).alias("_off"))
    df = df.join(totals, ["key", "block"], "left")
    return df.withColumn("record_idx", (F.col("_off") + F.col("_local") - 1).cast("long")) \
             .drop("_start", "_local", "_off")


def split_fields(text: Column) -> Column:
    """Array of unquoted field values of one record's text (no NA handling)."""
    tokens = F.regexp_extract_all(F.concat(text, F.lit("\x00")), F.lit(_FIELD_TOKEN), 1)

    def unquote(x: Column) -> Column:
        closed = F.regexp_extract(x, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', 1)
        tail = F.regexp_extract(x, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', 2)
        is_closed = x.rlike(r'(?s)^"(?:[^"]++|"")*+".*$')
        open_body = F.regexp_extract(x, r'(?s)^"(.*)$', 1)
        return (F.when(~x.startswith('"'), x)
                 .when(is_closed, F.concat(F.replace(closed, F.lit('""'), F.lit('"')), tail))
                 .otherwise(F.replace(open_body, F.lit('""'), F.lit('"'))))

    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.transform(tokens, unquote))


def null_tokens(values: Column) -> Column:
    """Replace missing-value tokens by NULL in an array of field values."""
    na = _na_tokens()
    return F.transform(values, lambda v: F.when(F.array_contains(na, v), F.lit(None)).otherwise(v))


def parse_records(lines: DataFrame, *, block_lines: int | None = BLOCK_LINES) -> DataFrame:
    """All records of every ``.csv`` key: ``key, record_idx, first_line_no, text, fields``.

    ``record_idx`` 0 is the header. ``text`` is the record as written (line breaks
    as ``\\n``, the final ``\\r`` removed); ``fields`` the unquoted values, tokens
    still as text. Without ``block_lines`` every file is one block.
    """
    states = _record_numbers(_line_states(csv_lines(lines), block_lines), bool(block_lines))
    single = states.where(~F.col("start_open") & ~F.col("end_open"))
    multi_lines = states.where(F.col("start_open") | F.col("end_open"))
    singles = single.select("key", "record_idx", F.col("line_no").alias("first_line_no"),
                            F.col("body").alias("body_text"),
                            F.regexp_replace("raw", "\r$", "").alias("text"))
    grouped = (multi_lines.groupBy("key", "record_idx")
                          .agg(F.sort_array(F.collect_list(
                              F.struct("line_no", "body", "raw", "end_open"))).alias("ls")))
    # A record still open at the end of its file keeps the final line break in its last field.
    trailing = F.when(F.element_at("ls", -1)["end_open"], F.lit("\n")).otherwise(F.lit(""))
    multis = grouped.select(
        "key", "record_idx", F.col("ls")[0]["line_no"].alias("first_line_no"),
        F.concat(F.array_join(F.transform("ls", lambda x: x["body"]), "\n"), trailing).alias("body_text"),
        F.regexp_replace(F.array_join(F.transform("ls", lambda x: x["raw"]), "\n"), "\r$", "").alias("text"))
    records = singles.unionByName(multis)
    return records.select("key", "record_idx", "first_line_no", "text",
                          split_fields(F.col("body_text")).alias("fields"))


def headers(records: DataFrame) -> DataFrame:
    """Header names per key (record 0), as written."""
    return records.where(F.col("record_idx") == 0).select("key", F.col("fields").alias("header"))


def read_headers(lines: DataFrame, first_lines: int = 4) -> DataFrame:
    """Header names of every ``.csv`` key as :func:`headers` gives them, from the first lines of each file.

    Only files whose header is still inside a quoted field after these lines are read
    further, so the records below the headers are never parsed.
    """
    found, upto = None, first_lines
    while True:
        top = lines.where(F.col("line_no") < upto)
        ends = _line_states(csv_lines(top), BLOCK_LINES).groupBy("key").agg(
            F.min(F.when(~F.col("end_open"), F.col("line_no"))).alias("closed"), F.max("line_no").alias("most"))
        whole = F.col("closed").isNotNull() | (F.col("most") < upto - 1)
        ends = reliable_checkpoint(ends.select("key", whole.alias("whole"), F.coalesce("closed", "most").alias("last")))
        header_lines = top.join(ends.where("whole"), "key").where(F.col("line_no") <= F.col("last"))
        names = headers(parse_records(header_lines.select("key", "line_no", "line")))
        found = names if found is None else found.unionByName(names)
        open_files = ends.where("NOT whole").select("key")
        if open_files.isEmpty():
            return found
        lines, upto = lines.join(open_files, "key", "left_semi"), upto * 64


def accepted_and_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data records joined to their header; split by whether the field count matches."""
    data = records.where(F.col("record_idx") > 0)
    joined = data.join(headers(records), "key", "inner")
    ok = F.size("fields") == F.size("header")
    accepted = joined.where(ok).select("key", F.col("record_idx").alias("record_no"),
                                       "first_line_no", "header", null_tokens(F.col("fields")).alias("values"))
    rejected = joined.where(~ok).select("key", F.col("record_idx").alias("record_no"), "first_line_no",
                                        F.size("fields").alias("fields"),
                                        F.size("header").alias("expected"), "text")
    return accepted, rejected


def long_fields(accepted: DataFrame) -> DataFrame:
    """One row per accepted record and header column: ``key, record_no, column_name, value``."""
    z = accepted.select("key", "record_no", F.posexplode(F.arrays_zip(
        F.col("header").alias("column_name"), F.col("values").alias("value"))).alias("position", "f"))
    return z.select("key", "record_no", F.col("f.column_name").alias("column_name"),
                    F.col("f.value").alias("value"))
