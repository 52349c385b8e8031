"""Column-level cleaning rules as native Spark expressions.

Every rule is a plain ``Column`` expression or a ``DataFrame -> DataFrame``
function, so a chain of them fuses into one whole-stage-codegen projection with
no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions import presets as P


# --------------------------------------------------------------------------- names

def normalize_name(name: str) -> str:
    """Strip, lower-case and turn each remaining space into ``_``; punctuation stays."""
    return name.strip().lower().replace(" ", "_")


def normalize_name_expr(c: Column) -> Column:
    """The same rule as :func:`normalize_name`, on a column of names."""
    stripped = F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.replace(F.lower(stripped), F.lit(" "), F.lit("_"))


def normalized_names(names: Iterable[str]) -> list[str]:
    return [normalize_name(n) for n in names]


def normalize_column_names(df: DataFrame, *, on_collision: str = "raise") -> DataFrame:
    """Rename every column by :func:`normalize_name`.

    Two columns that normalize to the same name would become ambiguous, so a
    collision raises unless ``on_collision='keep'``.
    """
    new = normalized_names(df.columns)
    if on_collision == "raise" and len(set(new)) != len(new):
        dupes = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after normalization: {dupes}")
    return df.toDF(*new)


# --------------------------------------------------------------------------- projections

def drop_columns(df: DataFrame, names: Iterable[str], *, strict: bool) -> DataFrame:
    """Drop columns matched exactly and case-sensitively.

    ``DataFrame.drop`` resolves names case-insensitively and ignores absent
    ones, so the match is done here on the schema's own names.
    """
    names = list(names)
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if strict and missing:
        raise ValueError(f"columns to drop are missing: {missing}")
    drop = set(names)
    keep = [(i, c) for i, c in enumerate(df.columns) if c not in drop]
    return select_by_position(df, keep)


def select_by_position(df: DataFrame, keep: list[tuple[int, str]]) -> DataFrame:
    """Select columns by position, immune to case-insensitive name clashes."""
    tmp = df.toDF(*[f"_pos{i}" for i in range(len(df.columns))])
    return tmp.select(*[F.col(f"_pos{i}").alias(name) for i, name in keep])


def drop_identifiers(df: DataFrame, *, strict: bool = True,
                     identifiers: Iterable[str] = P.IDENTIFIERS) -> DataFrame:
    return drop_columns(df, identifiers, strict=strict)


def drop_unlabeled(df: DataFrame, label: str = P.LABEL) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def align_common_columns(reference: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project both tables onto their shared column names, in reference order."""
    shared = [c for c in reference.columns if c in set(current.columns)]
    cols = [F.col(f"`{c}`") for c in shared]
    return reference.select(*cols), current.select(*cols)


# --------------------------------------------------------------------------- value rules

def yes_no_flag(c: Column) -> Column:
    """1 for exactly ``Yes``, 0 for everything else, NULL included."""
    return F.when(c == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0))


def ordinal_prefix(c: Column, *, strict: bool = False,
                   ranks: Mapping[str, float] = P.ORDINAL_PREFIX_RANKS) -> Column:
    """Rank from the text before the first ``.``: mapped prefixes, else the number itself.

    ``substring_index`` is used because ``split`` treats the dot as a regular
    expression. A prefix that is not a number is NULL, or fails the job when
    ``strict``.
    """
    prefix = F.substring_index(c, ".", 1)
    value = prefix.try_cast("double")
    out = None
    for k, v in ranks.items():
        out = (F.when(prefix == F.lit(k), F.lit(float(v))) if out is None
               else out.when(prefix == F.lit(k), F.lit(float(v))))
    out = out.otherwise(value) if out is not None else value
    if strict:
        out = F.when(c.isNotNull() & out.isNull(),
                     F.raise_error(F.concat(F.lit("not a numeric ordinal prefix: "), c))
                     ).otherwise(out)
    return out


def recode(c: Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace whole values in one pass; unmatched values and NULL stay as they are."""
    if not mapping:
        return c
    out = None
    for k, v in mapping.items():
        target = F.lit(v).cast("string")
        out = F.when(c == F.lit(k), target) if out is None else out.when(c == F.lit(k), target)
    return out.otherwise(c)


def recode_by_substring(c: Column, marker: str = P.BLOG_MARKER, target: str = P.BLOG_TARGET) -> Column:
    """Any value containing ``marker`` in any letter case becomes ``target``."""
    return F.when(F.lower(c).contains(marker.lower()), F.lit(target)).otherwise(c)


def bucket_top_values(c: Column, top: Iterable[str], other: str = P.OTHER) -> Column:
    """Keep values in ``top``; every other value and NULL become ``other``."""
    top = list(top)
    if not top:
        return F.lit(other)
    return F.when(c.isin(top), c).otherwise(F.lit(other))


def cleaned_lead_source(c: Column) -> Column:
    """Lead source after the spelling recodes and the blog rule, before bucketing."""
    return recode_by_substring(recode(c, P.LEAD_SOURCE_RECODES))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def column_role(data_type: T.DataType) -> str:
    """``categorical`` for strings, ``numeric`` for integral, floating and decimal types."""
    if isinstance(data_type, T.StringType):
        return "categorical"
    if isinstance(data_type, T.NumericType):
        return "numeric"
    return "other"
