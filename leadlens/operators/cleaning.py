"""The two lead cleaning recipes as fitted operators.

``clean_full`` is the offline recipe: identifiers dropped, ordinal indexes
ranked, flags encoded, names normalized and categorical values recoded, with
the lead source bucketed to its most frequent values. The top-value list is the
only state it learns; it is fitted once (one aggregate) and then applied to any
table as a literal membership test, so applying it is a map-only projection.

``clean_basic`` is the scheduled recipe for a landed batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import cleaning as C
from leadlens.functions import presets as P
from leadlens.sources.tables import nan_to_null


def find_column(df: DataFrame, normalized: str) -> str | None:
    """The column whose normalized name is ``normalized`` (raw or normalized tables)."""
    for c in df.columns:
        if C.normalize_name(c) == normalized:
            return c
    return None


def top_values(df: DataFrame, column: str, k: int) -> list[str]:
    """The ``k`` most frequent non-null values, ties by ascending value.

    The count is one partial/final aggregate; only ``k`` rows reach the driver.
    """
    rows = (df.where(F.col(column).isNotNull())
              .groupBy(column).count()
              .orderBy(F.desc("count"), F.asc(column))
              .limit(k).collect())
    return [r[0] for r in rows]


@dataclass
class LeadCleaner:
    """Fitted state of the offline recipe: the kept lead sources."""

    top_sources: list[str] = field(default_factory=list)
    k: int = P.TOP_K_SOURCES

    # ------------------------------------------------------------------ fitting
    @classmethod
    def fit(cls, raw: DataFrame, k: int = P.TOP_K_SOURCES) -> "LeadCleaner":
        source = find_column(raw, "lead_source")
        if source is None:
            return cls([], k)
        sources = raw.select(C.cleaned_lead_source(F.col(f"`{source}`")).alias("lead_source"))
        return cls(top_values(sources, "lead_source", k), k)

    # ------------------------------------------------------------------ applying
    def transform(self, raw: DataFrame, *, strict: bool = True,
                  ordinal_strict: bool = False) -> DataFrame:
        return clean_full(raw, self.top_sources, strict=strict, ordinal_strict=ordinal_strict)

    # ------------------------------------------------------------------ persistence
    def to_json(self) -> str:
        return json.dumps({"top_sources": self.top_sources, "k": self.k})


@dataclass
class BatchCleaner:
    """State of the scheduled recipe: the flags that a batch model was trained with."""

    flags: list[str] = field(default_factory=lambda: list(P.RAW_FLAGS))

    def transform(self, raw: DataFrame, *, strict: bool = False) -> DataFrame:
        """Records with normalized column names, cleaned as the batch was."""
        df = C.drop_columns(raw, [c for c in P.IDENTIFIERS if c in raw.columns], strict=strict)
        flags = [c for c in map(C.normalize_name, self.flags) if c in df.columns]
        return df.withColumns({c: C.yes_no_flag(F.col(c)) for c in flags})

    def to_json(self) -> str:
        return json.dumps({"flags": self.flags})


def load_cleaner(text: str) -> LeadCleaner | BatchCleaner:
    """The cleaner that wrote this state."""
    state = json.loads(text)
    return BatchCleaner(state["flags"]) if "flags" in state else LeadCleaner(list(state["top_sources"]), int(state["k"]))


def clean_full(raw: DataFrame, top_sources: list[str] | None, *, strict: bool = True,
               ordinal_strict: bool = False, source_levels: list[str] | None = None,
               keep_identifiers: bool = False) -> DataFrame:
    """Apply the offline recipe with a fitted source list.

    ``source_levels`` replaces top-k bucketing with a fixed vocabulary (used when
    scoring with a published model whose levels define the kept sources).
    """
    df = nan_to_null(raw)
    if keep_identifiers:
        if strict:
            C.drop_columns(df, _identifier_names(df), strict=True)
    else:
        df = C.drop_columns(df, _identifier_names(df), strict=strict)
    exprs = {}
    for raw_name in P.RAW_ORDINAL_INDEXES:
        c = find_column(df, C.normalize_name(raw_name))
        if c is not None:
            exprs[c] = C.ordinal_prefix(F.col(f"`{c}`"), strict=ordinal_strict)
    for raw_name in P.RAW_FLAGS:
        c = find_column(df, C.normalize_name(raw_name))
        if c is not None:
            exprs[c] = C.yes_no_flag(F.col(f"`{c}`"))
    df = df.withColumns(exprs)
    df = C.normalize_column_names(df)
    exprs = {}
    if "lead_source" in df.columns:
        src = C.cleaned_lead_source(F.col("lead_source"))
        kept = source_levels if source_levels is not None else (top_sources or [])
        exprs["lead_source"] = C.bucket_top_values(src, kept)
    for c in P.ACTIVITY_COLUMNS:
        if c in df.columns:
            exprs[c] = C.recode(F.col(c), P.ACTIVITY_RECODES)
    for c, mapping in (("country", P.COUNTRY_SENTINELS),
                       ("specialization", P.SPECIALIZATION_RECODES),
                       (P.REFERRAL_CHANNEL_COLUMN, P.REFERRAL_CHANNEL_RECODES),
                       (P.MOTIVATION_COLUMN, P.MOTIVATION_RECODES),
                       ("lead_profile", P.LEAD_PROFILE_RECODES),
                       ("city", P.CITY_RECODES)):
        if c in df.columns:
            exprs[c] = C.recode(F.col(c), mapping)
    return df.withColumns(exprs)


def _identifier_names(df: DataFrame) -> list[str]:
    """Identifier names in the table's own spelling (raw export or normalized)."""
    out = []
    for raw, norm in zip(P.RAW_IDENTIFIERS, P.IDENTIFIERS):
        out.append(raw if raw in df.columns else norm)
    return out


def clean_basic(raw: DataFrame, *, flags: list[str] | None = None,
                label: str = P.LABEL) -> DataFrame:
    """Scheduled recipe for a landed batch: lenient identifier drop, present flags
    encoded, names normalized, unlabeled rows removed."""
    flags = P.RAW_FLAGS if flags is None else flags
    df = C.drop_columns(raw, [c for c in P.RAW_IDENTIFIERS if c in raw.columns], strict=False)
    df = df.withColumns({f: C.yes_no_flag(F.col(f"`{f}`")) for f in flags if f in df.columns})
    df = C.normalize_column_names(df)
    return df.where(F.col(label).isNotNull()) if label in df.columns else df
