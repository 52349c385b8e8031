"""Cleaning jobs against their reference SQL, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.functions import cleaning as C
from leadlens.operators.cleaning import LeadCleaner, load_cleaner, top_values
from leadlens.plans import cleaning as Q
from tests.oracle import assert_same, duck

CASES = [
    ("drop_identifiers", Q.DROP_IDENTIFIERS_SQL),
    ("drop_unlabeled", Q.DROP_UNLABELED_SQL),
    ("warehouse_scan", Q.WAREHOUSE_SCAN_SQL),
    ("yes_no_flags", Q.YES_NO_FLAGS_SQL),
    ("ordinal_prefix", Q.ORDINAL_PREFIX_SQL),
    ("recode_lead_source", Q.RECODE_LEAD_SOURCE_SQL),
    ("recode_blog_sources", Q.RECODE_BLOG_SOURCES_SQL),
    ("null_country_sentinels", Q.NULL_COUNTRY_SENTINELS_SQL),
    ("recode_specialization", Q.RECODE_SPECIALIZATION_SQL),
    ("recode_referral_channel", Q.RECODE_REFERRAL_CHANNEL_SQL),
    ("recode_motivation", Q.RECODE_MOTIVATION_SQL),
    ("recode_activity", Q.RECODE_ACTIVITY_SQL),
    ("recode_placeholders", Q.RECODE_PLACEHOLDERS_SQL),
    ("top_k_lead_source", Q.TOP_K_LEAD_SOURCE_SQL),
    ("conversion_rate_by_source", Q.CONVERSION_RATE_BY_SOURCE_SQL),
    ("clean_leads_full", Q.CLEAN_LEADS_FULL_SQL),
    ("split_features_label", Q.SPLIT_FEATURES_LABEL_SQL),
    ("select_by_type", Q.SELECT_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(Q, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:4] + CASES[13:], ids=[c[0] for c in CASES[:4] + CASES[13:]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), duck(odd_dir), sql)


def test_value_rules(spark):
    df = spark.createDataFrame(
        [("Yes", "01.High", "WeBLOG", "Unknown"), ("No", "02.Medium", None, "unknown"),
         ("yes", "03.Low", "google", None), ("1", "04.x", "bing", "India"),
         (None, "1.High", "Live Chat", "Asia/Pacific Region"), (" Yes", None, "Company Blog", "x")],
        "flag string, idx string, src string, country string")
    out = df.select(C.yes_no_flag(F.col("flag")).alias("f"),
                    C.ordinal_prefix(F.col("idx")).alias("o"),
                    C.cleaned_lead_source(F.col("src")).alias("s"),
                    C.recode(F.col("country"), {"Unknown": None, "Asia/Pacific Region": None}).alias("c")
                    ).collect()
    assert [r.f for r in out] == [1, 0, 0, 0, 0, 0]
    assert [r.o for r in out] == [3.0, 2.0, 1.0, 4.0, 1.0, None]
    assert [r.s for r in out] == ["Referral Sites", None, "Google", "Organic Search", "Olark Chat",
                                  "Referral Sites"]
    assert [r.c for r in out] == [None, "unknown", None, "India", None, "x"]


def test_ordinal_strict_fails_on_text(spark):
    df = spark.createDataFrame([("Select",)], "idx string")
    assert df.select(C.ordinal_prefix(F.col("idx")).alias("o")).first().o is None
    with pytest.raises(Exception):
        df.select(C.ordinal_prefix(F.col("idx"), strict=True)).collect()


def test_drop_identifiers_strict_and_lenient(spark):
    df = spark.createDataFrame([("p", 1)], "prospect_id string, Prospect_ID int")
    with pytest.raises(ValueError):
        C.drop_identifiers(df, strict=True)
    assert C.drop_identifiers(df, strict=False).columns == ["Prospect_ID"]


def test_normalize_names():
    assert C.normalize_name(" Lead Source ") == "lead_source"
    assert C.normalize_name("A.b") == "a.b"


def test_top_k_counts_values_not_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("c",), ("b",), (None,), (None,), (None,)], "v string")
    assert top_values(df, "v", 2) == ["a", "b"]
    bucketed = df.select(C.bucket_top_values(F.col("v"), ["a", "b"]).alias("v")).collect()
    assert [r.v for r in bucketed] == ["a", "a", "Other", "b", "Other", "Other", "Other"]


def test_fitted_sources_reused_on_other_data(spark):
    train = spark.createDataFrame([("Google",), ("Google",), ("Direct",), ("bing",)], "lead_source string")
    cleaner = LeadCleaner.fit(train, k=1)
    again = load_cleaner(cleaner.to_json())
    assert again.top_sources == ["Google"]
    other = spark.createDataFrame([("Direct", "x", 1)], "lead_source string, prospect_id string, lead_number int")
    assert again.transform(other).first().lead_source == "Other"
