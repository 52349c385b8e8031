"""Operators on single texts, against plain Python and public libraries."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from leadlens.llm import bpe, language_id, repetition, surrogates, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n\n", "it's we'll 'tis x''s I'd'", "naïve café 漢字 😀 ok", "a" * 3000, "ab " * 400, "tab\t\tend  \n x",
    "one two three four five six\none two three four five six\nand more words here now", "### $$ 100% <b>&</b>", "A-Z 1234 5,6",
]


@pytest.fixture(scope="module")
def texts(spark):
    """Null, empty, long and repeated texts, a null id, and columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "x"), (None, "no id here", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, score string")


def test_token_ids_equal_the_public_library(texts):
    ranks = bpe.read_ranks(bpe.rank_file(os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(texts, ranks), ranks).collect()
    assert len(rows) == texts.count()
    for row in rows:
        text = "no id here" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode() and row.n_tokens == len(row.token_ids) // 4


def test_repetition_measures_equal_plain_counts(texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in repetition.repetition_measures(texts.where("doc_id IS NOT NULL")).collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert (row.n_dup_lines, row.word_chars) == (len(lines) - len(set(lines)), sum(map(len, words)))


def test_languages_of_held_out_texts(spark):
    known = {"en": "the cat and the dog went home", "de": "der hund und die katze gingen heim"}
    rows = [(i, f"{t} {i}", lang) for i in range(60) for lang, t in known.items()]
    docs = spark.createDataFrame([(2 * k, t, lang) for k, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    trees = language_id.train_on_documents(docs)
    new = spark.createDataFrame(
        [(1, "the dog and the cat"), (2, "die katze und der hund"), (3, None), (4, "12 34"), (5, "")], "doc_id long, text string"
    )
    found = {r.doc_id: r.lang_pred for r in language_id.identify(new, trees).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert {r.doc_id for r in language_id.drop_unidentified(new, trees).collect()} == {1, 2}
    assert language_id.train_on_documents(docs.where("false")) is None
    assert {r.lang_pred for r in language_id.identify(new, None).collect()} == {"en", "und"} - {"en"}


def test_toxicity_of_held_out_texts():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    words = [a + b for a in "ba de fi go ku".split() for b in "la me ni ro su".split()]

    def text(toxic: bool) -> str:  # made-up words; "grumf" stands for an insult
        chosen = [*rng.choice(words, 60)]
        return " ".join(chosen[:30] + ["grumf"] * bool(toxic) + chosen[30:])

    labels = np.arange(1200) % 2 == 0
    reader, scale, offset = toxicity.train(pa.array([text(t) for t in labels]), labels)
    block = next(toxicity.text_blocks(pa.array([text(True), text(False), "", None])))
    scores = toxicity.sigmoid(scale * np.clip(toxicity.worst_windows(reader, block), -20, 20) + offset)
    assert scores[0] > 0.9 > 0.1 > scores[1] and max(scores[2:]) < 0.3


def test_surrogates_keep_form_and_identity(spark):
    # All personal data below is made up for this test.
    rows = [
        (1, "Mail ann.lee7@mail7.example.com, again ann.lee7@mail7.example.com; bob@mail7.example.com"),
        (2, "ann.lee7@mail7.example.com +1 (017) 555-7713 97.51.17.173 4539578763621486"),
        (3, "Mr. John Smith met Mrs. Anna Smith. Г-н Иван Петров"),
        (4, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'),
        (5, None), (6, ""), (7, "nothing here, 12.5.2020"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_replaced", F.lit("x"))
    new = {r.doc_id: r for r in surrogates.replace_entities(docs, "secret").collect()}
    assert [new[i].n_replaced for i in range(1, 8)] == [3, 4, 3, 1, 0, 0, 0]
    assert (new[5].text, new[6].text, new[7].text) == (None, "", rows[6][1])
    mails = re.findall(r"\S+@[\w.]+", new[1].text) + re.findall(r"\S+@[\w.]+", new[2].text)
    assert mails[0] == mails[1] == mails[3] != mails[2] and "ann" not in mails[0]
    assert re.fullmatch(r"\S+ \+1 \(\d{3}\) \d{3}-\d{4} (\d{1,3}\.){3}\d{1,3} 4\d{15}", new[2].text)
    assert re.fullmatch(r"Mr\. \w+n (\w+) met Mrs\. \w+na \1\. Г-н [а-яА-Я]+н [а-яА-Я]+", new[3].text)
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[4].text) and new[4].text != rows[3][1]
    assert surrogates.replace_entities(docs.where("false"), "secret").count() == 0


def test_secrets_are_replaced_in_any_case_and_to_their_end(spark):
    # All secrets below are made up for this test.
    long, parts = "Ab3/" * 150, ["eyJhbGciOiJub25lIn0", "eyJ1c2VyIjoibm9ib2R5In0", "c2lnbmF0dXJlLW9mLW5vYm9keQ"]
    rows = [
        (1, 'EXPORT TOKEN = "9F3A8ECF7C5B09FE5949719B6B82BC43"; DONE', r'EXPORT TOKEN = "[0-9A-F]{32}"; DONE'),
        (2, f"Api_Key: {long} end", r"Api_Key: (?:[A-Z][a-z]\d/){150} end"),
        (3, f"secret={long * 300}.", r"secret=(?:[A-Z][a-z]\d/){45000}\."),
        (4, f"token: {'.'.join(parts)}.", r"token: \w{19}\.\w{23}\.\w{26}\."),
    ]
    for row in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string, form string"), "k").collect():
        old = rows[row.doc_id - 1][1]
        assert row.n_replaced == 1 and re.fullmatch(row.form, row.text)
        assert not any(old[i : i + 12] in row.text for i in range(len(old[:900]) - 12) if re.fullmatch(r"[\w/]{12}", old[i : i + 12]))


def test_phone_numbers_in_common_forms(spark):
    # All numbers below are made up for this test.
    phones = [
        "+14155551234", "+49 30 1234567", "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+33612345678", "+45 12 34 56 78",
        "+49 (0)30 1234567", "+55 11 91234-5678", "+7 916 123-45-67", "+1.4155551234", "044 668 18 00", "070-123 45 67", "0470 12 34 56",
        "+353 87 123 4567", "415-555-1234",
    ]
    others = [
        "+48.858093", "+3.14159265358", "+1000 2014", "01 02 03 04 05 06 07", "09 10 11 12 13 14", "01.02.2020 10:30",
        "2020-01-02 03:04:05 +0200 2020", "+12 34",
    ]
    docs = spark.createDataFrame([(i, f"Call {t}, or not.") for i, t in enumerate(phones + others)], "doc_id long, text string")
    for row in surrogates.replace_entities(docs, "k").collect():
        old = (phones + others)[row.doc_id]
        assert (row.doc_id, row.n_replaced) == (row.doc_id, int(row.doc_id < len(phones)))
        new = row.text.removeprefix("Call ").removesuffix(", or not.")
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old) and (new != old) == (row.doc_id < len(phones))
    assert surrogates.replace_entities(docs.where("doc_id = 0"), "k").first().text.startswith("Call +1")


def test_enciphering_is_one_to_one(spark):
    numbers = spark.range(10000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    assert numbers.select(surrogates.encipher(F.col("n"), "k", surrogates.ALPHABETS)).distinct().count() == 10000


def test_surrogates_do_not_depend_on_the_corpus(spark):
    # All names below are made up for this test.
    few = spark.createDataFrame([(1, "Mr. Smith"), (2, "MRS. Li met Mr. LI")], "doc_id long, text string")
    names = spark.range(5000).select((F.col("id") + 10).alias("doc_id"), F.concat(
        F.lit("Mr. S"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    alone = {r.doc_id: r.text for r in surrogates.replace_entities(few, "k").collect()}
    among = {r.doc_id: r.text for r in surrogates.replace_entities(few.unionByName(names), "k").collect()}
    assert alone == {i: among[i] for i in alone} and len(set(among.values())) == 5002
    assert all(r.text != among[r.doc_id] for r in names.collect())
    assert surrogates.replace_entities(few, "other").first().text != alone[1]


def test_names_and_numbers_of_more_kinds(spark):
    # All names and numbers below are made up for this test.
    rows = [
        ("Ask Dr. Anna Lee now", r"Ask Dr\. [A-Z]\w{3}na [A-Z]\w\wer now"),
        ("by John Q. O'Neil, who", r"by [A-Z]\w{3}n [A-Z]\. [A-Z]'[A-Z]\w{3}er, who"),
        ("Frau Prof. Ωμέγα", r"Frau Prof\. [Α-Ω][α-ωά-ώ]{4}er"),
        ("to DE89 3704 0044 0532 0130 00.", r"to DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d\."),
        ("to GB82WEST12345698765432", r"to GB\d\d[A-Z]{4}\d{14}"),
        ("SSN 219-09-9999", r"SSN \d{3}-\d\d-\d{4}"),
        ("from 2001:db8:85a3:0:0:8a2e:370:7334", r"from \d{4}:[a-f]{2}\d:\d\d[a-f]\d:\d:\d:\d[a-f]\d[a-f]:\d{3}:\d{4}"),
        ("ping fe80::1ff:fe23, ok", r"ping [a-f]{2}\d\d::\d[a-f]{2}:[a-f]{2}\d\d, ok"),
    ]
    others = ["Thanks, John", "at 12:30:45", "std::vector and abc::def", "IN 2020 THEY WENT HOME WITH", "WW22 THIS WORD LIST", "Dr. no"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([r[0] for r in rows] + others)], "doc_id long, text string")
    for r in surrogates.replace_entities(docs, "k").collect():
        if r.doc_id >= len(rows):
            assert (r.n_replaced, r.text) == (0, others[r.doc_id - len(rows)])
            continue
        old, form = rows[r.doc_id]
        assert r.n_replaced == 1 and r.text != old and re.fullmatch(form, r.text), r
        if account := re.search(r"(?:DE|GB)[\dA-Z ]+", r.text):
            digits = account[0].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1


def test_the_key_comes_from_the_session_or_is_new(spark):
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "made up for this test")
    try:
        assert surrogates.session_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)
