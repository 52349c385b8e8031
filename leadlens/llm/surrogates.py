"""Replacement of personal data by surrogates of the same kind and form.

E-mail and IP addresses, account, card, social security and phone numbers, secrets, and
names after a title or with a common first name are found by one pattern. Letters and
digits are enciphered in place with a secret key: each becomes another of its own
alphabet, so script, case, length and punctuation stay, equal values get equal surrogates
in every document and different values different ones, whatever else a corpus holds.
In names, vowels become vowels and consonants become consonants, and an ending shows the gender.
Whoever has the key can restore the values.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.tables import read_table

EMAIL = r"[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
IP_ADDRESS = rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])"
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
GROUPED = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}"
#: With a country code and any or no grouping, but no decimal number.
GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?"
INTERNATIONAL = (
    r"(?!\+\d+\.\d{1,7}(?![.-]?\d))"
    rf"(?:\+[17](?:{GAP}\d){{10}}|(?=(?:\+\d|{GAP}\d){{9}})(?!\+[17]){COUNTRY}(?:{GAP}\d){{6,12}})"
)
#: In pairs after a first 0, as long as no further pairs make it a list of numbers.
PAIRS = (
    r"(?<!\d\d[ .-])0(?:\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
    r"|\d{1,2}[ /-]\d{3}(?: \d\d){2}|\d{3}[ /-]\d\d(?: \d\d){2})(?![ .-]\d\d(?!\d))"
)
PHONE = rf"(?:{GROUPED}|{INTERNATIONAL}|{PAIRS})(?![\p{{L}}\p{{N}}])"
#: Of any length, and with all parts of a token that points divide.
SECRET = (
    r"(?=[A-Za-z0-9+/_-]{16})(?<=(?i:token|secret|password|passwd|key)[\"']?[ ]?[=:][ ]?[\"']?)"
    r"[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9+/_-]{16,}+)*+"
)
#: With the check digits that account numbers can have, and mostly digits.
ACCOUNT = (
    r"(?=(?:[A-Z ]*\d){10})[A-Z]{2}(?:0[2-9]|[1-8]\d|9[0-8])(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
)
SOCIAL_SECURITY = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\p{N}]|-\d)"
GROUP = "[0-9A-Fa-f]{1,4}"
IPV6_ADDRESS = (
    rf"(?:(?:{GROUP}:){{7}}{GROUP}|(?=[A-Fa-f:]*\d)(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])"
)
MALE, FEMALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
TITLE = rf"(?:{MALE}|{FEMALE}|Dr|Prof|Mx)\.?"
#: Common first names, by which names without a title are found.
MALE_NAMES = (
    "Adam|Alan|Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|"
    "Francisco|Frank|George|Giovanni|Hans|Henry|Jack|Jacques|James|Jason|John|Jonathan|Jorge|Joseph|José|Juan|Jürgen|"
    "Karl|Kevin|Klaus|Luis|Martin|Matthew|Michael|Miguel|Nicholas|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|"
    "Robert|Ryan|Samuel|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang|Алексей|Андрей|Дмитрий|Иван|Сергей"
)
FEMALE_NAMES = (
    "Alice|Amanda|Amy|Ana|Angela|Anna|Anne|Barbara|Carmen|Catherine|Christine|Elena|Elizabeth|Emily|Emma|Françoise|"
    "Hannah|Helen|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Katherine|Laura|Linda|Lisa|Lucía|Margaret|Maria|"
    "María|Marie|Martha|Mary|Michelle|Monika|Nancy|Nicole|Olivia|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|"
    "Sophie|Susan|Ursula|Анна|Елена|Мария|Наталья|Ольга"
)
FIRST_NAME = rf"(?:{MALE_NAMES}|{FEMALE_NAMES})"
WORD = r"\p{Lu}[\p{L}'-]{1,40}"
NAME = rf"(?:(?:{TITLE} ){{1,3}}{WORD}(?: {WORD}){{0,2}}|(?=\p{{Lu}}){FIRST_NAME}(?: (?:{FIRST_NAME}|\p{{Lu}}\.))? {WORD})"
#: No entity starts within a word.
STARTS = r"(?<![\p{L}\p{N}_])"
ENTITY = f"{STARTS}(?:{EMAIL}|{SECRET}|{IP_ADDRESS}|{IPV6_ADDRESS}|{ACCOUNT}|{CARD}|{SOCIAL_SECURITY}|{PHONE}|{NAME})"

HEXADECIMAL = ["0123456789", "abcdef", "ABCDEF"]
ALPHABETS = [
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ",
]
ALPHABETS += [a.upper() for a in ALPHABETS[1:]]
#: Vowels and consonants of names.
SOUNDS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àáâãäåæèéêëìíîïòóôõöøùúûüýÿœāăąēęěīįőūůű", "çñćčďđğłńňřśşšťźżž",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь", "ёіїє", "ґђјљњћџў",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ",
]
SOUNDS += [a.upper() for a in SOUNDS]
#: What surrogates of names end in, in Latin and in Cyrillic script: first names of men and women, and surnames.
ENDINGS = {"m": ("n", "н"), "f": ("na", "на"), "s": ("er", "ко")}
#: The setting that holds the key; its name makes Spark hide the value where it lists settings.
KEY_SETTING = "spark.leadlens.surrogates.secret"
#: Characters that are enciphered before they are added to the rest, so that long values take little copying.
PIECE = 512


def encipher(value: Column, key: str, alphabets: list[str]) -> Column:
    """Replace each letter and digit by another of its alphabet; different values stay different.

    The shift of a character depends on all before it, in one pass from either end.
    """
    letters = F.array(*map(F.lit, alphabets))

    def one_way(text: Column, way: str) -> Column:
        def step(state: Column, c: Column) -> Column:
            own = F.get(F.filter(letters, lambda a: F.contains(a, c)), F.lit(0))
            place = F.pmod(F.instr(own, c) - 1 + state["seen"], F.length(own)).cast("int") + 1
            return F.struct(
                F.xxhash64(state["seen"], F.lower(c)).alias("seen"),
                F.concat(state["out"], F.coalesce(F.substring(own, place, F.lit(1)), c)).alias("out"),
            )

        def add(state: Column, piece: Column) -> Column:
            return F.aggregate(
                F.filter(F.split(piece, ""), lambda c: c != ""),
                F.struct(state["seen"].alias("seen"), F.lit("").alias("out")),
                step,
                lambda new: F.struct(new["seen"].alias("seen"), F.concat(state["out"], new["out"]).alias("out")),
            )

        start = F.struct(F.xxhash64(F.lit(key), F.lit(way)).alias("seen"), F.lit("").alias("out"))
        return F.aggregate(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), start, add)["out"]

    return F.reverse(one_way(F.reverse(one_way(value, "forth")), "back"))


def address_surrogate(value: Column, key: str) -> Column:
    """Another IPv4 address, by four rounds that each change one half by the other."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))

    def mixed(state: Column, turn: Column) -> Column:
        changed = state["left"].bitwiseXOR(F.pmod(F.xxhash64(F.lit(key), state["right"], turn), F.lit(1 << 16)).cast("int"))
        return F.struct(state["right"].alias("left"), changed.alias("right"))

    halves = F.struct((parts[0] * 256 + parts[1]).alias("left"), (parts[2] * 256 + parts[3]).alias("right"))
    out = F.aggregate(F.sequence(F.lit(1), F.lit(4)), halves, mixed)
    numbers = [F.floor(out["left"] / 256), out["left"] % 256, F.floor(out["right"] / 256), out["right"] % 256]
    return F.concat_ws(".", *(n.cast("string") for n in numbers))


def card_surrogate(value: Column, key: str) -> Column:
    """Another card number of the same issuer digit; its checksum is right if the old one was."""

    def checksum(text: Column) -> Column:
        digits = F.filter(F.split(F.reverse(F.regexp_replace(text, "[^0-9]", "")), ""), lambda d: d != "")
        doubled = F.transform(
            digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int"))
        )
        return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, b: a + b)

    body = F.substring(value, F.lit(1), F.length(value) - 1)
    new = F.concat(F.left(value, F.lit(1)), encipher(F.substring(body, F.lit(2), F.length(body)), key, ALPHABETS))
    last = F.pmod(F.right(value, F.lit(1)).cast("long") + checksum(body) - checksum(new), F.lit(10))
    return F.concat(new, last.cast("string"))


def account_surrogate(value: Column, key: str) -> Column:
    """Another account number of the same country; its check digits are right if the old ones were."""
    country, given = F.left(value, F.lit(2)), F.substring(value, 3, 2).cast("int")

    def expected(body: Column) -> Column:
        signs = F.filter(F.split(F.concat(body, country, F.lit("00")), ""), lambda c: F.trim(c) != "")

        def step(rest: Column, c: Column) -> Column:
            return F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

        return 98 - F.aggregate(signs, F.lit(0), step)

    body = F.substring(value, F.lit(5), F.length(value))
    new = encipher(body, key, ALPHABETS)
    check = F.pmod(given - expected(body) + expected(new) - 2, F.lit(97)) + 2
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)


def name_surrogate(value: Column, key: str) -> Column:
    """A made-up name after the same titles: of the same gender and script, with the same surname for relatives."""
    titles = F.regexp_extract(value, rf"^(?:{TITLE} )*", 0)
    words = F.split(F.substring(value, F.length(titles) + 1, F.length(value)), " ")
    gender = (
        F.when(titles.rlike(rf"(?:^| )(?:{FEMALE})\.? "), "f").when(titles.rlike(rf"(?:^| )(?:{MALE})\.? "), "m")
        .when(words[0].rlike(f"^(?:{FEMALE_NAMES})$"), "f").when(words[0].rlike(f"^(?:{MALE_NAMES})$"), "m")
    )

    def renamed(word: Column, i: Column) -> Column:
        role = F.when(i == F.size(words) - 1, "s").when(~F.endswith(word, F.lit(".")), gender)
        ending = F.lit("")
        for kind, (latin, cyrillic) in ENDINGS.items():
            ending = F.when(role == kind, F.when(word.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)).otherwise(ending)
        return F.concat(encipher(word, key, SOUNDS), F.when(F.upper(word) == word, F.upper(ending)).otherwise(ending))

    return F.concat(titles, F.array_join(F.transform(words, renamed), " "))


def surrogate(value: Column, key: str) -> Column:
    """The replacement of one entity that ENTITY has found."""
    top = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    email = F.concat(encipher(F.substring(value, F.lit(1), F.length(value) - F.length(top)), key, ALPHABETS), top)
    country = F.regexp_extract(value, rf"^(?:{COUNTRY}[ .-]?)?", 0)
    number = F.concat(country, encipher(F.substring(value, F.length(country) + 1, F.length(value)), key, ALPHABETS))
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(value.rlike(f"^{NAME}$"), name_surrogate(value, key))
        .when(value.rlike(f"^{IP_ADDRESS}$"), address_surrogate(value, key))
        .when(value.rlike(f"^{ACCOUNT}$"), account_surrogate(value, key))
        .when(value.rlike(f"^{CARD}$"), card_surrogate(value, key))
        .when(value.rlike(rf"^(?:[0-9a-f]+|[0-9A-F]+|{IPV6_ADDRESS})$"), encipher(value, key, HEXADECIMAL))
        .otherwise(number)
    )


def session_key(spark: SparkSession) -> str:
    """The key that the session's settings hold; without one a new key, so that nobody can restore the values."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace all personal data in text_col; other columns and all other text stay as they are.

    The same key gives the same surrogates again, in any corpus. Null texts stay null, and adds
    `n_replaced`, the number of replaced entities (in place of a column of that name).
    """
    text = F.col(text_col)
    found = docs.withColumn("n_replaced", F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array()))
    between = F.split(text, ENTITY)
    new = F.transform(
        F.arrays_zip(F.col("n_replaced").alias("entity"), F.slice(between, 2, F.size(between)).alias("after")),
        lambda pair: F.concat(surrogate(pair["entity"], key), pair["after"]),
    )
    replaced = F.when(F.size("n_replaced") > 0, F.concat(between[0], F.array_join(new, ""))).otherwise(text)
    return found.withColumns({text_col: replaced, "n_replaced": F.size("n_replaced")})


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data, by ``key`` or else that of the session."""
    return replace_entities(read_table(spark, data_dir, "documents"), key or session_key(spark))
