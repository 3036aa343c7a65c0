"""Format-preserving pseudonyms for personal data in texts.

Emails, phone and card numbers, social security numbers, IP addresses, dates and access keys
are replaced by others of the same format. Each is permuted by a keyed Feistel network over
the numbers of its format: equal values stay equal in all documents, different ones stay different, and
without the key nothing leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import free_name

ROUNDS = 8
DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

DATE = r"(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?!\d)"
IP = rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
SSN = r"\d{3}-\d{2}-\d{4}(?![\d-])"
# What may stand between two digits of an international number; a date, address or social security
# number behind it is none of its digits.
BETWEEN = rf"(?: ?\(|\)[ .-]?|[ ./-](?!{DATE}|{IP}|{SSN}))?"

# In the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",  # possessive: no recursion however long
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?=[a-f]*\d)[0-9a-f]{18,64})(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.]){IP}",
    "date": rf"(?<!\d){DATE}",
    "ssn": rf"(?<![\d-]){SSN}",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # Behind +1 stand ten digits; a number of ten or more digits written together is whole.
    "international": rf"(?<![\d+])\+(?:1(?:{BETWEEN}\d){{10}}|[1-9]\d{{9,14}}|[1-9](?:{BETWEEN}\d){{6,13}}\d)(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY = "|".join(PATTERNS.values())
PHONE = r"^(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # their product is the number of days up to 2099-12-31


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: Column) -> Column:
    """Permute the pairs of numbers below ``sizes``; every ``kind`` has a permutation of its own.

    Each round adds a keyed hash of one half to the other, which can be undone.
    """
    def masked(half: Column, other: Column, i: Column, size: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), kind, *(x.cast("string") for x in (*sizes, i, other)))
        return (half + F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")) % size

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(masked(s.l, s.r, i, sizes[0]).alias("l"), s.r.alias("r"))).otherwise(
            F.struct(s.l.alias("l"), masked(s.r, s.l, i, sizes[1]).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(text: Column, base: int, key: str, kind: Column) -> Column:
    """Permute the strings of up to 18 lower-case digits of ``base`` among those of their length."""
    size, half = F.length(text), F.floor(F.length(text) / 2).cast("int")
    number = lambda part: F.coalesce(F.conv(F.when(part != "", part), base, 10).cast("long"), F.lit(0).cast("long"))
    sizes = tuple(F.pow(F.lit(base), n).cast("long") for n in (half, size - half))
    new = feistel(number(F.substr(text, F.lit(1), half)), number(F.substr(text, half + 1)), sizes, key, kind)
    back = lambda value, n: F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), n, F.lit("0"))
    return F.concat(F.when(half > 0, back(new["l"], half)).otherwise(""), back(new["r"], size - half))


def _runs(text: Column, runs: dict[str, tuple[str, int]], key: str, kind: str) -> Column:
    """Permute each run of up to 16 characters of an alphabet; other characters stay."""
    pattern = "|".join(f"{run}{{1,16}}" for run in runs) + "|."

    def one(run: Column, i: Column) -> Column:
        out = run
        for chars, (alphabet, base) in runs.items():
            digits = permute_digits(F.translate(run, alphabet, DIGITS[:base]), base, key,
                                    F.concat(F.lit(kind + chars), i.cast("string")))
            out = F.when(run.rlike(f"^{chars}+$"), F.translate(digits, DIGITS[:base], alphabet)).otherwise(out)
        return out

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), one), "")


def _put(digits: Column, into: Column) -> Column:
    """``into`` with its digits replaced in order."""
    state = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(into, ""), state, lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s.out, F.substr(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s.out, c).alias("out"), s["at"].alias("at"))), lambda s: s.out)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERNS``; a number or date that isn't valid stays."""
    kind = F.lit
    digits = F.regexp_replace(value, "[^0-9]", "")
    national = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(0)
    phone = F.concat(F.substr(digits, F.lit(1), national), permute_digits(F.substr(digits, national + 1), 10, key, kind("phone")))
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, kind("card"))
    card = F.concat(body, F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda c: F.call_function("luhn_check", F.concat(body, c))), F.lit(0)))
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    word = F.lit(65536).cast("long")
    ip = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (word, word), key, kind("ip"))
    ip = F.concat_ws(".", *(x.cast("string") for half in (ip["l"], ip["r"]) for x in (F.shiftright(half, 8), half % 256)))

    def date(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit(FIRST_DAY).cast("date"))
        new = feistel(F.floor(day / DAYS[1]), day % DAYS[1], tuple(F.lit(n).cast("long") for n in DAYS), key, kind("date"))
        return F.coalesce(F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (new["l"] * DAYS[1] + new["r"]).cast("int")), form), value)

    letters = {"[a-z]": ("abcdefghijklmnopqrstuvwxyz", 26), "[A-Z]": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26), "[0-9]": (DIGITS[:10], 10)}
    return (F.when(value.contains("@"), F.concat(_runs(F.substring_index(value, "@", 1), letters, key, "email"),
                                                 F.lit("@"), F.substring_index(value, "@", -1)))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _runs(
                F.substr(value, F.lit(5)), {"[0-9A-Z]": (DIGITS.upper(), 36)}, key, "secret")))
            .when(value.rlike("^[0-9a-f]*[a-f][0-9a-f]*$"), _runs(value, {"[0-9a-f]": (DIGITS[:16], 16)}, key, "secret"))
            .when(value.rlike(r"^(\d+\.){3}\d+$"), ip)
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date("yyyy-MM-dd"))
            .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), date("dd.MM.yyyy"))
            .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), date("MM/dd/yyyy"))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _put(permute_digits(digits, 10, key, kind("ssn")), value))
            .when(value.startswith("+") | value.rlike(PHONE), _put(phone, value))
            .when(F.length(digits) > 19, _runs(value, {"[0-9]": (DIGITS[:10], 10)}, key, "secret"))
            .when(F.call_function("luhn_check", digits), _put(card, value))
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``, the number of replacements.

    The other columns and all rows stay; null texts stay null. Card numbers must pass the Luhn
    check, and their pseudonyms do; dates must exist, between 1900 and 2099. Of emails, the
    part before the @ is replaced, of phone numbers the digits behind the country code. Spark shows literals in
    its plans, so keep plans and event logs where ``key`` may be seen.
    """
    some = F.col("text").rlike("[0-9@]")
    found = F.when(some, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    old, made = free_name(docs, "found"), free_name(docs, "made")
    new = F.transform(old, lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(F.split("text", ANY, -1), made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(old, made, lambda a, b: a != b), lambda x: x))
    hit = F.size(old) > 0
    return docs.withColumn(old, found).withColumn(made, F.when(hit, new)).select(
        *[F.when(hit, joined).otherwise(F.col(c)).alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "replaced"],
        F.when(hit, changed).otherwise(0).alias("replaced"))
