"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

Valid card numbers, phone numbers, US social security numbers, IPv4 addresses,
dates and e-mail names are replaced by others of the same format. The
replacement is a keyed Feistel permutation of the values of that format: two
documents that name the same value still name the same pseudonym, different
values never collide, and only the holder of the key can map them back.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# Dates from 1900-01-01 to 2100-01-02 are permuted: 319 * 229 days.
DAY_FACTORS = (319, 229)

# Patterns start only where the preceding character cannot belong to the value,
# which also keeps matching linear in very long words. A host has at most 127
# labels of 63 characters, because the regex engine goes one call deeper for
# each, and the name before it 64 characters.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,63}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?:(?=T\d)|(?![\w-]))|\d{2}\.\d{2}\.\d{4}(?![\w-])"
            r"|(?<!/)\d{1,2}/\d{1,2}/\d{4}(?![\w/-]))",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?:(?<![\w+])\+\d{1,3}[ .-]?|(?<![\w.-])(?:1[ .-])?)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
             r"|(?<![\w+])\+\d{8,15}(?![\w-])",
}
# Cards come in groups of four digits, in groups of 4, 6 and 4 or 5, or unbroken. Digits in other groups count only
# if no usual card starts among them. No reading goes on into a value of another kind.
_FOURS = r"\d{4}(?:[ -]\d{4}){3}"
_SIXES = r"\d{4}[ -]\d{6}[ -](?!\d{4}[ -]\d{6}[ -])\d{4,5}(?![\w-])"
_NEXT = "[ -](?!" + "|".join([*PATTERNS.values(), _SIXES]) + ")"
_RUN = rf"\d{{4}}(?:{_NEXT}\d{{4}}){{3,}}(?:{_NEXT}\d{{3}})?"
_OTHER = rf"\d(?:(?:{_NEXT}(?!{_FOURS}|\d{{13}}))?\d){{12,18}}"
PATTERNS["card"] = rf"(?<![\w-])(?:{_RUN}|{_SIXES}|\d{{6}}[ -]\d{{13}}|\d{{13,19}}|{_OTHER})(?![\w-])"
ANY = "|".join(PATTERNS.values())
_WINDOW = 60


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(value: Column, left: Column, right: Column, key: str, tweak: str) -> Column:
    """Keyed permutation of the integers from 0 to ``left * right`` - 1 (a Feistel network)."""

    def mixed(half: Column, step: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(tweak), step.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")

    def turn(s: Column, step: Column) -> Column:
        odd = step % 2 == 1
        return F.struct(
            F.when(odd, F.pmod(s["l"] + mixed(s["r"], step), left)).otherwise(s["l"]).alias("l"),
            F.when(odd, s["r"]).otherwise(F.pmod(s["r"] + mixed(s["l"], step), right)).alias("r"))

    start = F.struct(F.floor(value / right).cast("long").alias("l"), (value % right).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["l"] * right + s["r"])


def _power(base: int, digits: Column) -> Column:
    return F.round(F.pow(F.lit(float(base)), digits)).cast("long")


def _permuted_digits(digits: Column, base: int, key: str, tweak: str) -> Column:
    """Permute strings of up to 18 decimal or 12 base-36 digits, keeping their length."""
    def sized(radix: Column) -> Column:
        value = F.conv(digits, base, 10).cast("long")
        return permuted(value, radix["left"], radix["right"], key, tweak)

    n = F.length(digits)
    radix = F.struct(_power(base, F.ceil(n / 2)).alias("left"), _power(base, F.floor(n / 2)).alias("right"))
    return F.lower(F.lpad(F.conv(_bound(radix, sized).cast("string"), 10, base), n, "0"))


def _refilled(shape: Column, fillings: Column, kind: str) -> Column:
    """``shape`` with its characters of class ``kind`` replaced, in order, by those of ``fillings``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(s: Column, char: Column) -> Column:
        fill = char.rlike(kind)
        return F.struct(F.concat(s["out"], F.when(fill, F.substr(fillings, s["at"], F.lit(1))).otherwise(char)).alias("out"),
                        (s["at"] + fill.cast("int")).alias("at"))

    return F.aggregate(F.split(shape, ""), start, step, lambda s: s["out"])


def _check_digit(payload: Column) -> Column:
    """The Luhn digit that completes ``payload``."""
    def added(total: Column, i: Column) -> Column:
        digit = F.substr(payload, F.length(payload) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), added)
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    def completed(payload: Column) -> Column:
        return _refilled(value, F.concat(payload, _check_digit(payload)), "[0-9]")

    def renewed(digits: Column) -> Column:
        inner = _permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), 10, key, "card")
        valid = _check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1))
        return F.when((F.length(digits) >= 13) & valid, _bound(F.concat(F.left(digits, F.lit(1)), inner), completed))

    return _bound(F.regexp_replace(value, "[ -]", ""), renewed)


def _cards(value: Column, key: str) -> Column:
    """``value`` with its valid cards replaced, also where other numbers stand beside them.

    In a run of four-digit groups a card may start at every group; one of 19
    digits ends in a group of three. A number of 13 digits after one of six
    may be a card of its own. Long runs are read in windows of _WINDOW groups
    and the three after them, so that the work grows with their length.
    """
    def reading(at: Column, size: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), size.cast("int").alias("size"))

    def tried(s: Column, r: Column) -> Column:
        new = F.when(r["at"] > s["done"], _card(F.substr(s["text"], r["at"], r["size"]), key))
        return _bound(new, lambda card: F.when(card.isNull(), s).otherwise(F.struct(
            F.overlay(s["text"], card, r["at"]).alias("text"), (r["at"] + r["size"] - 1).alias("done"))))

    def read(window: Column) -> Column:
        n = F.length(window)
        in_run = F.concat(F.transform(F.sequence(F.lit(1), n - 18, F.lit(5)), lambda at: reading(at, F.lit(19))),
                          F.array(reading(F.when(n % 5 == 3, n - 22).otherwise(0), F.lit(23))))
        readings = F.when(window.rlike(f"^{_FOURS}"), in_run).when(
            n >= 13, F.array(reading(F.lit(1), n), reading(F.lit(8), F.lit(13)))).otherwise(F.array().cast("array<struct<at:int,size:int>>"))
        return F.aggregate(readings, F.struct(window.alias("text"), F.lit(0).alias("done")), tried)

    def in_windows(groups: Column) -> Column:
        def moved(s: Column, _: Column) -> Column:
            last = s["next"] + _WINDOW + 3 > F.size(groups)

            def written(found: Column) -> Column:
                taken = F.when(last, F.size(groups)).otherwise(F.greatest(F.lit(_WINDOW), F.ceil(found["done"] / 5).cast("int")))
                return F.struct(F.concat(s["out"], F.when(last, found["text"]).otherwise(F.left(found["text"], taken * 5))).alias("out"),
                                (s["next"] + taken).alias("next"))

            return F.when(s["next"] > F.size(groups), s).otherwise(
                _bound(read(F.array_join(F.slice(groups, s["next"], _WINDOW + 3), "")), written))

        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(groups) / _WINDOW)),
                           F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), moved, lambda s: s["out"])

    return _bound(F.when(value.rlike(f"^{_FOURS}"), F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))).otherwise(F.array(value)),
                  in_windows)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted, so a number has one pseudonym with and without its country prefix."""
    def renewed(digits: Column) -> Column:
        n = F.length(digits)
        kept = F.when(n >= 10, n - 10).otherwise(2)
        own = _permuted_digits(F.substr(digits, kept + 1), 10, key, "phone")
        return _refilled(value, F.concat(F.left(digits, kept), own), "[0-9]")

    return _bound(F.regexp_replace(value, "[^0-9]", ""), renewed)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.substr(value, F.lit(a), F.lit(n)).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    index = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1).cast("long") * 9999 + serial - 1

    def written(new: Column) -> Column:
        front = F.floor(new / 9999)
        new_area = F.floor(front / 99) + 1
        parts = (new_area + F.when(new_area > 665, 1).otherwise(0), 3), (front % 99 + 1, 2), (new % 9999 + 1, 4)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), n, "0") for part, n in parts])

    return F.when(valid, _bound(permuted(index, F.lit(898 * 99), F.lit(9999), key, "ssn"), written))


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    index = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)

    def dotted(new: Column) -> Column:
        return F.concat_ws(".", *[F.shiftright(new, n).bitwiseAND(F.lit(255)).cast("string") for n in (24, 16, 8, 0)])

    return F.when(F.forall(octets, lambda o: o < 256),
                  _bound(permuted(index, F.lit(65536), F.lit(65536), key, "ip"), dotted))


def _date(value: Column, key: str) -> Column:
    """Dates with slashes name the month first, or the day if the first number can be no month.

    Those with the day first are permuted on until the new one can be read in
    no other way either, so that no two dates get the same text.
    """
    left, right = DAY_FACTORS
    first = F.lit(FIRST_DAY).cast("date")
    day_first = value.contains("/") & (F.substring_index(value, "/", 1).cast("int") > 12)
    short = F.length(value) < 10

    def moved(s: Column, _: Column) -> Column:
        def checked(new: Column) -> Column:
            return F.struct(new.alias("day"), (~day_first | (F.dayofmonth(F.date_add(first, new)) > 12)).alias("done"))

        return F.when(s["done"], s).otherwise(
            _bound(permuted(s["day"], F.lit(left), F.lit(right), key, "date").cast("int"), checked))

    def written(day: Column) -> Column:
        new = F.date_add(first, day)
        return (F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd"))
                .when(value.contains("."), F.date_format(new, "dd.MM.yyyy"))
                .when(day_first & short, F.date_format(new, "d/M/yyyy")).when(day_first, F.date_format(new, "dd/MM/yyyy"))
                .when(short, F.date_format(new, "M/d/yyyy")).otherwise(F.date_format(new, "MM/dd/yyyy")))

    def renewed(index: Column) -> Column:
        start = F.struct(index.alias("day"), F.lit(False).alias("done"))
        new = F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, moved, lambda s: s["day"])
        return F.when(index.between(0, left * right - 1), _bound(new, written))

    parsed = F.coalesce(*[F.try_to_date(value, form) for form in ("yyyy-MM-dd", "dd.MM.yyyy", "M/d/yyyy", "d/M/yyyy")])
    return _bound(F.datediff(parsed, first), renewed)


def _email(value: Column, key: str) -> Column:
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    letters = F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
    pieces = F.transform(F.regexp_extract_all(letters, F.lit("[a-z0-9]{1,12}"), F.lit(0)),
                         lambda piece: _permuted_digits(piece, 36, key, "email"))
    return F.concat(_refilled(name, F.array_join(pieces, ""), "[A-Za-z0-9]"), F.lit("@"), host)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every valid personal value replaced by its pseudonym.

    Text around the values stays byte for byte as it was; look-alikes that
    fail validation (a wrong check digit, an impossible date) stay too. NULL
    stays NULL.
    """
    kinds = {"email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "phone": _phone, "card": _cards}

    def replaced(value: Column) -> Column:
        new = F.when(value.contains("@"), _email(value, key))
        for kind, function in kinds.items():
            if kind != "email":
                new = new.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), function(value, key))
        return F.coalesce(new, value)

    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replaced)
    around = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(around, values, lambda a, v: F.concat(a, F.coalesce(v, F.lit("")))), "")
    # Most texts have neither digits side by side nor an @; the full patterns are tried on the rest only.
    return F.when(text.rlike("[0-9][0-9.]|@") & text.rlike(ANY), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; other columns and all rows are kept."""
    return docs.withColumn("text", pseudonymised(F.col("text"), key))


def secret_key() -> str:
    """The key in PSEUDONYM_KEY, or a random one that links values within one run only and that nobody can know."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def document_pseudonyms(spark, input_dir: str) -> DataFrame:
    """Every document with its personal values replaced: (doc_id, text)."""
    return pseudonymise(spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text"), secret_key())
