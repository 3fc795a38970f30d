"""Replace personal data by pseudonyms of the same format.

Card, phone and social security numbers, network addresses and dates are
checked, numbered within all values of their format and permuted there by a
Feistel network under a secret key.  Equal values get equal pseudonyms in
every document, different ones stay different, and a pseudonym passes the
same checks as the value.  Mail addresses have no such format: their name
part becomes a keyed hash and the domain stays.

A date with slashes is read as dd/MM/yyyy and, only where that is no date, as
MM/dd/yyyy.  The latter is a format of its own, of the days from the 13th on,
so that its pseudonyms are not mistaken for the former.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

CARD = r"(?<![0-9])[3-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{3,4}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9/-])(?:(?:1[7-9]|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]/[0-3][0-9]/(?:1[7-9]|20)[0-9]{2})(?![0-9/-])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ANY = "|".join((MAIL, CARD, PHONE, SOCIAL, ADDRESS, DATE))

#: The 400 years from 1700 on repeat in weekday and length; their days are 189 * 773.
FIRST_DAY, DATE_SIDES = "1700-01-01", (189, 773)
#: Of these, the days after the 12th of their month are 9 * 9833, in 4800 months.
LATE_SIDES, MONTHS = (9, 9833), 4800


def _luhn_sum(number: Column) -> Column:
    """Sum of the digits from the right, every second one doubled and cast out, starting with the last but one."""
    last = F.char_length(number)
    digit = lambda i: F.substring(number, last - i, F.lit(1)).cast("int")
    twice = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    each = F.transform(F.sequence(F.lit(0), last - 1), lambda i: F.when(i % 2 == 1, twice(digit(i))).otherwise(digit(i)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _refill(value: Column, digits: Column) -> Column:
    """`value` with its last digits replaced, in order, by `digits`; all other characters stay."""
    before = lambda i: F.char_length(F.regexp_replace(F.left(value, i), "[^0-9]", ""))
    kept = F.char_length(F.regexp_replace(value, "[^0-9]", "")) - F.char_length(digits)

    def put(i: Column) -> Column:
        own = F.substring(value, i, F.lit(1))
        return F.when(own.between("0", "9") & (before(i) > kept), F.substring(digits, before(i) - kept, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(value)), put), "")


def _digits(number: Column, size: int | Column) -> Column:
    return F.lpad(number.cast("string"), size, "0")


def _part(value: Column, n: int) -> Column:
    return F.split_part(value, F.lit("."), F.lit(n)).cast("long")


def _since_first(day: Column) -> Column:
    return F.datediff(day, F.lit(FIRST_DAY).cast("date"))


def _day(value: Column) -> Column:
    day_first = F.try_to_timestamp(value, F.lit("dd/MM/yyyy"))
    return _since_first(F.coalesce(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")), day_first).cast("date"))


def _late_number(value: Column) -> Column:
    """Number of an MM/dd/yyyy date among the days after the 12th of their month."""
    day = F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).cast("date")
    return _since_first(day) - 12 * (12 * (F.year(day) - int(FIRST_DAY[:4])) + F.month(day))


def _late_day(n: Column) -> Column:
    """The day with number `n` among the days after the 12th of their month."""
    first, n = F.lit(FIRST_DAY).cast("date"), n.cast("int")
    before = lambda month: _since_first(F.add_months(first, month)) - 12 * month
    near = F.floor(n * F.lit(MONTHS).cast("long") / (LATE_SIDES[0] * LATE_SIDES[1])).cast("int")  # at most one month off
    month = near + F.when(before(near) > n, -1).when(before(near + 1) <= n, 1).otherwise(0)
    return F.date_add(first, n + 12 * (month + 1))


def _kinds(value: Column, number: Column) -> list[tuple[str, Column, Column, tuple[Column | int, Column | int]]]:
    """Kind, whether a match is valid, its number among all values, and the two sides that the number has."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    phone, area = F.right(digits, F.lit(10)), F.left(digits, F.lit(3)).cast("long")
    code, exchange = F.substring(phone, 1, 3).cast("long"), F.substring(phone, 4, 3).cast("long")
    line = F.right(phone, F.lit(4)).cast("long")
    inner = F.char_length(digits) - 2  # the first digit names the issuer, the last is the check digit
    octets = [_part(value, n) for n in range(1, 5)]
    return [
        ("mail", value.contains("@"), F.lit(0), (1, 1)),
        ("card", value.rlike(f"^{CARD}$") & (_luhn_sum(digits) % 10 == 0), F.substring(digits, F.lit(2), inner).cast("long"),
         (10_000_000, F.pow(F.lit(10), inner - 7))),
        ("address", value.rlike(f"^{ADDRESS}$") & (F.greatest(*octets) < 256),
         ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3], (1 << 16, 1 << 16)),
        ("phone", value.rlike(f"^{PHONE}$") & (F.least(code, exchange) >= 200),
         ((code - 200) * 800 + exchange - 200) * 10_000 + line, (80_000, 80_000)),
        # area code or exchange begin with 0 or 1: never assigned, but written as phone numbers all the same
        ("unassigned phone", value.rlike(f"^{PHONE}$"),
         F.when(code < 200, code * 1000 + exchange).otherwise(200_000 + (code - 200) * 200 + exchange) * 10_000 + line,
         (60_000, 60_000)),
        ("social", value.rlike(f"^{SOCIAL}$") & area.between(1, 899) & (area != 666)
         & (F.substring(digits, 4, 2) != "00") & (F.right(digits, F.lit(4)) != "0000"),
         ((area - F.when(area > 666, 2).otherwise(1)) * 99 + F.substring(digits, 4, 2).cast("long") - 1) * 9999
         + F.right(digits, F.lit(4)).cast("long") - 1, (898 * 99, 9999)),
        ("date", value.rlike(f"^(?:{DATE})$") & _day(value).isNotNull(), _day(value).cast("long"), DATE_SIDES),
        # after "date", which takes the days up to the 12th
        ("month first", value.rlike(f"^(?:{DATE})$") & _late_number(value).isNotNull(), _late_number(value).cast("long"), LATE_SIDES),
    ]


def _permute(of: Column, key: str) -> Column:
    """The number's image: each half in turn is moved by a keyed hash of the other, within its side."""

    def moved(side: str, other: str, i: Column) -> Column:
        text = F.concat_ws("/", F.lit(key), of["kind"], of["a"], of["b"], i, other)
        return F.conv(F.left(F.sha2(text, 256), F.lit(14)), 16, 10).cast("long")

    start = F.struct(F.floor(of["number"] / of["b"]).cast("long").alias("l"), (of["number"] % of["b"]).alias("r"))
    step = lambda s, i: F.when(
        i % 2 == 0, F.struct(((s["l"] + moved("l", s["r"], i)) % of["a"]).alias("l"), s["r"].alias("r"))
    ).otherwise(F.struct(s["l"].alias("l"), ((s["r"] + moved("r", s["l"], i)) % of["b"]).alias("r")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["l"] * of["b"] + s["r"])


def _write(of: Column, n: Column, key: str) -> Column:
    """The pseudonym with number `n`, in the format of the value."""
    value, kind = of["value"], of["kind"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.char_length(digits) - 2
    inner = F.concat(F.left(digits, F.lit(1)), _digits(n, size))
    card = F.concat(inner, ((10 - _luhn_sum(F.concat(inner, F.lit("0"))) % 10) % 10).cast("string"))
    octet = lambda bits: F.shiftright(n, bits).bitwiseAND(255).cast("string")
    exchange = F.floor(n / 10_000)
    phone = F.concat((F.floor(exchange / 800) + 200).cast("string"), (exchange % 800 + 200).cast("string"), _digits(n % 10_000, 4))
    beyond = exchange - 200_000
    unassigned = F.when(beyond < 0, exchange).otherwise((F.floor(beyond / 200) + 200) * 1000 + beyond % 200)
    group = F.floor(n / 9999)
    area = F.floor(group / 99) + 1
    social = F.concat(_digits(area + F.when(area >= 666, 1).otherwise(0), 3), _digits(group % 99 + 1, 2), _digits(n % 9999 + 1, 4))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), n.cast("int"))
    name = F.left(F.sha2(F.concat_ws("/", F.lit(key), F.lower(value)), 256), F.lit(12))
    return (
        F.when(kind == "mail", F.concat(F.lit("u"), name, F.lit("@"), F.substring_index(value, "@", -1)))
        .when(kind == "card", _refill(value, card))
        .when(kind == "address", F.concat_ws(".", octet(24), octet(16), octet(8), octet(0)))
        .when(kind == "phone", _refill(value, phone))
        .when(kind == "unassigned phone", _refill(value, F.concat(_digits(unassigned, 6), _digits(n % 10_000, 4))))
        .when(kind == "social", _refill(value, social))
        .when((kind == "date") & value.contains("/"), F.date_format(day, "dd/MM/yyyy"))
        .when(kind == "date", F.date_format(day, "yyyy-MM-dd"))
        .when(kind == "month first", F.date_format(_late_day(n), "MM/dd/yyyy"))
        .otherwise(value)
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of `ANY`; a match that is no valid value stays as it is."""
    kinds = _kinds(value, value)
    pick = lambda n: F.coalesce(*[F.when(k[1], n(k)) for k in kinds])
    of = F.struct(
        value.alias("value"),
        pick(lambda k: F.lit(k[0])).alias("kind"),
        pick(lambda k: k[2].cast("long")).alias("number"),
        pick(lambda k: (k[3][0] if isinstance(k[3][0], Column) else F.lit(k[3][0])).cast("long")).alias("a"),
        pick(lambda k: (k[3][1] if isinstance(k[3][1], Column) else F.lit(k[3][1])).cast("long")).alias("b"),
    )
    numbered = F.transform(F.array(of), lambda o: F.struct(o.alias("of"), _permute(o, key).alias("n")))
    return F.transform(numbered, lambda x: _write(x["of"], x["n"], key))[0]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with personal data in `text` replaced, and n_private: the number of replaced values.

    All other columns stay, and so do NULL and empty texts and repeated rows.
    An n_private column of `docs` is replaced.
    """
    found = docs.select(F.struct("*").alias("doc"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    change = F.transform("found", lambda v: pseudonym(v, key))
    some = F.size("found") > 0
    found = found.select("doc", "found", F.when(some, change).alias("written"))
    between = F.split(F.col("doc")["text"], ANY)
    pieces = F.zip_with(between, "written", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    text = F.when(some, F.array_join(pieces, "")).otherwise(F.col("doc")["text"])
    count = F.when(some, F.size(F.filter(F.arrays_zip("found", "written"), lambda p: p["found"] != p["written"])))
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_private"]
    return found.select(*columns, F.coalesce(count, F.lit(0)).alias("n_private"))
