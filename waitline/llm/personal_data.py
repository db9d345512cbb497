"""Find personal data in texts.

A regular expression proposes spans of each kind.  Checks then confirm or drop
them: Luhn for cards, mod 97 for bank accounts, number ranges for addresses.
Kinds that no check can confirm need a telling word nearby.  All of it is
column expressions, so a text is read where it lies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.llm.support import let

digits = lambda s: F.regexp_replace(s, "[^0-9]", "")


def mod_97(account: Column) -> Column:
    """Whether an IBAN's check digits hold: its country code and check digits
    moved to the end, letters read as 10 to 35, it leaves 1."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    step = lambda left, c: ((left * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97).cast("int")
    return F.aggregate(F.split(moved, "", -1), F.lit(0), lambda left, c: F.when(c == "", left).otherwise(step(left, c))) == 1


@dataclass(frozen=True)
class Kind:
    """``needs``: what a text must have for the pattern to be tried.  ``words``:
    a pattern of words that support a find within ``NEAR`` characters."""

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str


#: A find counts from this score; a telling word nearby adds to its kind's own.
ENOUGH, FOR_A_WORD, NEAR = 0.6, 0.3, 40

#: Country codes by the length of their IBANs.
IBANS = {
    15: "NO", 16: "BE", 18: "AX|DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU"}


def iban() -> str:
    """A pattern of IBANs, plain or in groups of four.  Each country's have its
    length, so that a word or number after one stays out; other codes may have any."""
    known = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
             for n, codes in IBANS.items()]
    other = rf"(?!{'|'.join(IBANS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# The patterns use possessive repetition and start only where a run of their
# characters does (or a find ended, \G), so that long runs take linear time.
LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda s: F.lit(True), 0.7, "mail|contact"),
    Kind("ip", "[0-9]\\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda s: s.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.7, "address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)), 0.7, "card|credit|visa|payment"),
    Kind("phone", "\\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda s: F.length(digits(s)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", iban(), mod_97, 0.7, "account|bank|iban"),
    Kind("national_id", "[0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda s: F.lit(True), 0.4, "ssn|social security|national id|identity"),
    Kind("local_phone", "[0-9]-[0-9]", r"(?<![0-9+(-])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])",
         lambda s: F.lit(True), 0.4, "phone|call|tel|mobile|fax"),
)


def before_each(sizes: Column) -> Column:
    """The sum of the sizes before each one.  Sums over strips of 256 keep long
    lists from adding up everything again and again."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    strips = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / 256).cast("int")),
                         lambda c: total(F.slice(sizes, F.lit(1), c * 256)))
    return let(strips, lambda known: F.transform(sizes, lambda _, i: F.get(known, F.floor(i / 256).cast("int"))
                                                 + total(F.slice(sizes, F.floor(i / 256).cast("int") * 256 + 1, i % 256))))


def finds(text: Column, kind: Kind) -> Column:
    """The spans of one kind, in order: ``kind``, ``start``, ``end`` (code
    points, end exclusive) and ``score``."""

    def placed(gaps: Column) -> Column:
        # What the pattern splits off and what it finds take turns.
        found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)

        def spans(values: Column) -> Column:
            sizes = F.transform(values, lambda v, i: F.length(v) + F.length(F.get(gaps, i)))
            starts = F.zip_with(before_each(sizes), F.slice(gaps, F.lit(1), F.size(values)), lambda a, gap: a + F.length(gap))

            def span(value: Column, start: Column) -> Column:
                around = F.lower(F.substr(text, F.greatest(start - NEAR + 1, F.lit(1)), F.length(value) + 2 * NEAR))
                score = F.when(~kind.valid(value), 0.0).otherwise(
                    F.lit(kind.score) + F.when(around.rlike(kind.words), FOR_A_WORD).otherwise(0.0))
                return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                                (start + F.length(value)).alias("end"), score.alias("score"))
            return F.filter(F.zip_with(values, starts, span), lambda x: x["score"] >= ENOUGH)
        return let(found, spans)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.needs), let(F.split(text, kind.pattern, -1), placed)).otherwise(none)


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text, by kind as in ``KINDS`` and then by
    start.  NULL and empty texts have none.  Spans of one kind don't overlap;
    those of different kinds may."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[finds(text, kind) for kind in KINDS])


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
