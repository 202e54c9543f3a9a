"""Find personal data in texts with regular expressions, checksums and context."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflow.llm.tables import free_name, read_table

#: Characters on each side of a match that are searched for context words.
CONTEXT = 40
#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, names in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap pattern that every text with a match contains.
    Possessive quantifiers and look-behinds keep the patterns linear on long
    runs of one character. ``always`` kinds need no context to be reported.
    """

    name: str
    hint: str
    pattern: str
    context: str
    score: float
    always: bool = True


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"mail|contact|write to|reach", 0.9),
    Kind("ip", "[0-9]\\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server|client", 0.6),
    Kind("card", "[0-9]", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
         r"card|visa|master|amex|credit|debit|payment", 0.7),
    Kind("phone", "\\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|tel|call|mobile|fax|whatsapp", 0.7),
    Kind("iban", "[A-Z][A-Z][0-9][0-9]", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
         r"iban|account|bank|transfer", 0.8),
    Kind("ssn", "[0-9]-[0-9][0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         r"ssn|social security|tax id|taxpayer", 0.3, always=False),
)
#: Kinds that need context are reported from this score on; a context word adds CONTEXT_SCORE.
MIN_SCORE, CONTEXT_SCORE = 0.5, 0.25


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of up to 19 digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total, i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check."""
    compact = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest, i):
        digit = F.conv(F.substring(turned, i, F.lit(1)), 36, 10).cast("int")
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & luhn(F.substring(_digits(value), 1, 19))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


#: Matches whose running results are gathered in one array before the next is begun.
GROUP = 256


def _running(values: Column, kind: str, first, step) -> Column:
    """Results of ``step(result before, value)`` for each of ``values``.

    An array grows by being copied, so results are gathered in groups; the
    work is then in proportion to the number of matches.
    """
    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / GROUP).cast("int")), lambda g: F.slice(
        values, g * GROUP + 1, F.lit(GROUP)))

    def last(done, start):
        return F.coalesce(F.try_element_at(done, F.lit(-1)), start)

    def add(done, group):
        start = last(last(done, F.array().cast(f"array<{kind}>")), F.lit(first))
        return F.concat(done, F.array(F.aggregate(group, F.array().cast(f"array<{kind}>"), lambda part, value: F.concat(
            part, F.array(step(last(part, start), value))))))

    return F.flatten(F.aggregate(groups, F.array().cast(f"array<array<{kind}>>"), add))


def _contexts(gaps: Column, join, cut) -> Column:
    """Text next to each match without other matches; all members of a list have the context of the list."""
    def step(context, gap):
        listed = (F.length(gap) <= CONTEXT) & ~gap.rlike(r"\p{L}")
        return F.when(listed, context).otherwise(cut(join(context, gap), F.lit(CONTEXT)))

    return _running(gaps, "string", "", step)


def _spans(kind: Kind, rank: int, text: Column, found: Column) -> Column:
    """Spans of the matches ``found``; the text between them gives position and context."""
    pieces = F.split(text, kind.pattern, -1)
    gaps, rest = F.slice(pieces, F.lit(1), F.size(found)), F.slice(pieces, F.lit(2), F.size(found))
    lengths = F.zip_with(found, gaps, lambda value, gap: F.length(value) + F.length(gap))
    ends = _running(lengths, "int", 0, lambda end, n: end + n)
    before = _contexts(gaps, lambda context, gap: F.concat_ws(" ", context, gap), F.right)
    after = F.reverse(_contexts(F.reverse(rest), lambda context, gap: F.concat_ws(" ", gap, context), F.left))

    def span(match):
        value, end = match["value"], match["end"]
        near = F.lower(F.concat_ws("\n", match["before"], match["after"])).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0))
        return F.struct((end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), value.alias("value"), score.alias("score"))

    matches = F.arrays_zip(found.alias("value"), before.alias("before"), after.alias("after"), ends.alias("end"))
    valid = F.filter(matches, lambda m: _valid(kind.name, m["value"]))
    return F.filter(F.transform(valid, span), lambda s: F.lit(kind.always) | (s["score"] >= MIN_SCORE)).cast(SPANS)


SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string,score:double>>"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: spans (start, rank, kind, end, value, score).

    Patterns propose spans; number ranges, the Luhn check (cards) and the
    mod-97 check (bank accounts) confirm them; context words near a span
    raise its score, and kinds that look like ordinary numbers are reported
    only with such a word. Positions count characters, ``end`` is exclusive,
    spans are sorted by start and kind. Null and empty texts have none. If
    ``docs`` has a column ``personal_data``, the new one is ``personal_data_2``.
    """
    names = [free_name(docs, f"{k.name}_found") for k in KINDS]
    value = F.col(text)
    rows = docs.withColumns({n: F.when(value.rlike(k.hint), F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0)))
                             for n, k in zip(names, KINDS)})
    spans = [F.when(F.size(n) > 0, _spans(k, i, value, F.col(n))).otherwise(F.array().cast(SPANS))
             for i, (n, k) in enumerate(zip(names, KINDS))]
    return rows.withColumn(free_name(docs, "personal_data"), F.sort_array(F.concat(*spans))).drop(*names)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of personal data of every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans, base = F.col("personal_data"), ("email", "ip", "card", "phone")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))
