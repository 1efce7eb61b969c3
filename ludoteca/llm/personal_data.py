"""Personal data in texts, with built-in functions only.

Regular expressions propose spans, validators confirm them (the Luhn sum for card numbers,
remainder 97 for bank accounts, value ranges for network addresses), and words before and after
a span raise or lower its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoteca.llm.spans import span_digest

#: Code points on either side of a span that are searched for context words.
NEARBY = 60
#: Pieces of a text whose lengths are summed to find a span.
STRETCH = 64
#: Words near numbers and addresses that are nobody's, and what they take off a score.
DOUBTFUL, DOUBT = "version|release|example|sample|isbn|order|invoice", 0.2


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(low, high)


def luhn(found: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    digits = F.split(F.reverse(_digits(found)), "")
    doubled = F.transform(digits, lambda d, k: F.when(k % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.coalesce(d - F.when(d > 9, 9).otherwise(0), F.lit(0)))
    return total % 10 == 0


def mod_97(found: Column) -> Column:
    """Whether an account number leaves 1 by 97, letters read as 10 to 35, the first four characters last."""
    bare = F.upper(F.regexp_replace(found, " ", ""))
    characters = F.split(F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return (F.when(c == "", rest).when(letter >= 10, (rest * 100 + letter) % 97)
                .otherwise((rest * 10 + F.ascii(c) - 48) % 97))

    return F.aggregate(characters, F.lit(0), step) == 1


#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are; any length for other countries."""
    known = [(length, countries.replace(" ", "|")) for length, countries in IBAN_LENGTHS.items()]
    exact = [rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
             for length, countries in known]
    other = rf"(?!{'|'.join(c for _, c in known)})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*exact, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A sort of personal data: what proposes it, what confirms it, and the words that go with it."""

    name: str
    pattern: str
    hint: str  # a cheap pattern that every text with a match has
    valid: Callable[[Column], Column]
    context: str
    base_score: float


# Possessive runs and the looks behind keep long runs of letters or digits linear: a match may
# start only where a run starts or the match before it ended.
BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda found: F.lit(True), "mail|contact|write|@", 0.9),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda found: F.forall(F.split(found, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                                & (F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)),
         "address|server|host|login|ip", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}",
         lambda found: _between(12, 19)(found) & luhn(found), "card|visa|credit|pay|karte|carte|tarjeta", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _between(9, 15),
         "phone|tel|call|mobile|fax", 0.7),
)
MORE_KINDS = (
    Kind("iban", _iban_pattern(), r"[A-Z]{2}[0-9]{2}", mod_97, "iban|account|bank|konto|compte|cuenta", 0.9),
)


#: Order of spans that start together, and the names a span's `order` stands for.
KINDS = BASE_KINDS + MORE_KINDS
_FOUND = "array<struct<start:int,order:int,end:int,score:double>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total_length(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0), lambda total, piece: total + F.length(piece))


def _stretch_starts(pieces: Column) -> Column:
    """Where the pieces 0, STRETCH, 2 * STRETCH, ... begin. A place list of all would be copied for each of its entries."""
    stretches = F.sequence(F.lit(0), F.floor(F.size(pieces) / STRETCH).cast("int"))
    return F.aggregate(stretches, F.array(F.lit(0)), lambda starts, k: F.array_append(
        starts, F.element_at(starts, -1) + _total_length(F.slice(pieces, k * STRETCH + 1, STRETCH))))


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind; `text` must hold no characters 1 and 2."""
    # Matches are marked in place, so the pieces alternate between text outside and inside them.
    marked = F.split(F.regexp_replace(text, f"({kind.pattern})", "\x01$1\x02"), "[\x01\x02]")

    def spans(pieces: Column, starts: Column) -> Column:
        """Confirmed matches with the text around them; `starts` has the place where every STRETCH pieces begin."""

        def located(at: Column) -> Column:
            begin = F.get(starts, F.floor(at / STRETCH).cast("int")) + _total_length(F.slice(pieces, at - at % STRETCH + 1, at % STRETCH))
            context = F.concat(F.substring(F.get(pieces, at - 1), -NEARBY, NEARBY), F.lit(" "), F.substring(F.get(pieces, at + 1), 1, NEARBY))
            return F.struct(begin.alias("start"), context.alias("context"), F.get(pieces, at).alias("found"))

        matches = F.when(F.size(pieces) > 1, F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(matches, lambda at: kind.valid(F.get(pieces, at))), located)

    found = _bound(marked, lambda pieces: _bound(_stretch_starts(pieces), lambda starts: spans(pieces, starts)))

    def scored(span: Column) -> Column:
        context = F.lower(span["context"])
        score = (F.lit(kind.base_score) + F.when(context.rlike(kind.context), 0.1).otherwise(0.0)
                 - F.when(context.rlike(DOUBTFUL), DOUBT).otherwise(0.0))
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"),
                        (span["start"] + F.length(span["found"])).alias("end"), F.round(score, 2).alias("score"))

    found = F.transform(found, scored)
    return F.when(text.rlike(kind.hint), found.cast(_FOUND)).otherwise(F.array().cast(_FOUND))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, found) for every row: found lists (start, order, end, score) of each span, by start.

    `order` is the kind's place in KINDS. Positions count code points, `end` is exclusive. Spans of
    different kinds may overlap. NULL and empty texts have no spans; repeated rows are searched alike.
    """
    text = F.translate(F.coalesce(text_col, F.lit("")), "\x01\x02", "\x03\x03")
    found = [_matches(F.col("text"), order, kind) for order, kind in enumerate(KINDS)]
    return (docs.select(F.col(id_col), text.alias("text"))
            .select(id_col, F.array_sort(F.concat(*found)).alias("found")))


def personal_data_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per base kind, a hash over the base spans and all spans as text; see `span_digest`."""
    return span_digest(found, [kind.name for kind in KINDS], len(BASE_KINDS), id_col)
