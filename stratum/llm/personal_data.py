"""Find and redact personal data.

Patterns propose spans, checks on the digits confirm them, and words nearby
raise a span's score. Some kinds need such a word to count at all.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A span needs this score to be reported.
MIN_SCORE = 0.5
#: Characters on each side of a span in which a context word counts.
CONTEXT = 40
#: What stands between two matches of one list: at most one word, such as "and".
_LISTED = r"^[^\p{L}\p{N}]*+(?:[\p{L}\p{N}]++[^\p{L}\p{N}]*+)?$"
_CONTEXT_GAIN = 0.3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right doubled, the sum a multiple of 10."""

    def total(text: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            digit = F.substr(text, F.length(text) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(0), F.length(text) - 1), F.lit(0), add)

    return (F.length(digits) > 0) & (_with(digits, total) % 10 == 0)


def iban_valid(text: Column) -> Column:
    """Whether an IBAN passes its check: first four characters last, letters as 10 to 35, the remainder by 97 is 1."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 1000), F.substring(plain, 1, 4))

    def add(acc: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), (acc * 10 + F.ascii(c) - 48) % 97).otherwise((acc * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


class Kind(NamedTuple):
    """A kind of personal data.

    Patterns are written so that a run of characters is tried once and not
    from each of its characters, and without backtracking into runs: time
    stays in proportion to the text whatever it holds.
    """

    name: str
    hint: str  # a pattern that every text with a span matches, quick to look for
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str  # words that raise the score


_LOCAL = "[A-Za-z0-9._%+-]"
#: Cards: runs of digits with single spaces or hyphens between them; shorter runs than 14 digits can't be valid.
_RUN_START = r"(?<![0-9])(?<![0-9][\x20-])"

KINDS = [
    Kind(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: F.regexp_like(m, F.lit(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$")),
        0.6,
        "ip|address|host|server",
    ),
    Kind(
        "card",
        "[0-9]{2}|[0-9][ -][0-9]",
        rf"{_RUN_START}[0-9](?:[\x20-]?[0-9]){{13,}}+",
        lambda m: F.length(_digits(m)).between(14, 19) & luhn_valid(_digits(m)),
        0.7,
        "card|visa|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(10, 15),
        0.6,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        iban_valid,
        0.7,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.3,
        "ssn|social security",
    ),
]


def _matches(text: Column, kind: Kind) -> Column:
    """All matches of the kind's pattern in order, with the character each starts at and whether context is near.

    Splitting by the pattern gives the text before each match; the lengths of
    these and of the matches add up to the positions. Matches that follow one
    another as in a list share their context, so a word before or after the list
    counts for all of it.
    """
    named = lambda around: F.when(F.lower(around).rlike(rf"\b(?:{kind.context})"), "y").otherwise("n")
    width = F.lit(CONTEXT)

    # What the steps find is gathered as text: an array would be copied value by value at each step.
    def place(acc: Column, part: Column) -> Column:
        start = acc.at + F.length(part.gap)
        return F.struct(
            (start + F.length(part.match)).alias("at"),
            F.concat(acc.starts, start.cast("string"), F.lit(" ")).alias("starts"),
            F.right(F.concat(acc.last, part.gap, part.match), width).alias("last"),
            F.concat(acc.named, named(F.right(F.concat(acc.last, part.gap), width))).alias("named"),
        )

    def look_ahead(acc: Column, part: Column) -> Column:
        return F.struct(
            F.left(F.concat(part.gap, F.coalesce(part.match, F.lit("")), acc.next), width).alias("next"),
            F.concat(named(acc.next), acc.named).alias("named"),
        )

    def shared(parts: Column, before: Column, after: Column) -> Column:
        """For each match "y" or "n": whether its list has context."""
        marks = F.transform(
            parts,
            lambda p, i: F.concat(
                F.when(p.gap.rlike(_LISTED), "").otherwise(" "),
                F.when((F.get(before, i) == "y") | (F.get(after, i) == "y"), "y").otherwise("n"),
            ),
        )
        lists = F.split(F.array_join(marks, ""), " ")
        return F.split(F.array_join(F.transform(lists, lambda x: F.when(x.contains("y"), F.translate(x, "n", "y")).otherwise(x)), ""), "")

    def placed(found: Column) -> Column:
        parts = F.filter(found, lambda p: p.match.isNotNull())  # the last gap has no match after it
        empty = F.lit("")
        forward = F.aggregate(
            parts, F.struct(F.lit(0).alias("at"), empty.alias("starts"), empty.alias("last"), empty.alias("named")), place
        )
        back = F.aggregate(F.reverse(found), F.struct(empty.alias("next"), empty.alias("named")), look_ahead)

        def joined(x: Column) -> Column:
            return F.transform(
                x.parts,
                lambda p, i: F.struct(
                    F.get(x.starts, i).cast("int").alias("start"), p.match.alias("match"), (F.get(x.near, i) == "y").alias("near")
                ),
            )

        def with_lists(x: Column) -> Column:
            near = shared(x.parts, x.before, x.after)
            return _with(F.struct(x.parts.alias("parts"), x.starts.alias("starts"), near.alias("near")), joined)

        def split_up(x: Column) -> Column:
            return _with(
                F.struct(
                    x.parts.alias("parts"),
                    F.split(F.rtrim(x.forward.starts), " ").alias("starts"),
                    F.split(x.forward.named, "").alias("before"),
                    F.split(x.after, "").alias("after"),
                ),
                with_lists,
            )

        return _with(F.struct(parts.alias("parts"), forward.alias("forward"), back.named.alias("after")), split_up)

    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")
    )
    none = F.array().cast("array<struct<start int, match string, near boolean>>")
    return F.when(text.rlike(kind.hint), _with(found, placed)).otherwise(none)


def personal_data(text: Column, kinds: list[Kind] = KINDS, min_score: float = MIN_SCORE) -> Column:
    """Spans of personal data: an array of (start, rank, end, kind, score), in order of start and then of ``kinds``.

    Positions count characters from 0, ``end`` is the one after the last, and
    ``rank`` is the kind's place in ``kinds``. Matches of one kind don't
    overlap; those of different kinds may. A match that fails its check is
    dropped as a whole. A NULL text has no spans.
    """
    content = F.coalesce(text, F.lit(""))

    def of_kind(rank: int, kind: Kind) -> Column:
        def span(m: Column) -> Column:
            return F.struct(
                m.start.alias("start"),
                F.lit(rank).alias("rank"),
                (m.start + F.length(m.match)).alias("end"),
                F.lit(kind.name).alias("kind"),
                F.round(F.lit(kind.score) + F.when(m.near, _CONTEXT_GAIN).otherwise(0.0), 2).alias("score"),
            )

        valid = F.filter(_matches(content, kind), lambda m: kind.valid(m.match))
        return F.filter(F.transform(valid, span), lambda s: s.score >= min_score)

    return F.array_sort(F.concat(*[of_kind(i, kind) for i, kind in enumerate(kinds)]))


def redact(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span; overlapping spans are replaced as one, by the first's kind."""

    def replace(acc: Column, s: Column) -> Column:
        marked = F.concat(acc.out, F.substr(text, acc.at + 1, s.start - acc.at), F.lit("["), F.upper(s.kind), F.lit("]"))
        return F.struct(
            F.when(s.start >= acc.at, marked).otherwise(acc.out).alias("out"), F.greatest(acc.at, s.end).alias("at")
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda acc: F.concat(acc.out, F.substr(text, acc.at + 1, F.length(text)))
    return _with(spans, lambda found: F.when(F.size(found) > 0, F.aggregate(found, start, replace, rest)).otherwise(text))
