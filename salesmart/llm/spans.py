"""Places of pattern matches in texts, as arrays of spans, with built-in functions only.

A span is a struct of start, rank, kind, end, value and before (the last
characters between the previous match and this one). Positions count code
points and the end is exclusive. The rank orders kinds that begin at the same
place, so sorting an array of spans sorts by start, then kind.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string,before:string>"
#: Characters kept in ``before``.
CONTEXT = 24
#: Sums that are appended one by one to the same array.
RUN = 256


def find_spans(text: Column, pattern: str, kind: str, rank: int = 0, possible: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of a pattern that never matches nothing.

    The pieces between matches and the matches themselves alternate, so
    adding up their lengths gives the positions. Texts without a match, most
    of them, are searched once, or not at all where ``possible``, a cheaper
    test that every text with a match passes, is false.
    """
    pieces = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def with_ends(x: Column) -> Column:
        lengths = F.transform(x["values"], lambda value, i: F.length(F.get(x["gaps"], i)) + F.length(value))
        return F.struct(x["gaps"].alias("gaps"), x["values"].alias("values"), running_sums(lengths).alias("ends"))

    def spans(x: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            end = F.get(x["ends"], i)
            return F.struct(
                (end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                end.alias("end"), value.alias("value"), F.right(F.get(x["gaps"], i), F.lit(CONTEXT)).alias("before"),
            )

        return F.transform(x["values"], span).cast(f"array<{SPAN}>")

    found = text.rlike(pattern) if possible is None else F.when(possible, text.rlike(pattern)).otherwise(False)
    return F.when(found, evaluated_once(evaluated_once(pieces, with_ends), spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def running_sums(numbers: Column) -> Column:
    """The sum of an array of integers up to each place.

    Appending copies an array, so sums are appended in short runs, and the
    runs to one another: a text with very many matches stays cheap.
    """
    none = F.array().cast("array<int>")

    def extended(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + number))

    def run(i: Column) -> Column:
        return F.aggregate(F.slice(numbers, i * RUN + 1, F.lit(RUN)), none, extended)

    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / RUN).cast("int")), run)

    def shifted(runs: Column) -> Column:
        last = F.transform(runs, lambda x: F.get(x, F.size(x) - 1))
        if_long = F.when(F.size(runs) > 1, evaluated_once(last, lambda totals: F.aggregate(totals, none, extended)))
        return evaluated_once(
            if_long, lambda before: F.flatten(F.transform(runs, lambda x, i: F.when(i == 0, x).otherwise(
                F.transform(x, lambda y: y + F.get(before, i - 1)))))
        )

    return F.when(F.size(numbers) > 0, evaluated_once(runs, shifted)).otherwise(none)


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it, per span or not."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merge_spans(*spans: Column) -> Column:
    """Spans of several kinds in one array, by start and then rank."""
    return F.array_sort(F.concat(*spans))


def without_overlaps(found: Column, others: Column) -> Column:
    """The spans of ``found`` that share no character with any of ``others``."""
    return F.filter(found, lambda x: ~F.exists(others, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def listed(spans: Column, render: Callable[[Column], Column] | None = None) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    show = render or (lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    return F.array_join(F.transform(spans, show), ",")
