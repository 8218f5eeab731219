"""Finding personal data in texts: patterns, and a classifier trained on weak labels.

E-mail and IP addresses, card numbers and phone numbers in their usual form are
found by pattern. Other address-like and number-like strings are candidates.
Several labelers vote on each candidate: the patterns, a gazetteer of domain
endings and calling codes, and the words before it. None is always right, so
expectation-maximisation estimates from their agreement how reliable each is
and how likely each combination of votes marks personal data. These
probabilities train a classifier on the form of the candidates, and what it
accepts is added to the patterns' spans. Everything runs as DataFrame
operations; only counts of vote and feature combinations reach the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.spans import evaluated_once, find_spans, merge_spans, without_overlaps

KINDS = ("email", "ip", "card", "phone")
# Each pattern begins only where a run of its first characters does, or right
# after the previous match, and never gives characters back, so that long runs
# are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![^\s@])[^\s@]++@[^\s@]++|[+(]?[0-9](?:[\x20().-]{0,3}+[0-9])++"
#: Digits of a number-like candidate, at least.
CANDIDATE_DIGITS = 7
#: Common domain endings and calling codes.
ENDINGS = r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)\W*$"
CALLING_CODES = r"^\+(1|33|34|39|44|49)\b"
CONTEXT_WORDS = r"(?i)(mail|phone|tel|call|mobile|fax|card|visa|address|contact|ip)\W*$"
#: A candidate is accepted from this probability on.
LEAST_PROBABILITY = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a card number add up as its check digit demands."""
    digits = F.reverse(_digits(value))
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The conditions on a match beyond its pattern."""
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(n.between(12, 19), passes_luhn(value)).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _possible(text: Column, kind: str) -> Column:
    """A quick test that most texts without personal data fail."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    return text.contains(sign) if sign else text.rlike("[0-9]")


def _spans_of(text: Column, kind: str) -> Column:
    found = find_spans(text, PATTERNS[kind], kind, KINDS.index(kind), _possible(text, kind))
    return F.filter(found, lambda x: _holds(kind, x["value"]))


def known_spans(text: Column) -> Column:
    """Spans of the four kinds that have their usual form."""
    return merge_spans(*[_spans_of(text, kind) for kind in KINDS])


def _votes(x: Column, known: Column) -> list[Column]:
    """Each labeler's vote on a candidate: 1 for personal data, 0 against, -1 for no opinion."""
    address = x["value"].contains("@")
    listed = F.when(address, x["value"].rlike(ENDINGS)).otherwise(x["value"].rlike(CALLING_CODES))
    n = F.length(_digits(x["value"]))
    return [
        F.exists(known, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])).cast("int"),
        F.when(listed, 1).when(address, 0).otherwise(-1),
        F.when(x["before"].rlike(CONTEXT_WORDS), 1).otherwise(-1),
        F.when(address, -1).when(n.between(9, 16), 1).otherwise(0),
    ]


def _features(x: Column) -> list[Column]:
    """The form of a candidate: address or number, digits, separators, sign, listed ending or code, context."""
    value = x["value"]
    return [
        value.contains("@").cast("int"),
        F.least(F.floor(F.length(_digits(value)) / 3), F.lit(7)).cast("int"),
        value.rlike(r"[\x20()-]").cast("int"),
        value.startswith("+").cast("int"),
        (value.rlike(ENDINGS) | value.rlike(CALLING_CODES)).cast("int"),
        x["before"].rlike(CONTEXT_WORDS).cast("int"),
    ]


def vote_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each combination of votes marks personal data, by expectation-maximisation.

    Labelers are taken to err independently. It starts from the share of
    positive votes; reliabilities are smoothed, so none becomes certain.
    """
    chance = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x >= 0 for x in v)) for v in counts}
    for _ in range(rounds):
        total = [sum(n * (1 - chance[v]) for v, n in counts.items()), sum(n * chance[v] for v, n in counts.items())]
        said = [defaultdict(float), defaultdict(float)]
        for v, n in counts.items():
            for labeler, vote in enumerate(v):
                said[0][labeler, vote] += n * (1 - chance[v])
                said[1][labeler, vote] += n * chance[v]
        for v in counts:
            odds = math.log((total[1] + 1) / (total[0] + 1))
            for key in enumerate(v):
                if key[1] >= 0:
                    odds += math.log((said[1][key] + 1) / (total[1] + 3)) - math.log((said[0][key] + 1) / (total[0] + 3))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train_classifier(counts: Sequence[tuple[tuple[int, ...], tuple[int, ...], int]]) -> dict[tuple[int, int] | None, float]:
    """Log odds of each (feature, value), and of personal data at all under None, from weakly labelled counts."""
    by_votes: dict[tuple[int, ...], int] = defaultdict(int)
    for votes, _, n in counts:
        by_votes[votes] += n
    chance = vote_probabilities(by_votes)
    total, seen = [1.0, 1.0], [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    for votes, features, n in counts:
        for label, weight in ((0, n * (1 - chance[votes])), (1, n * chance[votes])):
            total[label] += weight
            for key in enumerate(features):
                seen[label][key] += weight
    weights: dict[tuple[int, int] | None, float] = {None: math.log(total[1] / total[0])}
    for key in sorted({*seen[0], *seen[1]}):
        weights[key] = math.log(seen[1][key] / (total[1] + 1)) - math.log(seen[0][key] / (total[0] + 1))
    return weights


def _log_odds(x: Column, weights: dict[tuple[int, int] | None, float]) -> Column:
    odds = F.lit(weights[None])
    for i, feature in enumerate(_features(x)):
        known = F.lit(0.0)
        for key, weight in weights.items():
            if key and key[0] == i:
                known = F.when(feature == key[1], F.lit(weight)).otherwise(known)
        odds = odds + known
    return odds


def _guess_kind(x: Column) -> Column:
    dots = F.length(F.regexp_replace(x["value"], r"[^.]", ""))
    digits = F.length(_digits(x["value"]))
    return (
        F.when(x["value"].contains("@"), "email").when((dots == 3) & (digits <= 12), "ip")
        .when((digits > 12) & ~x["value"].startswith("+"), "card").otherwise("phone")
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in every text: doc_id, known and others, two arrays of spans.

    ``documents`` needs doc_id and text. Known spans have the usual form of an
    email, ip, card or phone. Others are candidates that the classifier
    accepts; they never overlap a known span and carry the kind they
    resemble most. A null text counts as an empty one; without any candidate
    there is nothing to train on and nothing is added.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = F.filter(
        find_spans(text, CANDIDATE, "other", possible=text.contains("@") | text.rlike("[0-9]")),
        lambda x: x["value"].contains("@") | (F.length(_digits(x["value"])) >= CANDIDATE_DIGITS),
    )
    spans = documents.select("doc_id", known_spans(text).alias("known"), candidates.alias("candidates"))
    judged_forms = F.transform(
        "candidates", lambda x: F.struct(F.array(*_votes(x, F.col("known"))).alias("votes"), F.array(*_features(x)).alias("features"))
    )
    combined = spans.select(F.explode(judged_forms).alias("x")).select("x.*")
    rows = combined.groupBy("votes", "features").count().collect()
    weights = train_classifier([(tuple(r["votes"]), tuple(r["features"]), r["count"]) for r in rows])
    least = math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))

    def judged(found: Column) -> Column:
        accepted = F.filter(without_overlaps(found["candidates"], found["known"]), lambda x: _log_odds(x, weights) >= least)
        named = F.transform(accepted, lambda x: x.withField("kind", _guess_kind(x)).withField("rank", F.lit(len(KINDS))))
        return F.struct(found["known"].alias("known"), named.alias("others"))

    both = F.struct(known_spans(text).alias("known"), candidates.alias("candidates"))
    return documents.select("doc_id", evaluated_once(both, judged).alias("found")).select("doc_id", "found.known", "found.others")
