"""Finding passwords, keys and tokens left in texts.

Well-known forms are found by pattern. Other strings are judged by two
character Markov models, one of random strings and one of ordinary
identifiers: a string whose characters follow each other much more as in the
first is reported too. Both models come from labelled samples. Everything runs
as DataFrame operations.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.spans import evaluated_once, find_spans, merge_spans, without_overlaps

#: A credential's name and the value assigned to it.
ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)"
)
ASSIGNED_LENGTH = 8
#: Access keys of 16 characters or more, and runs of 32 or more hexadecimal digits.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_STRING = r"[0-9a-f]{32,}"
#: Strings that the Markov models judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Labelled strings used for training, at most, of each label.
SAMPLE = 20_000
#: Alphabets that keys and tokens are drawn from, and strings generated over each for training.
ALPHABETS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
GENERATED, GENERATED_LENGTH = 2_000, 32
#: A string is reported when this many times likelier to be random, which outweighs how rare secrets are.
LEAST_RATIO = 10_000.0


def labelled_strings(documents: DataFrame, most: int = SAMPLE) -> DataFrame:
    """(value, random): strings with the form of a secret, and ordinary long words, from the documents.

    Takes the first of each kind from a document, then up to ``most`` of each
    label, by smallest hash. Found secrets are few and mostly of one form, so
    generated strings over the usual alphabets join them.
    """
    secret = F.regexp_extract("text", f"{ACCESS_KEY}|{HEX_STRING}", 0)
    word = F.regexp_extract("text", r"(?<![A-Za-z0-9])[A-Za-z][a-z_]{9,}(?![A-Za-z0-9])", 0)
    found = documents.select(secret.alias("secret"), word.alias("word"))
    labelled = [
        found.where(F.length(name) > 0).select(F.col(name).alias("value")).distinct()
        .orderBy(F.xxhash64("value"), "value").limit(most).withColumn("random", F.lit(label))
        for name, label in (("secret", 1), ("word", 0))
    ]
    return labelled[0].union(labelled[1]).union(random_strings(documents.sparkSession))


def random_strings(spark: SparkSession) -> DataFrame:
    """(value, random): generated strings over each of ``ALPHABETS``, the same in every run."""
    def drawn(alphabet: str, salt: int) -> Column:
        places = F.sequence(F.lit(1), F.lit(GENERATED_LENGTH))
        characters = F.split(F.lit(alphabet), "")
        return F.array_join(F.transform(places, lambda i: F.get(characters, F.pmod(F.xxhash64("id", i, F.lit(salt)), F.lit(len(alphabet))).cast("int"))), "")

    each = F.explode(F.array(*[drawn(alphabet, i) for i, alphabet in enumerate(ALPHABETS)]))
    return spark.range(GENERATED).select(each.alias("value"), F.lit(1).alias("random"))


def character_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given the one before it.

    Entry ``128 * a + b`` is for character code b after a; characters beyond
    ASCII share code 0. Pairs not seen count half a time.
    """
    pairs = samples.where("value is not null").select("random", "value", F.explode(F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1)))).alias("i"))
    codes = [_code(F.expr(f"substring(value, i + {k}, 1)")) for k in (0, 1)]
    counted = pairs.groupBy("random", codes[0].alias("a"), codes[1].alias("b")).count().collect()
    count = {(r["random"], r["a"], r["b"]): r["count"] for r in counted}
    before = {}
    for (random, a, _), n in count.items():
        before[random, a] = before.get((random, a), 0) + n

    def share(random: int, a: int, b: int) -> float:
        return (count.get((random, a, b), 0) + 0.5) / (before.get((random, a), 0) + 32)

    return [math.log(share(1, a, b) / share(0, a, b)) for a in range(128) for b in range(128)]


def _code(character: Column) -> Column:
    code = F.ascii(character)
    return F.when(code < 128, code).otherwise(0)


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is under the model of random strings, as a logarithm."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")  # folded to a constant
    codes = F.transform(F.split(value, ""), _code)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("before"))

    def step(done: Column, code: Column) -> Column:
        more = F.when(done["before"] < 0, 0.0).otherwise(F.get(table, done["before"] * 128 + code))
        return F.struct((done["sum"] + more).alias("sum"), code.alias("before"))

    return F.aggregate(codes, start, step, lambda x: x["sum"])


def find_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Find secrets in every text: doc_id, known and others, two arrays of spans.

    ``documents`` needs doc_id and text. Known spans have the kind assign (a
    name such as password with a value of 8 or more characters), access or
    hex; spans of kind random are strings that only the Markov models point
    out. ``samples`` (value, random 0 or 1) trains the models, by default
    :func:`labelled_strings`. A null text counts as an empty one; other
    columns are not read.
    """
    ratios = character_ratios(labelled_strings(documents) if samples is None else samples)
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(
        find_spans(text, ASSIGNED, "assign", 0),
        lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= ASSIGNED_LENGTH,
    )
    random = F.filter(
        find_spans(text, CANDIDATE, "random", 3), lambda x: log_ratio(x["value"], ratios) >= math.log(LEAST_RATIO)
    )
    known = merge_spans(assigned, find_spans(text, ACCESS_KEY, "access", 1), find_spans(text, HEX_STRING, "hex", 2))
    found = evaluated_once(
        F.struct(known.alias("known"), random.alias("random")),
        lambda x: F.struct(x["known"].alias("known"), without_overlaps(x["random"], x["known"]).alias("others")),
    )
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.known", "found.others")
