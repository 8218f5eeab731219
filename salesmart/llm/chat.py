"""Training dialogues from the view of each participant.

A dialogue of several speakers gives one example per speaker: that speaker's
turns become the assistant's, everyone else is a named user, and the mask covers
what the assistant says. Everything runs as DataFrame operations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one example; longer dialogues continue in further parts.
PART_TURNS = 512
#: Roles that speak to everyone and take no part themselves.
NARRATORS = ("system",)
END = "<|end|>\n"


def _header(role: Column, speaker: Column, narrators: Sequence[str]) -> Column:
    named = F.concat(F.lit("<|user name="), role, F.lit("|>\n"))
    return (
        F.when(role == speaker, "<|assistant|>\n")
        .when(role.isin(*narrators), F.concat(F.lit("<|"), role, F.lit("|>\n"))).otherwise(named)
    )


def rotate_perspectives(
    conversations: DataFrame, part_turns: int = PART_TURNS, narrators: Sequence[str] = NARRATORS
) -> DataFrame:
    """Render every dialogue once for each participant.

    ``conversations`` needs conv_id, turn, role and text. Returns conv_id,
    speaker, part, text and mask: an array of (start, end) in characters, end
    exclusive, that covers the speaker's own words and the mark that ends
    them. A dialogue is cut after every ``part_turns`` turn numbers. Every
    participant gets every part, with an empty mask where they say nothing. A
    later part begins with the instructions in force, which are the last turn
    of each narrator before it, and with the last turn of a participant. The
    mask leaves them out.

    Turns are ordered by number, then role and text; exact repeats count once.
    A null text is an empty turn; rows without conv_id, turn or role are left
    out. Marks inside texts and roles lose their meaning by a space after "<",
    and in roles also before ">".
    """
    def plain(name: str) -> Column:
        return F.replace(F.coalesce(name, F.lit("")), F.lit("<|"), F.lit("< |"))

    turns = conversations.where("conv_id is not null and turn is not null and role is not null")
    role = F.replace(plain("role"), F.lit("|>"), F.lit("| >")).alias("role")
    turns = turns.select("conv_id", "turn", role, plain("text").alias("text")).distinct()
    part = F.floor(F.col("turn") / part_turns).alias("part")
    turn, told = F.struct("turn", "role", "text"), F.col("role").isin(*narrators)
    parts = turns.groupBy("conv_id", part).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    # What later parts repeat: one turn per narrator and one more, so a window over the whole dialogue sees few turns.
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lasts = [F.max(F.when(F.col("role") == name, turn)) for name in narrators] + [F.max(F.when(~told, turn))]
    ends = turns.groupBy("conv_id", part).agg(*[last.alias(f"last_{i}") for i, last in enumerate(lasts)])
    in_force = [F.last(f"last_{i}", ignorenulls=True).over(before) for i in range(len(lasts))]
    repeated = F.filter(F.array(*in_force), lambda x: x.isNotNull())
    heads = ends.select("conv_id", "part", F.array_sort(repeated).alias("head")).where(F.size("head") > 0)
    parts = parts.join(heads, ["conv_id", "part"], "left").select(
        "conv_id", "part", F.coalesce(F.size("head"), F.lit(0)).alias("n_head"),
        F.when(F.col("head").isNull(), F.col("turns")).otherwise(F.concat("head", "turns")).alias("turns"),
    )
    own = F.transform("turns", lambda x, i: x.withField("again", i < F.col("n_head")))
    parts = parts.select("conv_id", "part", own.alias("turns"))
    speakers = turns.where(~F.col("role").isin(*narrators)).select("conv_id", F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, "conv_id")

    speaker = F.col("speaker")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(_header(x["role"], speaker, narrators))
        end = begin + F.length(x["text"]) + len(END)
        span = F.array(F.struct(begin.cast("int").alias("start"), end.cast("int").alias("end")))
        mask = F.when((x["role"] == speaker) & ~x["again"], F.concat(done["mask"], span)).otherwise(done["mask"])
        return F.struct(end.cast("int").alias("at"), mask.cast("array<struct<start:int,end:int>>").alias("mask"))

    text = F.array_join(F.transform("turns", lambda x: F.concat(_header(x["role"], speaker, narrators), x["text"], F.lit(END))), "")
    return views.select("conv_id", "speaker", "part", text.alias("text"), F.aggregate("turns", start, add, lambda x: x["mask"]).alias("mask"))
