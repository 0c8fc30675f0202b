"""Service locations whose addresses are written almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.text import full_address
from wattline.session import checkpointed
from wattline.sources.parquet import Tables

# Two addresses are alike if they share at least SHARED of every OF of their trigrams.
SHARED, OF = 7, 10
# A trigram is common if more than one address in so many has it.
COMMON = 1000
# 64-bit words of a text's mark, in which each trigram sets one bit.
WORDS = 4

WHITE = r"(?U)\s+"


def plain_address() -> Column:
    """unit, address and zip code in lower case, each run of white space one space."""
    return F.trim(F.regexp_replace(F.lower(full_address("unit", "address", "zcode")), WHITE, " "))


def trigrams(text: str) -> Column:
    """The distinct three-character sequences of a text."""
    each = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))
    return F.when(F.length(text) >= 3, F.array_distinct(each)).otherwise(F.array().cast("array<string>"))


def _marks() -> list[Column]:
    """The words m0, m1, ... of a group's mark: the bits that its trigrams set."""
    place = F.pmod(F.xxhash64("gram"), F.lit(64 * WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return [F.bit_or(F.when(F.floor(place / 64) == word, bit).otherwise(F.lit(0).cast("long"))).alias(f"m{word}")
            for word in range(WORDS)]


def _may_be_alike() -> Column:
    """Whether the marks of texts a and b differ in no more bits than alike texts can.

    Texts with n and m trigrams that share seven of ten differ in at most 3/17 (n + m) of
    them, and each of these changes at most one bit.
    """
    differ = sum((F.bit_count(F.col(f"a.m{w}").bitwiseXOR(F.col(f"b.m{w}"))) for w in range(WORDS)), F.lit(0))
    return differ * (OF + SHARED) <= (F.col("a.size") + F.col("b.size")) * (OF - SHARED)


def _alike_texts(texts: DataFrame) -> DataFrame:
    """(a, b, similarity), a < b: the nodes of all different texts that are alike.

    Texts that share seven of ten trigrams share at least two of their rarest ones: with n
    trigrams, of which at most three in ten are missing elsewhere, the first 3n/10 + 2 in
    any common order hold two shared ones.  So texts meet in a join on pairs of rare
    trigrams, which finds every alike text.  Street names repeat, so many others meet too;
    the join drops nearly all of them by their marks, and only the rest are compared whole.
    """
    grams = texts.select("node", F.explode("grams").alias("gram"))
    total = texts.count()
    # Each text has few trigrams, so few of them can be common: at most COMMON times the
    # trigrams of an average text.
    common = F.broadcast(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
                         .where(F.col("often") * COMMON > total))
    kept = F.col("size") - F.ceil(F.col("size") * SHARED / OF).cast("int") + 2
    marks = [f"m{word}" for word in range(WORDS)]
    rare = (grams.join(common, "gram", "left").groupBy("node")
            .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "gram")))
                 .alias("ordered"), *_marks())
            .withColumn("size", F.size("ordered"))
            .select("node", "size", *marks,
                    F.slice("ordered.gram", F.lit(1), F.least(kept, F.col("size"))).alias("rare")))
    pairs = F.flatten(F.transform("rare", lambda a, i: F.transform(
        F.slice("rare", i + 2, F.size("rare")), lambda b: F.xxhash64(a, b))))
    keys = checkpointed(rare.select("node", "size", *marks, F.explode(pairs).alias("key")))
    # Sizes on disk say little about texts with their trigrams, so no side is broadcast.
    met = (keys.alias("a").join(keys.alias("b").hint("merge"), F.col("a.key") == F.col("b.key"))
           .where((F.col("a.node") < F.col("b.node")) & _may_be_alike())
           .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    both = (met.join(texts.select(F.col("node").alias("a"), F.col("grams").alias("x")).hint("merge"), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("grams").alias("y")).hint("merge"), "b")
            .withColumn("shared", F.size(F.array_intersect("x", "y")))
            .withColumn("all", F.size("x") + F.size("y") - F.col("shared")))
    return both.where(F.col("shared") * OF >= F.col("all") * SHARED).select(
        "a", "b", (F.col("shared") / F.col("all")).alias("similarity"))


def similar_addresses(t: Tables) -> DataFrame:
    """Pairs of locations with almost the same address: (lid, similar_lid, similarity, likely_same).

    Addresses are compared by their distinct trigrams, ignoring case and extra white space.
    ``likely_same`` tells a dwelling entered twice from the one next door: both have the
    same unit and the same digits in order.  Locations without a unit, address or zip code
    are left out.  Equal addresses are compared once.
    """
    places = checkpointed(
        t.service_locations.select(
            "lid", plain_address().alias("text"),
            F.concat_ws("|", F.lower(F.regexp_replace("unit", WHITE, "")),
                        F.regexp_replace(plain_address(), "[^0-9]", "")).alias("mark"))
        .where(F.col("text").isNotNull()))
    texts = checkpointed(places.groupBy("text").agg(F.min("lid").alias("node"))
                         .withColumn("grams", trigrams("text")).where(F.size("grams") > 0))
    alike = _alike_texts(texts).unionByName(
        texts.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(1.0).alias("similarity")))
    homes = (places.join(texts.select("text", "node").hint("merge"), "text").select("node", "lid", "mark")
             .hint("merge"))
    found = (alike.join(homes.toDF("a", "lid_a", "mark_a"), "a").join(homes.toDF("b", "lid_b", "mark_b"), "b")
             .where((F.col("a") != F.col("b")) | (F.col("lid_a") < F.col("lid_b"))))
    return found.select(F.least("lid_a", "lid_b").alias("lid"), F.greatest("lid_a", "lid_b").alias("similar_lid"),
                        "similarity", (F.col("mark_a") == F.col("mark_b")).alias("likely_same"))
