"""Documents with equal texts, found with a Bloom filter.

Most texts occur once, and those rows need not be grouped.  A first pass marks the
places of every text's hash in a filter and keeps the places that were marked more than
once.  A second pass looks each row up: a text whose places are not all among them occurs
once and passes straight through; only the others are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpointed

# Places per row, and at most: the filter then takes 32 MB.  Beyond 16 million rows more
# texts that occur once are compared as well; the result is the same.
PLACES_PER_ROW = 16
MOST_PLACES = 2**28

WHITE_RUN = r"[\x20\x09-\x0D]+"


def _places(count: int) -> list[Column]:
    """Two places in 1..count for a row's digest."""
    return [F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(count)) + 1 for seed in (1, 2)]


def repeated_places(rows: DataFrame, count: int) -> DataFrame:
    """(bucket, bits): bitmaps of the places that ``rows`` mark more than once.

    One row stands for 32,768 places, so there are at most count / 32,768 of them.
    """
    marked = rows.select(F.explode(F.array(*_places(count))).alias("place"))
    crowded = marked.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return crowded.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def _is_marked(bits: Column, place: Column) -> Column:
    """Whether a bitmap has a place; False without a bitmap."""
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def possibly_repeated(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``suspect``: False only if no other row has the same digest."""
    filters = checkpointed(repeated_places(rows, count))
    suspect = F.lit(True)
    for number, place in enumerate(_places(count)):
        bucket, bits = f"bucket{number}", f"bits{number}"
        rows = (rows.withColumn(bucket, F.bitmap_bucket_number(place))
                .join(F.broadcast(filters.toDF(bucket, bits)), bucket, "left"))
        suspect = suspect & _is_marked(F.col(bits), place)
    return rows.withColumn("suspect", suspect).drop("bucket0", "bucket1", "bits0", "bits1")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): the equal texts among ``docs``.

    Texts are equal if they are so after each run of ASCII white space became one space;
    NULL counts as empty.  Of equal texts one row is kept, that with the smallest doc_id,
    and keep_id names it.  Repeated rows are members like any other, and one of them is
    kept.  Rows without a doc_id are kept only if no equal text has one; their keep_id
    is then NULL.  Other columns are ignored, and an empty table gives no rows.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_RUN, " ")
    rows = checkpointed(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                                    F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    places = min(MOST_PLACES, 1 << (PLACES_PER_ROW * total).bit_length())
    marked = possibly_repeated(rows, places)
    single = marked.where(~F.col("suspect")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"))

    suspects = marked.where("suspect").select("doc_id", "digest", "row")
    groups = checkpointed(
        suspects.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"),
             F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("keep"))
        .select("digest", "group_size", F.col("keep.doc_id").alias("keep_id"),
                F.col("keep.row").alias("keep_row")))
    # Fewer than a thousand groups can hold over a thousandth of the rows each.  They are
    # sent to the rows; all other groups are small enough to be shuffled by their text.
    large = F.col("group_size") * 1000 > total
    busy = F.broadcast(groups.where(large))
    members = (suspects.join(busy, "digest")
               .unionByName(suspects.join(busy.select("digest"), "digest", "left_anti")
                            .join(groups.where(~large), "digest")))
    return (single.unionByName(members.select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept")))
        .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))
