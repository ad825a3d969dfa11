"""Flats that are advertised under several listing ids.

Adverts can only match if they agree in where the flat is and how large.  Among those, the
descriptions are compared by the words they share.  Comparing all of them is avoided in
three steps: adverts with the same words count as one text; a text is found only through
its rarest words, since two texts that share most words share one of these; and only texts
found that way are compared in full.

Every text picks its rarest words by itself, from a small table of how common words are, so
words are counted but never shuffled one by one, and whole texts travel only to the final
comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion_spark.operators.chains import chain
from medallion_spark.session import scratch_dir

FLAT = ["region", "district", "listing_type", "rooms", "total_area_m2", "floor", "total_floors"]
WORD_GROUPS = 8192


def distinct_words(text: str) -> Column:
    """The lower-cased words of a text, each once, in order."""
    return F.sort_array(F.array_distinct(F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")))


def _rarest_first(adverts: DataFrame) -> Column:
    """The words of an advert in an order that all adverts share, mostly from rare to common.
    Words are counted in a fixed number of groups."""
    group = F.pmod(F.xxhash64("word"), F.lit(WORD_GROUPS)).cast("int")
    uses = dict(adverts.select(F.explode("words").alias("word")).groupBy(group).agg(F.count(F.lit(1))).collect())
    counts = F.split(F.lit(",".join(str(uses.get(i, 0)) for i in range(WORD_GROUPS))), ",").cast("array<bigint>")
    ranked = F.transform("words", lambda word: F.struct(
        F.get(counts, F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)).cast("int")).alias("uses"), word.alias("word")))
    return F.sort_array(ranked)["word"]


def _parity(half: int) -> Column:
    """64 bits that each say whether an odd number of words falls on them; every word falls on
    one bit of one half.  Texts differ in at least as many words as bits."""
    return F.expr(f"aggregate(words, 0L, (bits, word) -> bits ^ if(pmod(xxhash64(word), 128) div 64 = {half}, "
                  "shiftleft(1L, cast(pmod(xxhash64(word), 64) as int)), 0L))")


def _similar_texts(texts: DataFrame, words: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts about the same kind of flat that share at least ``percent``
    of the words in either.  ``texts`` has ``id``, ``n`` words, their parity in ``even``
    and ``odd``, and the ``keys`` of its rarest words; ``words`` has the ``words`` and ``flat`` of every ``id``."""
    rare = texts.select(F.explode("keys").alias("key"), "id", "n", "even", "odd")
    one, two = (rare.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "even", "odd")]) for side in "ab")
    bits = sum(F.bit_count(F.col(f"{half}_a").bitwiseXOR(F.col(f"{half}_b"))) for half in ("even", "odd"))
    found = (one.join(two, "key")
             .where((F.col("id_a") < F.col("id_b")) & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                    & (bits * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    # Words have no spaces, and one text takes less room on the way than an array.
    one, two = (words.select(F.col("id").alias(side), F.col("flat").alias(f"flat_{side}"), F.concat_ws(" ", "words").alias(f"words_{side}")) for side in "ab")
    size = [F.size(F.split(f"words_{side}", " ")) for side in "ab"]
    common = F.size(F.array_intersect(F.split("words_a", " "), F.split("words_b", " ")))
    # As a plain equality this would join the key, and the texts would be shuffled once for each side.
    same_flat = F.size(F.array_distinct(F.array("flat_a", "flat_b"))) == 1
    # common / (all words - common) >= percent / 100, with the common words looked up once.
    return (found.join(one, "a").join(two, "b").where(same_flat & (common * (100 + percent) >= (size[0] + size[1]) * percent))
            .select("a", "b"))


def reposted_listings(listings: DataFrame, percent: int = 80) -> DataFrame:
    """Every advert of a flat that has two or more: ``listing_id``; ``flat_id``, the smallest
    listing id of the flat; ``adverts``, how many it has.

    Two adverts match if they agree in region, district, type, rooms, area, floor and floors
    of the building, none of them null, and at least ``percent`` of the distinct words in
    either description are in both.  A description without words matches nothing.  Matches
    chain: what matches the same advert is the same flat.
    """
    spark, folder = listings.sparkSession, scratch_dir(listings.sparkSession, "reposts")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A filter on the words themselves would split every description a second time.
    rows = (listings.dropna(subset=FLAT).where(F.col("description").rlike(r"\S"))
            .select("listing_id", F.struct(*FLAT).alias("flat"), distinct_words("description").alias("words")))
    text = F.unhex(F.sha2(F.to_json(F.struct("flat", "words")), 256)).alias("text")
    adverts = written(rows.select("*", text), "adverts")
    # Two texts that share s of n words share one of the n - s + 1 rarest.
    n = F.size("words")
    rarest = F.slice(_rarest_first(adverts), F.lit(1), (n - F.ceil(n * percent / 100) + 1).cast("int"))
    found_by = F.struct(n.alias("n"), _parity(0).alias("even"), _parity(1).alias("odd"),
                        F.transform(rarest, lambda word: F.xxhash64("flat", word)).alias("keys"))
    texts = written(adverts.select("text", "listing_id", found_by.alias("found_by")).groupBy("text").agg(
        F.min("listing_id").alias("id"), F.first("found_by").alias("found_by")).select("text", "id", "found_by.*"), "texts")
    copies = (adverts.select("text", "listing_id").join(texts.select("text", "id"), "text").where("listing_id != id")
              .select(F.col("id").alias("a"), F.col("listing_id").alias("b")))
    similar = _similar_texts(texts, adverts.withColumnRenamed("listing_id", "id"), percent)
    flats = chain(similar.unionAll(copies))
    sizes = flats.groupBy("root").agg(F.count(F.lit(1)).alias("adverts"))
    return flats.join(sizes, "root").select(F.col("node").alias("listing_id"), F.col("root").alias("flat_id"), "adverts")
