"""Document fingerprints by one-permutation MinHash, in built-in column functions only.

Each run of five words is hashed once; the hash's high bits choose one of 128 bins, and a
bin keeps its least hash. An empty bin borrows from the filled bin that comes first in a
random order of its own, so equal texts agree everywhere and borrowed bins add no bias.
Four low bits of each bin are stored. Two unlike bins still agree in one case of sixteen,
which the estimate corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.operators.arrays import bind
from tallyforge.sources.scratch import stored

BIN_BITS = 7
BINS = 1 << BIN_BITS
SHINGLE_WORDS = 5
KEPT_BITS = 4
SPACES = r"[\x20\x09-\x0D]+"


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _shingles(words: Column) -> Column:
    def run(first: Column, at: Column) -> Column:
        return F.xxhash64(first, *(F.get(words, at + k) for k in range(1, SHINGLE_WORDS)))

    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))), run)


def _least_of_bins(ordered: Column) -> Column:
    """In ascending order a bin's least value is the first that has its high bits."""
    return F.filter(ordered, lambda x, k: (k == 0) | (_bin(x) != _bin(F.get(ordered, k - 1))))


def _filled(least: Column) -> Column:
    """A value for each bin, its own or a borrowed one."""

    def borrowed(number: Column) -> Column:
        return F.array_min(F.transform(least, lambda x: F.struct(F.xxhash64(number, _bin(x)).alias("turn"), x.alias("x"))))["x"]

    def value(number: Column, own: Column) -> Column:
        return F.coalesce(F.try_element_at(own, number), borrowed(number))

    own = F.map_from_arrays(F.transform(least, _bin), least)
    return bind(own, lambda m: F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), lambda b: value(b, m)))


def fingerprint(text: Column) -> Column:
    """The packed low bits of a whole text's bins as 128 hexadecimal digits.

    Texts with fewer than five words are one run; null texts and texts without words have
    the digits 0 only.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    least = bind(F.transform(words, lambda w: F.xxhash64(w)), lambda w: bind(F.sort_array(_shingles(w)), _least_of_bins))
    digit = lambda x: F.substring(F.lit("0123456789abcdef"), (x.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)) + 1).cast("int"), F.lit(1))
    digits = lambda found: F.when(F.size(found) == 0, F.lit("0" * BINS)).otherwise(F.array_join(F.transform(_filled(found), digit), ""))
    return bind(least, digits)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1."""
    differing = F.lit(0)
    for k in range(0, BINS, 8):
        a, b = (F.conv(F.substring(x, k + 1, 8), 16, 10).cast("bigint") for x in (one, other))
        bits = a.bitwiseXOR(b)
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        bits = bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(0x11111111))
        differing = differing + F.bit_count(bits)
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))


def following(ids: DataFrame) -> DataFrame:
    """For each id, the next smaller one; the largest follows the smallest: ``id, next_id``.

    Ids are sorted in ranges. Only each range's largest id is compared across ranges.
    """
    ranges = stored(ids.select("id").distinct().repartitionByRange("id").withColumn("part", F.spark_partition_id()), "id-ranges")
    tops = ranges.groupBy("part").agg(F.max("id").alias("top"))
    order = Window.orderBy(F.desc("top"))
    tops = tops.select("part", F.coalesce(F.lead("top").over(order), F.first("top").over(order)).alias("below"))
    within = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return ranges.withColumn("within", within).join(tops, "part").select("id", F.coalesce("within", "below").alias("next_id"))


def fingerprints_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of whole texts beside those of an edited text and of the next document.

    The edited text has its last half (rounded down, in code points) replaced by as many
    characters, or all, from the start of the next document in descending id order; the
    first document follows the last. Returns ``id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text is empty and a missing id
    the smallest; ids should be unique, as rows with the same id are paired with each other.
    """
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2**63)))
    texts = documents.select(key.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = stored(texts.select("id", F.char_length("text").cast("bigint").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    links = following(signed).join(signed, "id").withColumn("half", F.floor(F.col("n_chars") / 2).cast("int"))
    after = signed.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    links = stored(links.join(after, "next_id"), "followers")

    source = texts.select(F.col("id").alias("next_id"), "text")
    heads = source.join(links.select("next_id", "id", "half"), "next_id").select("id", F.expr("left(text, half)").alias("head"))
    heads = stored(heads, "heads")
    edited = F.expr("concat(left(text, cast(n_chars - half as int)), head)")
    rows = texts.join(heads.join(links, "id"), "id").withColumn("edited", edited)
    rows = rows.select("id", "n_chars", "fingerprint", "next_fingerprint", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return rows.select(
        F.nullif("id", F.lit(-(2**63))).alias("id"),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
