"""Fingerprints of texts that do not depend on the order of their paragraphs.

A paragraph is a line, and its sentences are hashed one by one, so that a long
paragraph that changed in one place stays alike.  Each sentence gives a wide
vector of zeros and ones from the bits of its hashes, and a text's fingerprint is
the sum of these vectors.  Equal sets of paragraphs have equal fingerprints, the
fingerprint of a text put together is the sum of its parts', and paragraphs can
be added or taken away without the rest of the text.

Each counter is kept modulo 2,048, five in one number, with a spare bit that takes
the carry.  Counters of unlike texts differ at random around half the number of
sentences, so two fingerprints also tell how much of the texts is shared.  That
holds for texts of up to 100,000 sentences; equality holds at any length.

A null text counts as empty; an empty text has no sentences and a fingerprint of
zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEEDS = 3
_LANE_BITS, _LANES = 12, 5
_ONES = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
_SPARE = _ONES << _LANE_BITS - 1
_KEPT = _ONES * ((1 << _LANE_BITS - 1) - 1)
_MODULUS = 1 << _LANE_BITS - 1
COUNTERS = SEEDS * _LANE_BITS * _LANES

# At each line break, and after a space that follows the end of a sentence.
_SENTENCE_ENDS = r"\n|(?<=[.!?] )"


def sentences(text: Column) -> Column:
    """A text's sentences; an empty line counts as one."""
    return F.when(text != "", F.split(text, _SENTENCE_ENDS)).otherwise(F.array().cast("array<string>"))


def fingerprint(text: Column) -> Column:
    """The number of sentences, then the packed sums of their vectors."""
    shifts = F.array(*map(F.lit, range(_LANE_BITS)))

    def sums(hashes: Column) -> Column:
        def one(shift: Column) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: (
                total + F.call_function("shiftrightunsigned", h, shift).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_KEPT)))
        return F.transform(shifts, one)

    def hashes(found: Column, seed: int) -> Column:
        return F.transform(found, lambda sentence: F.xxhash64(sentence, F.lit(seed)))

    # A list of one element names the sentences, so that they are found once.
    def of(found: Column) -> Column:
        return F.concat(F.array(F.size(found).cast("bigint")), *(sums(hashes(found, seed)) for seed in range(SEEDS)))

    return F.transform(F.array(sentences(F.coalesce(text, F.lit("")))), of)[0]


def add(one: Column, other: Column) -> Column:
    """The fingerprint of two texts with a line break between them."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_KEPT)))


def take_away(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when the paragraphs of ``part`` are deleted from ``whole``."""
    return F.zip_with(whole, part, lambda a, b: (a.bitwiseOR(F.lit(_SPARE)) - b).bitwiseAND(F.lit(_KEPT)))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of sentences that two texts have in common, from 0 to 1."""
    def deviations(found: Column) -> Column:
        def of(word: Column) -> Column:
            return F.transform(F.array(*(F.lit(lane * _LANE_BITS) for lane in range(_LANES))), lambda shift: (
                F.pmod(2 * F.call_function("shiftright", word, shift).bitwiseAND(F.lit(_MODULUS - 1)) - found[0]
                       + _MODULUS, F.lit(2 * _MODULUS)) - _MODULUS).cast("double"))
        return F.flatten(F.transform(F.slice(found, 2, SEEDS * _LANE_BITS), of))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def of(pair: Column) -> Column:
        return F.greatest(F.lit(0.0), 2 * product(pair[0], pair[1])
                          / F.nullif(product(pair[0], pair[0]) + product(pair[1], pair[1]), F.lit(0.0)))

    share = F.transform(F.array(F.array(deviations(one), deviations(other))), of)[0]
    return F.when(one == other, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def as_text(found: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(found, lambda word: F.lower(F.lpad(F.hex(word), 15, "0"))), "")


def with_next_below(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the given columns of the row with the next smaller ``key``, and of the largest for the last.

    Rows are shuffled once, into ranges of the key with equally many rows.  The
    largest key of each range also goes to the range above, so no range needs
    another.  Rows with equal keys follow each other in the order of ``columns``;
    a row without a key has no next one.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found, largest = rows.agg(
        F.percentile_approx(key, [(i + 1) / ranges for i in range(ranges)], 20 * ranges + 10_000), F.max(key)).first()
    edges = sorted({*(found or []), largest} - {None})
    edge_list = F.expr(f"array({','.join(f'{edge}L' for edge in edges)})").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(edges).bit_length()))))
    # Binary search for the number of ranges that end below the key.
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(edge_list, at + step - 1) < F.col(key), at + step).otherwise(at))
    place = F.when(F.col(key).isNull(), -1 - F.pmod(F.xxhash64(*columns), F.lit(ranges)).cast("int")).otherwise(place)
    both = F.when(F.get(edge_list, F.greatest(F.col("_range"), F.lit(0))) == F.col(key),
                  F.array("_range", (F.col("_range") + 1) % max(1, len(edges)))).otherwise(F.array("_range"))
    order = Window.partitionBy("_range").orderBy(F.desc("_above"), key, *columns)
    return (rows.withColumn("_range", place)
            .select(*rows.columns, F.posexplode(both).alias("_above", "_range"))
            .withColumns({f"_{column}": F.lag(column).over(order) for column in columns})
            .withColumn("next", F.when(F.col(key).isNotNull(), F.struct(*(F.col(f"_{c}").alias(c) for c in columns))))
            .where("_above = 0").select(*rows.columns, "next"))


def replace_end(text: Column, following: Column) -> Column:
    """A text whose last half is replaced by as much of the start of another."""
    length = F.char_length(text)
    half = F.floor(length / 2).cast("int")
    return F.concat(F.left(text, length - half), F.left(F.coalesce(following, F.lit("")), half))
