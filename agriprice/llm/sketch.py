"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraph digests.

A text is cut into paragraphs; every paragraph's digest goes into one cell of each of three tables, where counts and
digests add up. Subtracting two texts' tables leaves only the paragraphs in which they differ, and peeling
cells with a single digest recovers them. When peeling gets stuck, the digests are spread over more tables and
peeled again. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 16
TABLES = 3
SPREAD = 16
TRIES = 32
_ROUNDS = 24
_PIECE = "(?s)^.{0,32}|(?<=^.{32}).{1,96}|(?<=^.{128}).{1,384}|.{1,512}"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's lines, with long lines cut after 32, 128, 512 and every further 512 characters.

    The cuts depend only on the place in the line, so an edit leaves all pieces before it as they were.
    """
    pieces = F.transform(F.split(text, "\n"), lambda line: F.transform(
        F.regexp_extract_all(line, F.lit(_PIECE), F.lit(0)), lambda piece: F.xxhash64(piece)))
    return F.array_distinct(F.flatten(pieces))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _placed(digests: Column, salt: Column | None = None) -> Column:
    """Digests (hashed again with a salt, if given) with their check sums and cells."""
    cell = lambda d, t: (F.shiftrightunsigned(d, 5 + 13 * t).bitwiseAND(CELLS - 1) + t * CELLS).cast("int").alias(f"c{t}")
    keys = digests if salt is None else F.transform(digests, lambda d: F.xxhash64(d, salt))
    return F.transform(keys, lambda d: F.struct(
        d.alias("key"), F.xxhash64(d).alias("check"), *[cell(d, t) for t in range(TABLES)]))


def _sketched(placed: Column) -> Column:
    table = lambda t: F.transform(F.sequence(F.lit(t * CELLS), F.lit((t + 1) * CELLS - 1)), lambda c: F.aggregate(
        F.filter(placed, lambda d: d[f"c{t}"] == c),
        F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check")),
        lambda s, d: F.struct((s["n"] + 1).alias("n"), s["key"].bitwiseXOR(d["key"]).alias("key"), s["check"].bitwiseXOR(d["check"]).alias("check"))))
    return F.concat(*[table(t) for t in range(TABLES)])


def sketch(digests: Column, salt: Column | None = None) -> Column:
    """Cells ``n, key, check``: how many digests fell into each, and their combination."""
    return _let(_placed(digests, salt), _sketched)


def subtract(left: Column, right: Column) -> Column:
    """Cells of what is in one of two sketches only."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def peel(cells: Column) -> Column:
    """``left, right``: digests recovered from subtracted sketches, and ``done``: whether that is all of them."""
    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("left"), none.alias("right"), F.lit(True).alias("more"))

    def without(state: Column, found: Column) -> Column:
        """The cells after the recovered digests have been taken out of all their cells."""
        return F.transform(state["cells"], lambda c, i: F.aggregate(
            F.filter(found, lambda p: (p["at"]["c0"] == i) | (p["at"]["c1"] == i) | (p["at"]["c2"] == i)), c,
            lambda s, p: F.struct((s["n"] - p["n"]).alias("n"), s["key"].bitwiseXOR(p["at"]["key"]).alias("key"),
                                  s["check"].bitwiseXOR(p["at"]["check"]).alias("check"))))

    def once(state: Column) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"])))
        found = F.transform(pure, lambda c: F.struct(c["n"].alias("n"), _placed(F.array(c["key"]))[0].alias("at")))
        side = lambda found, n: F.transform(F.filter(found, lambda p: p["n"] == n), lambda p: p["at"]["key"])
        return _let(found, lambda f: F.when(F.size(f) == 0, F.struct(
            state["cells"].alias("cells"), state["left"].alias("left"), state["right"].alias("right"), F.lit(False).alias("more"))).otherwise(F.struct(
                without(state, f).alias("cells"), F.concat(state["left"], side(f, 1)).alias("left"),
                F.concat(state["right"], side(f, -1)).alias("right"), F.lit(True).alias("more"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start,
                       lambda state, _: F.when(state["more"], once(state)).otherwise(state),
                       lambda state: F.struct(state["left"].alias("left"), state["right"].alias("right"), F.forall(
                           state["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0)).alias("done")))


def _spread(left: Column, right: Column) -> Column:
    """Sizes of the difference of two sets of digests by many sketches, each for about ``SPREAD`` digests.

    A stuck part is made again with other cells, spread over one more sketch each time. A part that is still stuck after
    ``TRIES`` times, far less likely than two texts with equal digests, is compared digest by digest.
    """
    parts = F.greatest(F.ceil((F.size(left) + F.size(right)) / SPREAD), F.lit(1)).cast("int")
    counts = lambda a, b, done: F.struct(a.alias("left"), b.alias("right"), done.alias("done"))
    add = lambda s, x: counts(s["left"] + x["left"], s["right"] + x["right"], s["done"] & x["done"])
    total = lambda found: F.aggregate(found, counts(F.lit(0), F.lit(0), F.lit(True)), add)
    own = lambda digests, i, n: F.filter(digests, lambda d: F.pmod(F.shiftright(d, 3), n.cast("long")) == i)
    again = lambda digests, i, n: F.filter(digests, lambda d: F.pmod(F.xxhash64(d, n), n.cast("long")) == i)

    def attempt(pair: Column, t: Column) -> Column:
        return total(F.transform(F.sequence(F.lit(0), t - 1), lambda i: _let(
            peel(subtract(sketch(again(pair["left"], i, t), t), sketch(again(pair["right"], i, t), t))),
            lambda x: counts(F.size(x["left"]), F.size(x["right"]), x["done"]))))

    def solve(pair: Column) -> Column:
        tried = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), counts(F.lit(0), F.lit(0), F.lit(False)),
                            lambda s, t: F.when(s["done"], s).otherwise(attempt(pair, t)))
        compared = counts(F.size(F.array_except(pair["left"], pair["right"])), F.size(F.array_except(pair["right"], pair["left"])), F.lit(True))
        return _let(tried, lambda s: F.when(s["done"], s).otherwise(compared))

    return total(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: _let(
        F.struct(own(left, i, parts).alias("left"), own(right, i, parts).alias("right")), solve)))


def fingerprint(cells: Column) -> Column:
    """A sketch as text: 40 hexadecimal digits for each cell."""
    return F.concat_ws("", F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["key"]), 16, "0"), F.lpad(F.hex(c["check"]), 16, "0"))))


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add ``<name>`` (fingerprint), ``<name>_digests`` and ``<name>_cells`` for every text column; null reads as empty."""
    df = df.withColumns({f"{name}_digests": paragraph_digests(F.coalesce(text, F.lit(""))) for name, text in texts.items()})
    df = df.withColumns({f"{name}_cells": sketch(F.col(f"{name}_digests")) for name in texts})
    return df.withColumns({name: fingerprint(F.col(f"{name}_cells")) for name in texts})


def with_likeness(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add the share of paragraphs common to two fingerprinted texts (0 to 1), found by subtracting their sketches.

    A stuck difference is tried again over more tables.
    """
    a, b = F.col(f"{left}_digests"), F.col(f"{right}_digests")
    df = df.withColumn("_peeled", peel(subtract(F.col(f"{left}_cells"), F.col(f"{right}_cells"))))
    first = F.struct(F.size("_peeled.left").alias("left"), F.size("_peeled.right").alias("right"), F.col("_peeled.done").alias("done"))
    df = df.withColumn("_found", F.when(F.col("_peeled.done"), first).otherwise(_spread(a, b)))
    common = F.greatest(F.size(a) - F.col("_found.left"), F.lit(0))
    return df.withColumn(name, common / (F.size(a) + F.size(b) - common)).drop("_peeled", "_found")
