"""Fingerprints: recovered differences equal the sets' differences."""

import random

from pyspark.sql import functions as F

from agriprice.llm import sketch


def test_peeling_recovers_the_differing_paragraphs(spark):
    r = random.Random(2)
    rows = []
    for i in range(40):
        common = [r.getrandbits(62) for _ in range(r.randrange(60))]
        rows.append((i, common + [r.getrandbits(62) for _ in range(r.randrange(8))], common + [r.getrandbits(62) for _ in range(r.randrange(8))]))
    df = spark.createDataFrame(rows, "id long, a array<bigint>, b array<bigint>")
    peeled = df.withColumn("p", sketch.peel(sketch.subtract(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))))).collect()
    assert sum(x.p.done for x in peeled) >= 38
    for x in peeled:
        if x.p.done:
            assert set(x.p.left) == set(x.a) - set(x.b) and set(x.p.right) == set(x.b) - set(x.a)


def test_stuck_differences_are_solved(spark, monkeypatch):
    """Far more digests than a sketch holds are spread over further sketches; without retries they are compared directly."""
    r = random.Random(8)
    both = [r.getrandbits(60) << 3 for _ in range(50)]
    rows = [(both + [r.getrandbits(60) << 3 for _ in range(n)], both + [r.getrandbits(60) << 3 for _ in range(2 * n)]) for n in (0, 1, 20, 60)]
    df = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    for spread, tries in ((16, 32), (1000, 32), (1000, 1)):
        monkeypatch.setattr(sketch, "SPREAD", spread)
        monkeypatch.setattr(sketch, "TRIES", tries)
        got = df.select(sketch._spread(F.col("a"), F.col("b")).alias("x")).collect()
        assert [(g.x.left, g.x.right, g.x.done) for g in got] == [(n, 2 * n, True) for n in (0, 1, 20, 60)]


def test_likeness_of_versions(spark):
    r = random.Random(4)
    line = lambda: " ".join(f"w{r.randrange(999)}" for _ in range(5))
    base = [line() for _ in range(120)]
    texts = [("\n".join(base), "\n".join(base)), ("\n".join(base), "\n".join(base[:60] + [line() for _ in range(60)])),
             ("\n".join(base), "\n".join(line() for _ in range(120))), ("", None), ("a", ""), (None, None)]
    df = sketch.with_fingerprints(spark.createDataFrame(texts, "x string, y string"), {"fx": F.col("x"), "fy": F.col("y")})
    got = sketch.with_likeness(df, "fx", "fy", "like").collect()
    assert [round(g.like, 3) for g in got] == [1.0, 0.333, 0.0, 1.0, 0.0, 1.0]
    assert [g.fx == g.fy for g in got] == [True, False, False, True, False, True]
    assert sketch.with_fingerprints(df.limit(0).select("x"), {"f": F.col("x")}).count() == 0


def test_likeness_of_long_lines_with_another_end(spark):
    r = random.Random(6)
    text = lambda n: "".join(r.choice("abcdefg é中 ") for _ in range(n))
    rows = []
    for n in (60, 200, 2083, 4100, 9000):
        base = text(n)
        rows += [(base, base[: n - n // 3] + text(n // 4)), (base, base[: n - n // 3]), (base, base + text(n))]
    df = sketch.with_fingerprints(spark.createDataFrame(rows, "x string, y string"), {"fx": F.col("x"), "fy": F.col("y")})
    assert all(0.15 < g.like < 1 for g in sketch.with_likeness(df, "fx", "fy", "like").collect())
    cut = spark.createDataFrame([("a" * 32 + "b" * 96 + "c" * 384 + "d" * 512 + "e\n",)], "x string")
    assert cut.select(F.size(sketch.paragraph_digests(F.col("x")))).first()[0] == 6
