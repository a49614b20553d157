import random

from pyspark.sql import functions as F

from swapgrid.functions import hexint


def _word(value: int) -> str:
    return format(value % (1 << 256), "064x")


def test_words_round_trip_exactly(spark):
    rng = random.Random(5)
    values = [0, 1, 10 ** 8 - 1, 10 ** 8, 2 ** 32 - 1, 2 ** 64, 2 ** 120 - 1, 2 ** 120, 10 ** 38 - 1, 10 ** 38,
              2 ** 255 - 1, 2 ** 256 - 1]
    values += [rng.getrandbits(rng.choice([8, 40, 64, 100, 128, 200, 256])) for _ in range(300)]
    rows = [(_word(v), str(v)) for v in values]
    df = spark.createDataFrame(rows, "w string, expected string")
    got = df.select("expected", hexint.word_text("w").alias("text")).collect()
    assert all(r.expected == r.text for r in got)


def test_signed_words_and_difference(spark):
    rng = random.Random(9)
    pairs = [(rng.getrandbits(rng.choice([1, 30, 70, 130, 256])),
              rng.getrandbits(rng.choice([1, 30, 70, 130, 256]))) for _ in range(300)]
    pairs += [(0, 0), (5, 5), (0, 2 ** 256 - 1), (2 ** 256 - 1, 0)]
    df = spark.createDataFrame([(_word(a), _word(b), str(a - b)) for a, b in pairs],
                               "a string, b string, expected string")
    got = df.select("expected", hexint.difference_text("a", "b").alias("text")).collect()
    assert all(r.expected == r.text for r in got)

    negs = [-1, -(10 ** 18), 1 - 2 ** 120, -(2 ** 120), -(2 ** 255), 2 ** 255 - 1, 12345]
    df = spark.createDataFrame([(_word(v), str(v)) for v in negs], "w string, expected string")
    neg = hexint.word_is_negative(F.col("w"))
    df = df.withColumns({"m": F.when(neg, hexint.complement_word(F.col("w"))).otherwise(F.col("w")),
                         "neg": neg})
    text = hexint.word_text("m", "neg")
    got = df.select("expected", F.when(neg, F.concat(F.lit("-"), text)).otherwise(text).alias("t")).collect()
    assert all(r.expected == r.t for r in got)
