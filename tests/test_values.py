import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.values import to_target

EXACT = Context(prec=5000, Emax=10**17, Emin=-(10**17))


def plain(text, low, high):
    number = Decimal(text.strip(" "))
    if number.adjusted() > 30 and number:
        return None
    value = int(number.quantize(0, ROUND_HALF_UP, EXACT)) if number.adjusted() > -30 else 0
    return value if low <= value <= high else None


def test_integers_are_rounded_once_whatever_the_exponent(spark):
    texts = ["24999999999999999999999e-22", "0.0000000000000000015e18", "0.00000000000000000025e19", "0e99999999999", "1e-99999999999", "1e99999999999"]
    texts += ["2147483647.4999999999999999999999", "2147483647.5", "-2147483648.5", "1e+05", "-2.5", ".5e0", "5.", "000000000000000000000007.5", " 12e-1 ", "-0.4e0"]
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123459", k=n))
    for _ in range(3000):
        whole, fraction = digits(rng.randrange(25)), digits(rng.randrange(25))
        texts.append(rng.choice(["", "-", "+"]) + (whole or "0") + rng.choice(["", "." + fraction]) + rng.choice(["", f"e{rng.randrange(-30, 30)}", f"E+{rng.randrange(12)}"]))
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for kind, low, high in ((T.IntegerType(), -(2**31), 2**31 - 1), (T.ByteType(), -128, 127)):
        found = frame.select("text", to_target("text", kind).alias("value")).collect()
        assert [(r["text"], r["value"]) for r in found] == [(t, plain(t, low, high)) for t in texts]


def test_other_texts_stay_null(spark):
    texts = ["", "NA", "1e", "e5", "4,500", "1 2e3", " 1e3", "１e1", "1e5x" * 9, None]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert frame.where(to_target("text", T.IntegerType()).isNotNull()).select(F.col("text")).collect() == []
