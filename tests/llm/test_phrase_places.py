import numpy as np

from ledgerline.llm import phrases


def test_places_arrive_as_bits(spark):
    counters = [0, 1, 32767, 32768, phrases.TABLE - 1, phrases.TABLE + 5, -1, 1]
    df = spark.createDataFrame([(c,) for c in counters], "counter int")
    assert sorted(phrases.places_of(df)) == sorted({c & (phrases.TABLE - 1) for c in counters})
    many = spark.range(3_000_000).selectExpr("CAST(id * 5 AS int) AS counter")
    assert np.array_equal(np.sort(phrases.places_of(many)), np.arange(0, 15_000_000, 5))
