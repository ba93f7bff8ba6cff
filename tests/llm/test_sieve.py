from pyspark.sql import functions as F

from playlytics.llm.sieve import sieve


def test_no_number_that_is_there_is_missed(spark):
    numbers = spark.range(2000).select(F.xxhash64("id").alias("n"), "id")
    there = sieve(numbers.where("id < 1000"), "n")
    seen = numbers.groupBy((F.col("id") / 7).cast("int")).agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("l"))
    found = seen.select(F.inline(F.arrays_zip("l.id", there(F.col("l.n")).alias("may")))).collect()
    assert len(found) == 2000 and all(r.may for r in found if r.id < 1000)
    assert sum(r.may for r in found) < 1010
    assert sieve(numbers.limit(0), "n")(F.array("n")) is not None
