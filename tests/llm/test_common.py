import time

from pyspark.sql import functions as F

from eventlake.llm.common import drawn, store


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    counts = store(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    end = time.time() + 5  # executors delete them shortly after
    while shuffled() - before and time.time() < end:
        time.sleep(0.1)
    assert shuffled() <= before
    assert counts.count() == 100 and spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_shares_are_drawn_over_the_full_range_of_hashes(spark):
    ids = spark.range(200_000)
    for share in (0.5, 0.01, 0.0005):
        assert abs(ids.where(drawn(share, "id")).count() - share * 200_000) < 5 * (share * 200_000) ** 0.5
    assert ids.where(drawn(1.0, "id")).count() == 200_000
    # A share of far less than a millionth still draws the lowest hashes.
    least = ids.agg(F.min(F.xxhash64("id"))).first()[0]
    share = (least + 2**63) / 2**64 * 1.01
    assert share < 1e-4 and ids.where(drawn(share, "id")).count() >= 1
