"""Archives are picked by a bitmap of ids where they are read."""

from pyspark.sql import functions as F

from filingkit.operators import facts as fx
from filingkit.operators import likely


def test_no_key_is_lost_and_few_others_stay(spark):
    rows = spark.range(40_000).select(F.concat(F.lit("k"), "id").alias("key"), F.lit("wide").alias("content"))
    keys = rows.where("hash(key) % 10 = 0").unionByName(spark.createDataFrame([(None, None)], "key string, content string"))
    got = likely.with_likely_keys(rows.unionByName(keys.where("key IS NULL")), keys, "key")
    assert got.columns == rows.columns
    wanted = {r.key for r in keys.collect() if r.key}
    found = [r.key for r in got.collect()]
    assert wanted <= set(found) and len(found) == len(set(found)) <= len(wanted) + 10
    assert likely.with_likely_keys(rows, keys.where("false"), "key").count() == 0


def test_archive_bytes_are_never_shuffled(spark, small_dir, capsys):
    archives = spark.read.parquet(f"{small_dir}/filing_archives.parquet")
    ids = archives.select("filing_id").where("year = 2018")
    picked = fx.extract_custom_facts(likely.with_likely_keys(archives, ids, "filing_id")).join(ids.distinct(), "filing_id")
    picked.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    exchanges = [n for n in nodes if "Exchange" in n.split("\n")[0] and "Input" in n]
    assert exchanges and not any("content#" in n for n in exchanges)
