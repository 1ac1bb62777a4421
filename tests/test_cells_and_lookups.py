import json

import pytest


def test_published_enrichment_messages_omit_nulls(spark, tmp_path):
    from pyspark.sql import functions as F

    from riverbed.sinks.topics import publish
    rows = spark.createDataFrame([("1", None, 7.0), ("2", "ann", 1.5)], "id string, name string, amount double")
    folder = str(tmp_path / "topic")
    publish(rows, F.to_json(F.struct("id", "name", "amount")), key=F.col("id"), folder=folder)
    got = {r.key: json.loads(r.value) for r in spark.read.parquet(folder).collect()}
    assert got == {"1": {"id": "1", "amount": 7.0}, "2": {"id": "2", "name": "ann", "amount": 1.5}}
