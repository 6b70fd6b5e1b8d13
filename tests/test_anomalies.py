import datetime as dt

from pyspark.sql import functions as F

from stratum.operators.anomalies import batch_anomalies, batch_profile


def test_outlying_batches_are_flagged(spark):
    start = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    data = []
    for b in range(30):
        stamp = start + dt.timedelta(days=b)
        n = 100 + (b % 5)
        for i in range(n):
            # Batch 25 is ten times larger; batch 27 has half of its ids missing.
            data.append((None if (b == 27 and i % 2) else str(i), stamp))
        if b == 25:
            data += [(str(i), stamp) for i in range(1000, 1900)]
    raw = spark.createDataFrame(data, "id string, process_date timestamp")
    out = {r.process_date.day: r for r in batch_anomalies(batch_profile(raw, F.col("id"))).collect()}
    assert out[26].anomaly and "rows" in out[26].reasons
    assert out[28].anomaly and "null_share" in out[28].reasons
    assert not any(r.anomaly for d, r in out.items() if d not in (26, 28))
    assert out[1].rows_z is None  # no history yet
