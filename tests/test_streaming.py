"""Streaming loads from a message folder: replay safety and agreement with batch."""

import datetime as dt
import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.operators.classify import classify_messages
from recordflow.sources.messages import broker_messages, read_messages
from recordflow.sources.tables import Warehouse
from recordflow.specs import COVID
from recordflow.streaming.batches import start_batches
from recordflow.streaming.bursts import UpdateBursts
from recordflow.streaming.dedupe import first_deliveries
from recordflow.streaming.ingest import StreamLoad, stream_messages
from recordflow.streaming.lateness import LateArrivals, TopicLoad
from recordflow.streaming.windows import HourlyCounts

# Made-up COVID feature payloads: valid ones, a missing key, bad UTF-8, junk.
GOOD = ('{"business_id":"b%d","highlights":"FALSE","delivery or takeout":"TRUE","Grubhub enabled":"FALSE",'
        '"Call To Action enabled":"FALSE","Request a Quote Enabled":"FALSE","Covid Banner":"Open",'
        '"Temporary Closed Until":"FALSE","Virtual Services Offered":"FALSE"}\n')
PAYLOADS = [(GOOD % i).encode() for i in range(12)] + [
    GOOD.replace("Covid Banner", "Covid_Banner").encode() % 99, b"\xff\xfe", b"not json", b"[1]",
]


def _write_folder(spark, folder, files=4):
    rows = [(i, f"{1000 + i}", bytearray(p)) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "msg_offset long, message_id string, value binary").selectExpr(
        "msg_offset", "message_id", "cast(null as timestamp_ntz) as publish_ts", "value")
    for k in range(files):
        df.where(f"msg_offset % {files} = {k}").coalesce(1).write.mode("append").parquet(folder)
    return df


class _Crash(StreamLoad):
    """Fails after the data write of its second micro-batch (made up to test recovery)."""

    batches = 0

    def _after_data_write(self):
        type(self).batches += 1
        if type(self).batches == 2:
            raise RuntimeError("simulated crash")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_restart_equals_batch(spark, scratch):
    topic = os.path.join(scratch, "topic")
    source = _write_folder(spark, topic)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    ck = os.path.join(scratch, "ck")
    q = _Crash(COVID, wh, "t.covid", "t.error").start(stream_messages(spark, topic, max_files_per_trigger=1), ck)
    try:
        q.awaitTermination()
    except Exception:
        pass
    StreamLoad(COVID, wh, "t.covid", "t.error").start(
        stream_messages(spark, topic, max_files_per_trigger=1), ck).awaitTermination()
    classified = classify_messages(source, COVID)
    expected = classified.where("error_kind is null").select(*COVID.columns)
    assert _bag(wh.read("t.covid", COVID.schema)) == _bag(expected)
    assert wh.read("t.error").count() == classified.where("error_kind is not null").count() == 4

    # A new checkpoint reads everything again and keeps the earlier rows.
    StreamLoad(COVID, wh, "t.covid", "t.error").start(
        stream_messages(spark, topic, max_files_per_trigger=2), os.path.join(scratch, "ck2")).awaitTermination()
    assert wh.read("t.covid", COVID.schema).count() == 2 * expected.count()


def test_emptied_checkpoint_loads_again_beside_earlier_rows(spark, scratch):
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    _write_folder(spark, topic, files=2)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for run in (1, 2):
        StreamLoad(COVID, wh, "t.covid", "t.error").start(stream_messages(spark, topic), ck).awaitTermination()
        assert wh.read("t.covid", COVID.schema).count() == 12 * run
        shutil.rmtree(ck)


def test_hourly_counts_do_not_depend_on_batches_or_lateness(spark, scratch):
    start = dt.datetime(2022, 3, 13)
    # Made-up messages that jump back and forth over ten days; hours 2 and 3 of one day are apart in every zone.
    rows = [(i, f"{i}", start + dt.timedelta(hours=(i * 97) % 240 if i % 5 else 2 + i % 2, minutes=i),
             bytearray(PAYLOADS[i % len(PAYLOADS)])) for i in range(120)]
    df = spark.createDataFrame(rows, "msg_offset long, message_id string, publish_ts timestamp_ntz, value binary")
    expected = {}
    for i, _, at, _ in rows:
        hour = expected.setdefault(at.replace(minute=0), [0, 0, set()])
        hour[0] += 1
        if i % len(PAYLOADS) < 12:
            hour[1] += 1
            hour[2].add(i % len(PAYLOADS))
    for files in (1, 6):
        topic = os.path.join(scratch, f"topic{files}")
        for k in range(files):
            df.where(f"msg_offset % {files} = {k}").coalesce(1).write.mode("append").parquet(topic)
        counts = HourlyCounts(Warehouse(spark, os.path.join(scratch, f"wh{files}")), "t.hours")
        counts.start(stream_messages(spark, topic, max_files_per_trigger=1),
                     os.path.join(scratch, f"ck{files}")).awaitTermination()
        assert {r[0]: tuple(r)[1:] for r in counts.read().collect()} == {
            hour: (n, good, len(ids)) for hour, (n, good, ids) in expected.items()}


def _jumping_records(n=150):
    """Made-up records of three partitions: times mostly rise, some fall back, some repeat; offsets have gaps."""
    start = dt.datetime(2022, 3, 13)
    return [(i, 0 if i % 4 else i % 3, i + i // 40, start + dt.timedelta(minutes=20 * i - (0, 0, 0, 60, 0, 61, 900)[i % 7]),
             bytearray(PAYLOADS[i % len(PAYLOADS)])) for i in range(n)]


def _in_order(df, column, folder, files, n=150):
    """Write the rows as files whose times follow the order of arrival."""
    for k in range(files):
        df.where(f"{column} * {files} div {n} = {k}").coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > 1_700_000_000:
                os.utime(path, (1_600_000_000 + 60 * k,) * 2)


def test_late_arrivals_do_not_depend_on_batches(spark, scratch):
    rows, expected, newest = _jumping_records(), {}, dt.datetime.min
    for _, _, _, at, _ in rows:
        newest = max(newest, at)
        counts = expected.setdefault(newest.replace(minute=0), [0, 0])
        counts[0] += 1
        counts[1] += newest - at > dt.timedelta(hours=1)
    assert sum(late for _, late in expected.values()) > 20
    df = spark.createDataFrame(rows, "msg_offset long, partition int, offset long, publish_ts timestamp_ntz, value binary")
    for files in (1, 5):
        topic = os.path.join(scratch, f"topic{files}")
        _in_order(df.selectExpr("msg_offset", "'m' message_id", "publish_ts", "value"), "msg_offset", topic, files)
        late = LateArrivals(Warehouse(spark, os.path.join(scratch, f"wh{files}")), "t.late")
        for _ in range(2):  # the second start finds nothing new
            late.start(stream_messages(spark, topic, max_files_per_trigger=1),
                       os.path.join(scratch, f"ck{files}")).awaitTermination()
        assert {r[0]: list(r)[1:] for r in late.read().collect()} == expected


class _TopicCrash(TopicLoad):
    """Fails after both writes of its second micro-batch (made up to test recovery)."""

    def _account(self, classified, load_id):
        super()._account(classified, load_id)
        if load_id.endswith("-1"):
            raise RuntimeError("simulated crash")


def test_topic_load_accounts_for_every_partition(spark, scratch):
    rows, expected, newest = _jumping_records(), {}, {}
    for i, part, offset, at, _ in rows:
        p = expected.setdefault(part, [0, 0, 0, offset, offset, 0, 0])
        good = i % len(PAYLOADS) < 12
        newest[part] = max(newest.get(part, at), at)
        p[:3] = p[0] + 1, p[1] + good, p[2] + (not good)
        p[4] = offset
        p[5] = p[4] - p[3] + 1 - p[0]
        p[6] += at < newest[part]
    df = spark.createDataFrame(rows, "record_id long, partition int, offset long, timestamp timestamp_ntz, value binary")
    topic, wh = os.path.join(scratch, "topic"), Warehouse(spark, os.path.join(scratch, "wh"))
    _in_order(df.selectExpr("*", "'t' topic", "cast(null as binary) key"), "record_id", topic, 4)
    stream = lambda: read_messages(spark, topic, schema=spark.read.parquet(topic).schema, max_files_per_trigger=1)
    names = (COVID, wh, "t.covid", "t.partitions", "t.error")
    with pytest.raises(StreamingQueryException):
        _TopicCrash(*names).start(stream(), os.path.join(scratch, "ck")).awaitTermination()
    load = TopicLoad(*names)
    load.start(stream(), os.path.join(scratch, "ck")).awaitTermination()
    assert {r[0]: list(r)[1:] for r in load.partitions().collect()} == expected
    assert wh.read("t.covid", COVID.schema).count() == sum(p[1] for p in expected.values())
    assert wh.read("t.error").count() == sum(p[2] for p in expected.values())


def test_only_the_first_delivery_counts(spark, scratch):
    # Made-up messages: copies with other payloads, in one micro-batch and in later ones, also after a restart.
    rows = [(i, f"m{i * 7 % 40}", i, bytearray((GOOD % i).encode())) for i in range(120)]
    df = spark.createDataFrame(rows, "msg_offset long, message_id string, n long, value binary").selectExpr(
        "msg_offset", "message_id", "cast(null as timestamp_ntz) publish_ts", "value")
    topic, wh = os.path.join(scratch, "topic"), Warehouse(spark, os.path.join(scratch, "wh"))
    start = lambda: StreamLoad(COVID, wh, "t.covid", "t.error", data_extra=("message_id",)).start(
        first_deliveries(stream_messages(spark, topic, max_files_per_trigger=1)), os.path.join(scratch, "ck")).awaitTermination()
    _in_order(df.where("msg_offset < 60"), "msg_offset", topic, 2, n=60)
    start()
    df.where("msg_offset >= 60").coalesce(1).write.mode("append").parquet(topic)
    start()
    first = {}
    for i, message, *_ in rows:
        first.setdefault(message, f"b{i}")
    assert sorted((r.message_id, r.business_id) for r in wh.read("t.covid").collect()) == sorted(first.items())


def test_first_deliveries_of_odd_messages_without_python(spark, scratch, capsys):
    # Made-up messages without an id or a place, and one that comes twice; a message without a place comes last.
    rows = [[(5, None, b"late"), (3, None, b"null id"), (None, "a", b"no place"), (4, "a", b"a"), (None, "b", b"b"), (6, "c", b"c"), (6, "c", b"c")],
            [(7, None, b"again"), (8, "b", b"again"), (9, "d", None)]]
    topic, found = os.path.join(scratch, "topic"), []
    for k, part in enumerate(rows):
        df = spark.createDataFrame(part, "msg_offset long, message_id string, value binary")
        df.selectExpr("msg_offset", "message_id", "timestamp_ntz'2022-03-01' publish_ts", "value").repartition(3).write.mode("append").parquet(topic)
        query = start_batches(first_deliveries(stream_messages(spark, topic)), lambda batch, _: found.append(
            {(r.msg_offset, r.message_id, r.value and bytes(r.value)) for r in batch.collect()}), os.path.join(scratch, "ck"))
        query.awaitTermination()
        query.explain()
    assert found == [{(3, None, b"null id"), (4, "a", b"a"), (None, "b", b"b"), (6, "c", b"c")}, {(9, "d", None)}]
    plan = capsys.readouterr().out
    assert "Deduplicate" in plan and "Pandas" not in plan


def test_kafka_records_feed_the_topic_load(spark, scratch):
    # A made-up table with the columns of Spark's Kafka source.
    start = dt.datetime(2022, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, bytearray(PAYLOADS[i % 16]), "covid", i % 2, i // 2 + 5, start + dt.timedelta(minutes=i), 0) for i in range(32)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    folder = os.path.join(scratch, "topic")
    broker_messages(records, keep_own=True).coalesce(1).write.parquet(folder)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    stream = read_messages(spark, folder, schema=spark.read.parquet(folder).schema)
    load = TopicLoad(COVID, wh, "t.covid", "t.partitions", "t.error")
    load.start(stream, os.path.join(scratch, "ck")).awaitTermination()
    assert sorted(map(tuple, load.partitions().collect())) == [(0, 16, 12, 4, 5, 20, 0, 0), (1, 16, 12, 4, 5, 20, 0, 0)]
    first = broker_messages(records).orderBy("publish_ts").first()
    assert (first.msg_offset, first.message_id, first.publish_ts) == (5, "covid-0-5", dt.datetime(2022, 3, 1))


def test_bursts_do_not_depend_on_batches(spark, scratch):
    rng, start = random.Random(3), dt.datetime(2022, 3, 1)
    # Made-up updates of a few businesses, some redelivered, in an order that is far from that of their times.
    at = [start + dt.timedelta(minutes=rng.choice([20, 30, 60]) * rng.randrange(120), seconds=rng.choice([0, 0, 1])) for _ in range(150)]
    rows = [(i, f"m{i}", at[i], bytearray(PAYLOADS[i % 4 if i % 9 else 14])) for i in range(150)]
    rows = [(i, *rows[rng.randrange(i + 1) if i % 5 == 4 else i][1:]) for i in range(150)]
    times, expected = {}, set()
    for _, message, t, payload in rows:
        if bytes(payload) in PAYLOADS[:4]:
            times.setdefault(f"b{PAYLOADS.index(bytes(payload))}", {})[message] = t
    for business, seen in times.items():
        group = []
        for t in [*sorted(seen.values()), dt.datetime.max]:
            if group and t - group[-1] > dt.timedelta(hours=1):
                if len(group) > 2:
                    expected.add((business, group[0], group[-1], len(group)))
                group = []
            group.append(t)
    df = spark.createDataFrame(rows, "msg_offset long, message_id string, publish_ts timestamp_ntz, value binary")
    for files in (1, 5):
        topic = os.path.join(scratch, f"topic{files}")
        _in_order(df, "msg_offset", topic, files)
        bursts = UpdateBursts(Warehouse(spark, os.path.join(scratch, f"wh{files}")), "t.bursts")
        for _ in range(2):  # the second start finds nothing new
            bursts.start(stream_messages(spark, topic, max_files_per_trigger=1), os.path.join(scratch, f"ck{files}")).awaitTermination()
        got = [tuple(r) for r in bursts.read().collect()]
        assert len(got) == len(expected) > 5 and set(got) == expected


def test_bursts_of_odd_messages_read_only_what_they_need(spark, scratch, capsys):
    # Made-up updates 40 minutes apart: one without a time, one rejected, one redelivered with another payload.
    rows = [(i, f"m{i}", None if i == 2 else dt.datetime(2022, 3, 1) + dt.timedelta(minutes=40 * i), bytearray(PAYLOADS[0]), "x") for i in range(9)]
    rows[6] = (6, "m6", rows[6][2], bytearray(PAYLOADS[-1]), "x")
    rows.append((9, "m6", rows[6][2], bytearray(PAYLOADS[0]), "x"))
    df = spark.createDataFrame(rows, "msg_offset long, message_id string, publish_ts timestamp_ntz, value binary, headers string")
    topic = os.path.join(scratch, "topic")
    df.repartition(3).write.parquet(topic)
    bursts = UpdateBursts(Warehouse(spark, os.path.join(scratch, "wh")), "t.bursts")
    query = bursts.start(read_messages(spark, topic, schema=df.schema), os.path.join(scratch, "ck"))
    query.awaitTermination()
    assert [tuple(r) for r in bursts.read().collect()] == [("b0", rows[3][2], rows[5][2], 3)]
    query.explain()
    plan = capsys.readouterr().out
    assert "value" in plan and "headers" not in plan and "Pandas" not in plan
