"""Sensor, text-function and word-count jobs on small rows built here."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.functions.text import split_dropping_trailing
from shopstream.functions.udfs import register_all
from shopstream.plans import sensors, words

SAMPLE = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718207,36.3",
    "sensor_1,1547718209,32.8",
    "sensor_1,1547718212,37.1",
]
# Broken lines made up for the test, none of which may parse: blank, two
# fields, NaN, text, null; the last one is valid once its spaces are trimmed.
ODD = ["", "   ", "sensor_2,1547718200", "sensor_3,1547718200,NaN", "sensor_4,abc,1.0",
       "sensor_5,1547718200,warm", None, " sensor_1 , 1547718213 , 30.0 "]


def log(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "kafka_offset bigint, line string")


def readings(spark, lines=SAMPLE):
    return sensors.sensor_parse(log(spark, lines))


def test_parse_keeps_only_valid_lines(spark):
    got = readings(spark, SAMPLE + ODD).collect()
    assert len(got) == len(SAMPLE) + 1
    trimmed = [r for r in got if r.kafka_offset == len(SAMPLE) + len(ODD) - 1][0]
    assert (trimmed.id, trimmed.ts, trimmed.temperature) == ("sensor_1", 1547718213, 30.0)
    rejects = sensors.sensor_rejects(log(spark, SAMPLE + ODD)).count()
    assert rejects == len(ODD) - 1


def test_running_stats_api_sql_and_accumulator_agree(spark):
    r = readings(spark)
    api = {x.id: (x.cnt, round(x.avg_temp, 6)) for x in sensors.running_stats(r).collect()}
    assert api["sensor_1"] == (4, 35.5)
    r.createOrReplaceTempView("readings")
    sql = {x.id: (x.cnt, round(x.avg_temp, 6))
           for x in spark.sql(sensors.RUNNING_STATS_SQL.format(view="readings")).collect()}
    register_all(spark)
    acc = {x.id: (x.cnt, round(x.avg_temp, 6)) for x in spark.sql(
        "SELECT id, COUNT(*) AS cnt, avg_temp_of(SUM(temperature), COUNT(*)) AS avg_temp "
        "FROM readings GROUP BY id").collect()}
    assert api == sql == acc


def test_window_stats_example(spark):
    got = sensors.window_stats(readings(spark)).where("id = 'sensor_1'").collect()
    rows = sorted((int(x.window_end.timestamp()), x.cnt, round(x.avg_temp, 4)) for x in got)
    assert rows == [(1547718200, 1, 35.8), (1547718210, 2, 34.55), (1547718220, 1, 37.1)]


def test_moving_avg_example(spark):
    got = sensors.moving_avg(readings(spark)).where("id = 'sensor_1'").orderBy("kafka_offset")
    assert [(x.cnt, round(x.avg_temp, 4)) for x in got.collect()] == [
        (1, 35.8), (2, 36.05), (3, 34.9667), (3, 35.4)]


def test_rolling_max_example(spark):
    got = sensors.rolling_max(readings(spark)).where("id = 'sensor_1'").orderBy("kafka_offset")
    assert [(x.max_ts, x.max_temperature) for x in got.collect()] == [
        (1547718199, 35.8), (1547718207, 36.3), (1547718207, 36.3), (1547718212, 37.1)]


def test_rolling_max_tie_keeps_earliest(spark):
    lines = ["s,10,5.0", "s,11,7.0", "s,12,7.0", "s,13,6.0"]
    got = sensors.rolling_max(readings(spark, lines)).orderBy("kafka_offset").collect()
    assert [x.max_ts for x in got] == [10, 11, 11, 11]


@pytest.mark.parametrize("block", [1, 2, 1 << 20])
def test_blocked_running_ops_match_plain_windows(spark, block):
    # Many tiny blocks exercise the carried block summaries.
    lines = [f"s{i % 3},{1000 + (i * 7) % 23},{(i * 13) % 17 + 0.5}" for i in range(60)]
    r = readings(spark, lines)
    w = Window.partitionBy("id").orderBy("kafka_offset")
    plain = r.select("kafka_offset", F.max(F.struct("temperature", -F.col("kafka_offset"), "ts"))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("b"))
    expected = {x.kafka_offset: x.b[2] for x in plain.collect()}
    got = {x.kafka_offset: x.max_ts for x in sensors.rolling_max(r, block=block).collect()}
    assert got == expected
    log_rows = sensors.running_changelog(r, block=block).collect()
    adds = {x.kafka_offset: (x.cnt, round(x.avg_temp, 9)) for x in log_rows if x.is_add}
    plain_c = r.select("kafka_offset", F.count(F.lit(1)).over(w).alias("c"),
                       F.avg("temperature").over(w).alias("a")).collect()
    assert adds == {x.kafka_offset: (x.c, round(x.a, 9)) for x in plain_c}
    retracts = [x for x in log_rows if not x.is_add]
    assert len(retracts) == 60 - 3


@pytest.mark.parametrize("block_seconds", [1, 5, 3600])
def test_moving_avg_blocks_match_plain_window(spark, block_seconds):
    lines = [f"s{i % 2},{1000 + (i * 5) % 31},{(i * 11) % 19 + 0.25}" for i in range(50)]
    r = readings(spark, lines)
    w = Window.partitionBy("id").orderBy("event_time", "kafka_offset").rowsBetween(-2, 0)
    plain = {x.kafka_offset: (x.c, round(x.a, 9)) for x in r.select(
        "kafka_offset", F.count(F.lit(1)).over(w).alias("c"), F.avg("temperature").over(w).alias("a")
    ).collect()}
    got = {x.kafka_offset: (x.cnt, round(x.avg_temp, 9))
           for x in sensors.moving_avg(r, block_seconds=block_seconds).collect()}
    assert got == plain


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h


def scaled(s: str, factor: int) -> int:
    v = (java_hash(s) * factor) & 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def test_id_hash_examples_and_sql_function(spark):
    ids = ["sensor_1", "sensor_10", "", "ß€", "传感器", "a\U0001F600b", "x" * 300]
    r = spark.createDataFrame([(i, s, 0) for i, s in enumerate(ids)],
                              "kafka_offset bigint, id string, ts bigint")
    got = {x.id: x.hash_code for x in sensors.id_hash(r).collect()}
    assert got["sensor_1"] == -1036124876
    assert got["sensor_10"] == -2055098980
    assert got == {s: scaled(s, 23) for s in ids}
    register_all(spark)
    r.createOrReplaceTempView("ids")
    via_sql = {x.id: x.h for x in spark.sql("SELECT id, hash_code(id) AS h FROM ids").collect()}
    assert via_sql == got


def test_split_cases_and_table_function(spark):
    cases = ["a__b__", "", "__", "_a", "sensor_1", "a\U0001F600_b"]
    df = spark.createDataFrame([(c,) for c in cases], "id string")
    got = {x.id: x.w for x in df.select("id", split_dropping_trailing("id", "_").alias("w")).collect()}
    assert got["a__b__"] == ["a", "", "b"]
    assert got[""] == [""]
    assert got["__"] == []
    assert got["_a"] == ["", "a"]
    r = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "kafka_offset bigint, id string")
    native = sorted((x.id, x.pos, x.word, x.length) for x in sensors.id_split(r, "_").collect())
    assert ("sensor_1", 0, "sensor", 6) in native and ("sensor_1", 1, "1", 1) in native
    assert ("a\U0001F600_b", 0, "a\U0001F600", 3) in native
    register_all(spark)
    r.createOrReplaceTempView("sensor_ids")
    lateral = sorted((x.id, x.pos, x.word, x.length) for x in spark.sql(
        "SELECT s.id, t.pos, t.word, t.length FROM sensor_ids s, LATERAL split_id(s.id) t").collect())
    assert lateral == native


def test_word_counts_and_updates(spark):
    # Review texts made up for the test: doubled and trailing spaces, tabs, case.
    texts = ["good  good ", "Good\tok", "", "   ", None, "ok"]
    df = spark.createDataFrame([(t,) for t in texts], "comment_txt string")
    counts = {x.word: x.cnt for x in words.word_count(words.comment_words(df)).collect()}
    assert counts == {"good": 2, "": 2, "Good\tok": 1, "ok": 1}
    ups = words.word_count_updates(words.word_count(words.comment_words(df)), chunk=1)
    got = sorted((x.word, x.running_cnt) for x in ups.collect())
    assert got == sorted([("good", 1), ("good", 2), ("", 1), ("", 2), ("Good\tok", 1), ("ok", 1)])


def test_csv_table_api_and_sql(spark, scratch):
    import os
    from shopstream.sources.files import read_csv_table, write_csv
    path = os.path.join(scratch, "sensor.csv")
    with open(path, "w") as f:
        f.write("\n".join(SAMPLE) + "\nbroken,line\n")
    df = read_csv_table(spark, path, view="sensor_csv")
    assert df.count() == len(SAMPLE)
    api = df.where("id = 'sensor_1'").select("id", "temperature")
    sql = spark.sql("SELECT id, temperature FROM sensor_csv WHERE id = 'sensor_1'")
    assert sorted(api.collect()) == sorted(sql.collect())
    out = os.path.join(scratch, "out_csv")
    write_csv(api, out, ["id", "temperature"])
    back = spark.read.schema("id STRING, temperature DOUBLE").csv(out)
    assert sorted(back.collect()) == sorted(api.collect())


def test_api_and_sql_forms_agree(spark):
    from tests.compare import spark_rows
    lines = SAMPLE + [f"s{i % 3},{1547718000 + (i * 7) % 40},{(i * 13) % 17 + 0.5}" for i in range(40)]
    r = readings(spark, lines)
    r.createOrReplaceTempView("sensor_readings")
    pairs = [
        (sensors.filter_export(r, "sensor_1"),
         sensors.FILTER_SQL.format(view="sensor_readings", sensor_id="sensor_1")),
        (sensors.window_stats(r), sensors.WINDOW_STATS_SQL.format(view="sensor_readings")),
        (sensors.moving_avg(r, block_seconds=5), sensors.MOVING_AVG_SQL.format(view="sensor_readings")),
    ]
    for api, sql in pairs:
        assert spark_rows(api) == spark_rows(spark.sql(sql))


def test_odd_line_ends_and_early_times(spark):
    lines = ["a,1,2.5\u2028", "a,1,2.5\x85x", "a,1\u2028,2.5", "a,-3,2.5", "a,-99999999999999,2.5", "a,1,1e5", "a,2,.5 "]
    log = spark.createDataFrame(list(enumerate(lines)), "kafka_offset bigint, line string")
    got = sensors.sensor_parse(log).select("kafka_offset", "temperature", F.unix_seconds("event_time").alias("s"))
    assert sorted(map(tuple, got.collect())) == [(3, 2.5, -3), (4, 2.5, None), (6, 0.5, 2)]
    assert sensors.sensor_rejects(log).count() == 4


def test_displayed_items_are_whole_integers(spark):
    from shopstream.plans import logs, products
    shown = ",".join(f'{{"item":"{i}","item_type":"sku_id"}}' for i in ("12", "12\\n", "x", "-7"))
    line = f'{{"common":{{"mid":"m"}},"page":{{"page_id":"home"}},"displays":[{shown}],"ts":-5000}}'
    log = spark.createDataFrame([(1, line)], "kafka_offset bigint, line string").withColumn("recv_time", F.current_timestamp())
    got = products.page_events(logs.page_rows(log)).select("sku_id", "event_ms").collect()
    assert sorted(map(tuple, got)) == [(-7, -5000), (12, -5000)]
