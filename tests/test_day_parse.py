"""The Spark day parse agrees with its SQL statement on many generated texts."""

from __future__ import annotations

import random

import duckdb

from adrank.functions.dates import duckdb_log_day, log_day, raw_texts_for_day


def generated_texts(n: int = 3000, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    pieces = ["2025", "2024", "0999", "10", "09", "31", "29", "02", "1", "5", "00", "13", "-", "/", " ", ":", "T", "x", "\n"]
    texts: list[str | None] = [None, "", "NaT"]
    for _ in range(n):
        shape = rng.random()
        if shape < 0.3:
            y, m, d = rng.choice(["2025", "2024", "1999"]), rng.randint(0, 13), rng.randint(0, 32)
            texts.append(f"{y}-{m:02d}-{d:02d}" + rng.choice(["", " 10:00:00", " 1:00:00", "T10:00:00", " 99:99:99"]))
        elif shape < 0.6:
            y, m, d = rng.choice(["2025", "2024", "02025"]), rng.randint(0, 13), rng.randint(0, 32)
            texts.append(f"{rng.choice([str(d), f'{d:02d}', f'{d:03d}'])}/{rng.choice([str(m), f'{m:02d}'])}/{y}")
        else:
            texts.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 7))))
    return texts


def test_spark_and_sql_parse_the_same_days(spark):
    texts = generated_texts()
    got = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in texts], "s string").select("s", log_day("s")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(t,) for t in texts])
    want = dict(con.execute(f"SELECT s, {duckdb_log_day('s')} FROM t").fetchall())
    diff = {t: (got[t], want[t]) for t in want if got[t] != want[t]}
    assert not diff, list(diff.items())[:5]
    assert sum(v is not None for v in want.values()) > 500


def test_raw_texts_for_day_name_that_day(spark):
    import datetime as dt

    day = dt.date(2025, 3, 4)
    texts = raw_texts_for_day(day) + [day.isoformat() + " 23:59:59"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(log_day("s").alias("d")).collect()
    assert {r["d"] for r in rows} == {day}
    assert len(raw_texts_for_day(day)) == 5
