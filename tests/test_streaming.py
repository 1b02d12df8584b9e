"""Streaming jobs: exactly-once results across stops and restarts."""

import datetime as dt
import os
import tempfile

from clvspark.operators.cleaning import clean_historical
from clvspark.operators.customers import customer_totals
from clvspark.schema import INVOICE_LINE_SCHEMA
from clvspark.streaming import backfill
from clvspark.streaming import lines as streams


def _land(spark, rows, folder):
    spark.createDataFrame(rows, INVOICE_LINE_SCHEMA).coalesce(1).write.parquet(folder)


def _rows(hand_lines):
    return [tuple(r) for r in hand_lines.collect()]


def test_restarts_neither_lose_nor_repeat_rows(spark, hand_lines):
    root = tempfile.mkdtemp(prefix="clvspark-stream-")
    rows = _rows(hand_lines)
    # A late line: sold in January, landed in December.
    late = ("2001", "S1", "mug", 3.0, dt.datetime(2011, 1, 5, 9, 0), 5.0, 9, "France", dt.datetime(2011, 12, 20))
    _land(spark, rows[:9], f"{root}/landing/chunk_000")
    table, checkpoint = f"{root}/transactions", f"{root}/checkpoint"
    state, state_checkpoint = f"{root}/state", f"{root}/state_checkpoint"

    def run():
        source = streams.read_line_stream(spark, f"{root}/landing/*", max_files_per_trigger=1)
        streams.start_transactions_load(source, table, checkpoint).awaitTermination()
        source = streams.read_line_stream(spark, f"{root}/landing/*", max_files_per_trigger=1)
        streams.start_customer_state(source, state, state_checkpoint).awaitTermination()

    run()
    _land(spark, rows[9:] + [late], f"{root}/landing/chunk_001")
    run()
    run()  # nothing new: a restart must not add rows
    loaded = spark.read.parquet(table)
    got = sorted((tuple(r[:-1]) for r in loaded.collect()), key=repr)
    assert got == sorted(rows + [late], key=repr)
    months = {r["invoice"]: r["invoice_month"] for r in loaded.collect()}
    assert months["2001"] == "2011-01"
    assert os.path.isdir(f"{table}/invoice_month=2011-01")

    assert _totals(spark, state) == _expected(spark, rows + [late])


def _totals(spark, state):
    return {r["customer_id"]: tuple(r)[1:] for r in streams.read_customer_totals(spark, state).collect()}


def _expected(spark, rows):
    lines = clean_historical(spark.createDataFrame(rows, INVOICE_LINE_SCHEMA))
    return {r["customer_id"]: tuple(r)[1:] for r in customer_totals(lines).collect()}


def test_customer_tables_are_current_between_batches_and_after_a_replay(spark, hand_lines):
    root = tempfile.mkdtemp(prefix="clvspark-stream-")
    rows = _rows(hand_lines)
    state, checkpoint = f"{root}/state", f"{root}/checkpoint"
    for k, upto in enumerate((6, 12, len(rows))):
        _land(spark, rows[6 * k : upto], f"{root}/landing/chunk_{k}")
        streams.start_customer_state(streams.read_line_stream(spark, f"{root}/landing/*"), state, checkpoint).awaitTermination()
        assert _totals(spark, state) == _expected(spark, rows[:upto])
    os.remove(f"{checkpoint}/commits/2")  # as if the last batch had stopped before it was marked as done
    commit = f"{checkpoint}/commits/.2.crc"
    if os.path.exists(commit):
        os.remove(commit)
    streams.start_customer_state(streams.read_line_stream(spark, f"{root}/landing/*"), state, checkpoint).awaitTermination()
    assert _totals(spark, state) == _expected(spark, rows)
    activity = {r["customer_id"]: r for r in streams.read_customer_activity(spark, state).collect()}
    assert activity[3]["first_ts"] == dt.datetime(2011, 3, 1, 10) and activity[3]["last_ts"] == dt.datetime(2011, 11, 29, 10)


def test_a_batch_touches_only_the_state_of_its_customers(spark):
    root = tempfile.mkdtemp(prefix="clvspark-stream-")
    bought = dt.datetime(2011, 1, 5, 9)
    line = lambda invoice, customer: (invoice, "S1", "mug", 3.0, bought, 5.0, customer, "France", bought)
    state, checkpoint = f"{root}/state", f"{root}/checkpoint"
    changed = []
    for k, rows in enumerate(([line(str(c), c) for c in range(500)], [line("0", 0), line("new", 0), line("new", 0)])):
        _land(spark, rows, f"{root}/landing/chunk_{k}")
        query = streams.start_customer_state(streams.read_line_stream(spark, f"{root}/landing/*"), state, checkpoint)
        query.awaitTermination()
        changed.append({o["operatorName"]: (o["numRowsUpdated"], o["numRowsTotal"]) for p in query.recentProgress if p["numInputRows"] for o in p["stateOperators"]})
    assert changed == [{"stateStoreSave": (500, 500), "dedupe": (500, 500)}, {"stateStoreSave": (1, 500), "dedupe": (1, 501)}]
    assert spark.read.parquet(f"{state}/customers/batch_id=1").count() == 1
    assert _totals(spark, state)[0] == (2, 12.0, 60.0)


def test_many_small_files_of_stored_lines_make_one_batch_per_run(spark, hand_lines, out_dir):
    hand_lines.repartition(12).write.parquet(f"{out_dir}/invoice_lines.parquet")
    batches = []

    def start(lines, table, checkpoint):
        query = streams.start_customer_state(lines, table, checkpoint)
        query.awaitTermination()
        batches.append(sum(p["numInputRows"] > 0 for p in query.recentProgress))
        return query

    state = backfill._backfill_lines(spark, out_dir, "small_files", start)
    assert len(batches) == 2 and max(batches) == 1
    assert _totals(spark, state) == _expected(spark, _rows(hand_lines))


def test_stored_lines_of_any_size_land_in_one_write_per_run(spark, hand_lines, out_dir):
    landing, seen = f"{out_dir}/landing", []
    for _ in backfill.landed(hand_lines, "loaded_at", landing, runs=2):
        files = spark.read.parquet(f"{landing}/*")
        seen.append((len(os.listdir(landing)), files.count()))
    low, high = sorted(r["loaded_at"] for r in hand_lines.collect())[:: hand_lines.count() - 1]
    early = sum(r["loaded_at"] < low + (high - low) / 2 for r in hand_lines.collect())
    assert seen == [(1, early), (2, hand_lines.count())]
