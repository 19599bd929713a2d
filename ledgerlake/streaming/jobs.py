"""Structured Streaming versions of the loading and reporting jobs.

Every job reads its feed with the file stream source (new files in a landing
folder are new micro-batches) and handles each micro-batch with
``foreachBatch``, writing to a :class:`~ledgerlake.sources.store.TableStore`.
Exactly-once output rests on two things:

* Spark's checkpoint (offsets and commit log, in the store's shared folder)
  replays an unfinished micro-batch after a stop or crash, never a finished
  one;
* every handler is idempotent under that replay: rows are appended only if
  their key or their micro-batch is not stored yet, aggregates record the last
  micro-batch they absorbed and skip a batch they already hold, and changes by
  key are maxima or rebuilds from everything received.

The feeds arrive in their sequence order (feed_seq, change_id, edit_id,
line_no), so everything a micro-batch needs from earlier rows is in the
store when it runs. ``trigger(availableNow=True)`` drains what has landed
and stops; the same handlers serve a continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_day, utc_instant
from ..functions.keys import max_before
from ..operators.constraints import having_parent
from ..operators.dedupe import insert_if_absent
from ..operators.scd2 import build_history
from ..plans import retail, warehouse
from ..session import configure, fresh_run_folder
from ..sources.inputs import read_input
from ..sources.store import TableStore, bucket_of
from ..specs import CUSTOMERS, DELIVERIES, DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, INPUTS, ORDERS

BATCH = "load_batch"
LATE_BY = "7 days"
# Tables changed by streams are spread over so many buckets of their key.
BUCKETS = 32


# ------------------------------------------------------------ plumbing

def table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of incoming table ``name`` landing in ``folder``.

    ``pattern`` selects the table's files (default: ``<name>.parquet``);
    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = (spark.readStream.schema(INPUTS[name].schema)
              .option("pathGlobFilter", pattern or f"{name}.parquet"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append"):
    """Start ``handler`` on every micro-batch of ``stream``; drains what has landed, then stops."""
    return (stream.writeStream.queryName(name).outputMode(mode)
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append") -> None:
    start(stream, handler, checkpoint, name, mode).awaitTermination()


def last_batch(store: TableStore, table: str) -> int:
    """The last micro-batch an aggregate table absorbed, -1 if none."""
    if not store.exists(table):
        return -1
    value = store.read(table).agg(F.max(BATCH)).first()[0]
    return -1 if value is None else int(value)


def merge_sums(store: TableStore, table: str, increments: DataFrame, keys: list[str], sums: list[str],
               batch_id: int) -> None:
    """Add a micro-batch's partial sums to an aggregate table, once.

    The table keeps the id of the last batch it absorbed, so a replayed batch
    is skipped. Partial sums merge by summing again; NULL partials stay NULL
    unless a non-NULL partial joins them.
    """
    if last_batch(store, table) >= batch_id:
        return
    current = store.read(table).drop(BATCH)
    merged = (current.unionByName(increments.select(*current.columns))
              .groupBy(*keys).agg(*[F.sum(c).cast(current.schema[c].dataType).alias(c) for c in sums])
              .withColumn(BATCH, F.lit(batch_id).cast("long")))
    store.replace(table, merged.select(*current.columns, BATCH))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), True)])


def _stream_store(spark: SparkSession, purpose: str) -> tuple[TableStore, str]:
    configure(spark)
    store = TableStore(spark, fresh_run_folder(spark, purpose))
    return store, f"{store.root}/_streams"


# ------------------------------------------------------------ facts

def first_purchases(stream: DataFrame, known_c: DataFrame, known_p: DataFrame) -> DataFrame:
    """Rows of the order feed that no earlier row repeats, each once, as they stream in.

    Spark's state store remembers every purchase seen (product, customer and
    amount), so no stored fact is read to find repeats. Of several new rows of a
    purchase the one with the smallest feed_seq counts; a purchase seen in an
    earlier micro-batch stays that batch's. Rows without an amount never repeat,
    and nor do those of unknown customers or products, which come with
    ``unknown`` true; of both, copies count once.
    """
    facts = stream.withColumn("order_date", F.coalesce("order_date", utc_instant(warehouse.LOAD_TIME)))
    # The time of a micro-batch is kept in the checkpoint, so a replayed one finds the same rows new.
    facts = facts.withColumn("seen", F.current_timestamp())
    for column, known in (("customer_id", known_c), ("product_id", known_p)):
        facts = facts.join(known.select(F.col(column).alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    unknown = F.col("_customer_id").isNull() | F.col("_product_id").isNull()
    single = F.when(unknown | F.col("amount").isNull(), F.col("feed_seq"))
    first = F.min(F.struct("seen", "feed_seq", "order_date"))
    return (facts.groupBy("product_id", "customer_id", "amount", unknown.alias("unknown"), single.alias("_single")).agg(first.alias("first"))
            .filter(F.col("first.seen") == F.current_timestamp())
            .select("first.feed_seq", "product_id", "customer_id", "first.order_date", "amount", "unknown"))


def load_fact_stream(store: TableStore, stream: DataFrame, customer_changes: DataFrame,
                     product_changes: DataFrame, checkpoint: str) -> DataFrame:
    """Append each micro-batch's kept rows to ``fact_orders``; returns the table at the end.

    The result equals a batch load of the whole feed: copies and repeats are
    skipped, unknown keys are quarantined and order ids continue after the
    largest stored one. Writes carry the number of their micro-batch, so a
    replayed one adds nothing and no batch reads what earlier ones stored. The
    table must be the stream's own: purchases that other loads stored are not
    in its state.
    """
    known_c = customer_changes.select("customer_id").distinct().checkpoint()
    known_p = product_changes.select("product_id").distinct().checkpoint()
    for name in ("fact_orders", "quarantine"):
        store.create(name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = f"fact_stream.{batch_id}"
        # The state is saved only if the batch is read, also by a replay that has nothing left to write.
        rows = batch.checkpoint()
        if not store.holds("fact_orders", label):
            start = store.last_key("fact_orders", "order_id") + 1
            store.append("fact_orders", warehouse.number_facts(rows.filter("NOT unknown"), start=start), label)
        if not store.holds("quarantine", label):
            store.append("quarantine", rows.filter("unknown").select(
                F.lit("fact_order_feed").alias("table_name"), F.col("feed_seq").alias("row_id"),
                F.lit("customer_id or product_id unknown").alias("reason")), label)

    drain(first_purchases(stream, known_c, known_p), handle, f"{checkpoint}/fact_orders", "fact_orders_stream", "update")
    return store.read("fact_orders")


def sales_by_city_stream_job(store: TableStore, stream: DataFrame, customer_changes: DataFrame,
                             product_changes: DataFrame, checkpoint: str,
                             as_of: Column | None = None) -> DataFrame:
    """Keep sales per customer and city at order time current as the order feed streams in."""
    dim = warehouse.customer_dimension(customer_changes).checkpoint()
    known_c = customer_changes.select("customer_id").distinct().checkpoint()
    known_p = product_changes.select("product_id").distinct().checkpoint()
    result = "sales_by_city"
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("city", T.StringType()), T.StructField("total_amount", T.DecimalType(28, 2)),
                           T.StructField(BATCH, T.LongType())])
    store.create(result, schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint()  # also read by a replay, which else would not save the state
        merge_sums(store, result, warehouse.sales_by_city(rows.filter("NOT unknown"), dim, as_of),
                   ["customer_id", "name", "city"], ["total_amount"], batch_id)

    drain(first_purchases(stream, known_c, known_p), handle, f"{checkpoint}/sales_by_city", "sales_by_city_stream", "update")
    return store.read(result).drop(BATCH)


def _stream_facts(store: TableStore, table: str, batch: DataFrame, known_c: DataFrame, known_p: DataFrame,
                  batch_id: int) -> DataFrame:
    """Append this batch's newly kept facts (tagged with the batch) and return all rows it tagged."""
    store.create(table, _with_batch(FACT_ORDERS.schema))
    fresh = warehouse.fresh_facts(store.read(table), batch, known_c, known_p)
    store.append(table, fresh.withColumn("order_id", F.lit(None).cast("long"))
                 .withColumn(BATCH, F.lit(batch_id).cast("long")))
    return store.read(table).filter(F.col(BATCH) == batch_id)


def daily_sales_stream_job(store: TableStore, stream: DataFrame, customer_changes: DataFrame,
                           product_changes: DataFrame, checkpoint: str, late_by: str = LATE_BY) -> DataFrame:
    """Daily order counts and sales of kept facts, dropping rows that arrive too far behind.

    A kept row is too late when its order date is more than ``late_by``
    before the latest order date of any earlier feed row (a missing date
    counting as the load time). The latest date of earlier micro-batches is
    kept as one row per batch in a state table; inside a batch, the maximum
    over earlier rows is a distributed prefix maximum.
    """
    known_c = customer_changes.select("customer_id").distinct().checkpoint()
    known_p = product_changes.select("product_id").distinct().checkpoint()
    load_time = utc_instant(warehouse.LOAD_TIME)
    result, state = "daily_sales", "daily_sales_seen"
    store.create(result, T.StructType([T.StructField("day", T.DateType()), T.StructField("orders", T.LongType()),
                                       T.StructField("amount", T.DecimalType(28, 2)),
                                       T.StructField(BATCH, T.LongType())]))
    store.create(state, T.StructType([T.StructField(BATCH, T.LongType()), T.StructField("seen_max", T.TimestampType())]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if last_batch(store, result) >= batch_id:
            return
        seen = (batch.dropDuplicates(["feed_seq"])
                .select("feed_seq", F.coalesce(F.col("order_date"), load_time).alias("seen_at")))
        before = store.read(state).filter(F.col(BATCH) < batch_id).agg(F.max("seen_max")).first()[0]
        stored = store.read(state).filter(F.col(BATCH) == batch_id)
        store.append(state, seen.agg(F.lit(batch_id).cast("long").alias(BATCH), F.max("seen_at").alias("seen_max"))
                     .join(stored.select(BATCH), BATCH, "left_anti"))
        prior = max_before(seen, "feed_seq", "seen_at", "_prior")
        if before is not None:
            prior = prior.withColumn("_prior", F.greatest(F.col("_prior"), F.lit(before).cast("timestamp")))
        mine = _stream_facts(store, "daily_stream_facts", batch, known_c, known_p, batch_id)
        on_time = (mine.join(prior.select("feed_seq", "_prior"), "feed_seq")
                   .filter(F.col("_prior").isNull()
                           | (F.col("order_date") >= F.col("_prior") - F.expr(f"INTERVAL {late_by}"))))
        increments = on_time.groupBy(utc_day("order_date").alias("day")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
        merge_sums(store, result, increments, ["day"], ["orders", "amount"], batch_id)

    drain(stream, handle, f"{checkpoint}/daily_sales", "daily_sales_stream")
    return store.read(result).drop(BATCH)


# ------------------------------------------------------------ dimensions

def dimension_stream_job(store: TableStore, stream: DataFrame, table: str, checkpoint: str,
                         buckets: int = BUCKETS) -> DataFrame:
    """Maintain ``dim_customers`` or ``dim_products`` from its change feed.

    A stored copy of the feed and the dimension are spread over ``buckets`` of
    the key. Each micro-batch reads and rewrites only the buckets that its keys
    fall into: it adds its changes (copies counted once) and builds the
    bucket's history from all of them, so a late change rewrites the history it
    falls into and the result always equals a build over everything received.
    """
    if table == "dim_customers":
        key, attributes, spec = "customer_id", warehouse.CUSTOMER_ATTRIBUTES, DIM_CUSTOMERS
        raw, feed = "customer_changes_received", INPUTS["customer_changes"]
    else:
        key, attributes, spec = "product_id", warehouse.PRODUCT_ATTRIBUTES, DIM_PRODUCTS
        raw, feed = "product_changes_received", INPUTS["product_changes"]
    store.create(raw, feed.schema)
    store.create(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()]
        received = (store.read_buckets(raw, touched).unionByName(batch.select(*feed.columns))
                    .dropDuplicates(["change_id"]).checkpoint())
        store.replace_buckets(raw, received, key, buckets)
        store.replace_buckets(table, build_history(received, key, attributes).select(*spec.columns), key, buckets)

    drain(stream, handle, f"{checkpoint}/{table}", f"{table}_stream")
    return store.read(table)


# ------------------------------------------------------------ retail

def retail_stream_job(store: TableStore, streams: dict[str, DataFrame], checkpoint: str,
                      finished: bool = False) -> DataFrame:
    """Load customer, order and delivery lines arriving as three interleaved streams.

    A child line whose parent has not arrived waits in a side table and is
    retried by every later micro-batch and at the end of every run, so it loads
    even if its parent lands runs later. Only a run told that the streams are
    ``finished`` quarantines the lines still waiting. The duplicate rule
    compares with stored and waiting lines alike. Returns the row count of
    each table.
    """
    specs = {"customers": CUSTOMERS, "orders": ORDERS, "deliveries": DELIVERIES}
    parents = {"orders": ("customer_id", "customers", "customer_id"),
               "deliveries": ("order_id", "orders", "order_id")}
    for name in ("customers", "orders", "deliveries", "quarantine"):
        store.create(name)
    for name in parents:
        store.create(f"{name}_waiting", specs[name].schema)

    def settle(name: str, incoming: DataFrame | None) -> None:
        spec = specs[name]
        stored = store.read(name)
        waiting = store.read(f"{name}_waiting").join(stored.select(spec.key), spec.key, "left_anti")
        candidates = waiting
        if incoming is not None:
            seen = stored.unionByName(waiting)
            candidates = waiting.unionByName(insert_if_absent(seen, incoming, spec.key, spec.compare))
        candidates = candidates.checkpoint()
        column, parent, parent_key = parents[name]
        ready = having_parent(candidates, column, store.read(parent), parent_key)
        store.append(name, ready)
        store.replace(f"{name}_waiting", candidates.join(store.read(name).select(spec.key), spec.key, "left_anti"))

    def handler(name: str) -> Callable[[DataFrame, int], None]:
        spec = specs[name]

        def handle(batch: DataFrame, batch_id: int) -> None:
            lines = batch.withColumnRenamed("line_no", spec.key).select(*spec.columns)
            if name == "customers":
                store.append(name, insert_if_absent(store.read(name), lines, spec.key, spec.compare))
            else:
                settle(name, lines)
        return handle

    queries = [start(streams[name], handler(name), f"{checkpoint}/{name}", f"retail_{name}_stream")
               for name in ("deliveries", "orders", "customers")]
    for q in queries:
        q.awaitTermination()
    for name in ("orders", "deliveries"):
        settle(name, None)
        if not finished:
            continue
        left = store.read(f"{name}_waiting")
        column, parent, _ = parents[name]
        store.append("quarantine", left.select(F.lit(name).alias("table_name"), F.col(specs[name].key).alias("row_id"),
                                               F.lit(f"{column} names no loaded {parent}").alias("reason")))
        store.replace(f"{name}_waiting", left.limit(0))
    rows = [(name, store.count(name)) for name in ("customers", "orders", "deliveries")]
    return store.spark.createDataFrame(rows, "table_name string, rows long")


def delivery_edits_stream_job(store: TableStore, stream: DataFrame, checkpoint: str, buckets: int = BUCKETS) -> DataFrame:
    """Apply streamed status edits to the stored deliveries; returns the updated deliveries.

    The deliveries and the latest edit of each (latest edited_at, then larger
    edit_id) are spread over ``buckets`` of delivery_id, and a micro-batch
    rewrites only the buckets it edits. The latest edit is a maximum, which is
    idempotent and order-free, so an older edit arriving late never overrides a
    newer one. Edits naming no delivery are quarantined.
    """
    state, columns = "delivery_last_edit", INPUTS["delivery_edits"].columns
    store.create(state, INPUTS["delivery_edits"].schema)
    store.spread("deliveries", "delivery_id", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(bucket_of("delivery_id", buckets)).distinct().collect()]
        edited = store.read_buckets("deliveries", touched)
        retail.quarantine_unmatched_edits(store, batch, edited)
        latest = (store.read_buckets(state, touched).unionByName(batch.select(*columns))
                  .groupBy("delivery_id").agg(F.max(F.struct("edited_at", "edit_id", "status")).alias("_m"))
                  .select("_m.edit_id", "delivery_id", "_m.status", "_m.edited_at").checkpoint())
        store.replace_buckets(state, latest, "delivery_id", buckets)
        store.replace_buckets("deliveries", retail.apply_delivery_edits(edited, latest), "delivery_id", buckets)

    drain(stream, handle, f"{checkpoint}/delivery_edits", "delivery_edits_stream")
    return store.read("deliveries")


# ------------------------------------------------------------ entry points

def _inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, input_dir, n) for n in names]


def fact_feed_stream_load(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "fact-stream")
    cc, pc = _inputs(spark, input_dir, "customer_changes", "product_changes")
    stored = load_fact_stream(store, table_stream(spark, input_dir, "fact_order_feed"), cc, pc, checkpoint)
    return stored.select("order_id", "product_id", "customer_id", "order_date", "amount")


def sales_by_city_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "sales-stream")
    cc, pc = _inputs(spark, input_dir, "customer_changes", "product_changes")
    return sales_by_city_stream_job(store, table_stream(spark, input_dir, "fact_order_feed"), cc, pc, checkpoint)


def daily_sales_watermarked(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "daily-stream")
    cc, pc = _inputs(spark, input_dir, "customer_changes", "product_changes")
    return daily_sales_stream_job(store, table_stream(spark, input_dir, "fact_order_feed"), cc, pc, checkpoint)


def customer_changes_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "customer-stream")
    return dimension_stream_job(store, table_stream(spark, input_dir, "customer_changes"), "dim_customers",
                                checkpoint)


def product_changes_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "product-stream")
    return dimension_stream_job(store, table_stream(spark, input_dir, "product_changes"), "dim_products",
                                checkpoint)


def retail_stream_load(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "retail-stream")
    streams = {"customers": table_stream(spark, input_dir, "customer_file"),
               "orders": table_stream(spark, input_dir, "order_file"),
               "deliveries": table_stream(spark, input_dir, "delivery_file")}
    return retail_stream_job(store, streams, checkpoint, finished=True)


def delivery_edits_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    store, checkpoint = _stream_store(spark, "edits-stream")
    retail.load_retail(store, *_inputs(spark, input_dir, "customer_file", "order_file", "delivery_file"))
    return delivery_edits_stream_job(store, table_stream(spark, input_dir, "delivery_edits"), checkpoint)


# Plain SQL statement of the watermarked daily sales over the incoming feeds
# registered as views; tests run it in an independent engine and compare.
DAILY_SALES_WATERMARKED_SQL = warehouse.WAREHOUSE_TABLES_SQL + """,
seen AS (
  SELECT feed_seq,
         max(coalesce(order_date, TIMESTAMPTZ '2026-01-01 00:00:00+00'))
           OVER (ORDER BY feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM feed)
SELECT CAST(k.order_date AS DATE) AS day, count(*) AS orders, CAST(sum(k.amount) AS DECIMAL(28,2)) AS amount
FROM kept_facts k JOIN seen s ON s.feed_seq = k.feed_seq
WHERE s.prior_max IS NULL OR k.order_date >= s.prior_max - INTERVAL 7 DAY
GROUP BY CAST(k.order_date AS DATE)
"""
