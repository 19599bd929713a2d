"""Write jobs: reruns, restarts, resets, export round trips and result properties."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake import queries as Q
from ledgerlake.operators.scd2 import build_history
from ledgerlake.plans import approx, checkouts, documents, payments, refusals, retail, steps, text_import, warehouse
from ledgerlake.sources.inputs import read_csv_lines, read_input
from ledgerlake.session import output_folder
from ledgerlake.sources.store import TableStore
from ledgerlake.specs import DELIVERIES, TABLES, ForeignKey, TableSpec, referring_first

from .conftest import assert_same_rows, duck_rows, spark_rows


def _files(spark, folder, *names):
    return [read_input(spark, folder, n) for n in names]


def test_retail_load_rerun_adds_nothing(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    files = _files(spark, sf_small, "customer_file", "order_file", "delivery_file")
    first = {r.table_name: r for r in retail.load_retail(store, *files).collect()}
    counts = {n: store.count(n) for n in ("customers", "orders", "deliveries")}
    second = {r.table_name: r for r in retail.load_retail(store, *files).collect()}
    assert {n: store.count(n) for n in counts} == counts
    for name, row in second.items():
        assert row.rows_loaded == 0
        assert row.rows_read == row.rows_duplicate + row.rows_rejected + row.rows_loaded
        assert row.rows_rejected == first[name].rows_rejected


def test_store_ignores_uncommitted_generation(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    store.append("t", df)
    # A generation folder without a commit marker, as a stopped write would leave.
    broken = tmp_path / "store" / "t" / "g000002-append"
    df.write.parquet(str(broken))
    os.remove(broken / "_SUCCESS")
    assert store.count("t") == 1
    store.append("t", df)
    assert store.count("t") == 2
    assert os.path.isdir(tmp_path / "store" / "t" / "g000003-append")
    store.replace("t", store.read("t").filter("id = 1").limit(1))
    assert store.count("t") == 1
    assert store.empty("t") == 1 and store.count("t") == 0


def test_reset_empties_and_keys_restart(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    retail.load_retail(store, *_files(spark, sf_small, "customer_file", "order_file", "delivery_file"))
    payments.load_payments_and_memberships(store, *_files(spark, sf_small, "payment_file", "membership_file"))
    removed = {r.table_name: r.rows_removed for r in retail.reset_retail(store).collect()}
    assert removed["customers"] > 0 and removed["orders"] > 0
    for name in removed:
        assert store.count(name) == 0
    # Made-up checkout for the test.
    checkout = spark.createDataFrame(
        [(1, "Test Person", "t@example.com", "555-0000", "1 Test Street", None, None, None, None, None, None, None)],
        read_input(spark, sf_small, "checkouts").schema)
    result = checkouts.linked_insert(store, checkout).first()
    assert (result.customer_id, result.order_id, result.delivery_id, result.new_customer) == (1, 1, 1, True)


def test_linked_insert_keys_and_parents(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    retail.load_retail(store, *_files(spark, sf_small, "customer_file", "order_file", "delivery_file"))
    before = {n: store.max_key(n, k) for n, k in (("customers", "customer_id"), ("orders", "order_id"),
                                                  ("deliveries", "delivery_id"))}
    stored_customers = {r.customer_id: tuple(r)[1:] for r in store.read("customers").collect()}
    raw = read_input(spark, sf_small, "checkouts")
    result = checkouts.linked_insert(store, raw).collect()
    by_id = {r.checkout_id: r for r in result}
    assert len(result) == raw.count()
    assert len({r.order_id for r in result}) == len(result) == len({r.delivery_id for r in result})
    assert min(r.order_id for r in result) > before["orders"]
    assert min(r.delivery_id for r in result) > before["deliveries"]
    contacts = {}
    for c in raw.collect():
        row = by_id[c.checkout_id]
        key = (c.name, c.email, c.phone, c.address)
        if row.new_customer:
            assert row.customer_id > before["customers"]
            if None not in key:
                contacts.setdefault(key, set()).add(row.customer_id)
        else:
            assert stored_customers[row.customer_id] == key
    assert all(len(ids) == 1 for ids in contacts.values())
    customer_ids = {r.customer_id for r in store.read("customers").collect()}
    order_ids = {r.order_id for r in store.read("orders").collect()}
    assert all(r.customer_id in customer_ids for r in result)
    assert all(r.order_id in order_ids for r in result)


def test_fact_load_rerun_adds_nothing(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    inputs = _files(spark, sf_small, "fact_order_feed", "customer_changes", "product_changes")
    first = spark_rows(warehouse.load_fact_orders(store, *inputs))
    again = spark_rows(warehouse.load_fact_orders(store, *inputs))
    assert Counter(first) == Counter(again)
    ids = sorted(r[0] for r in first)
    assert ids == list(range(1, len(ids) + 1))


def test_delivery_edits_twice_same_result(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    retail.load_retail(store, *_files(spark, sf_small, "customer_file", "order_file", "delivery_file"))
    edits = read_input(spark, sf_small, "delivery_edits")
    once = Counter(spark_rows(retail.update_delivery_status(store, edits)))
    twice = Counter(spark_rows(retail.update_delivery_status(store, edits)))
    assert once == twice


def _newest_export(path):
    return max(glob.glob(os.path.join(path, documents.EXPORT, "*")))


def _exported_lines(path):
    return [line for f in sorted(glob.glob(os.path.join(_newest_export(path), "*.json"))) for line in open(f) if line.strip()]


def test_export_round_trip_and_rerun(spark, sf_small, tmp_path):
    summary = Q.orders_summary(spark, sf_small)
    path = str(tmp_path / "export")
    written = documents.export_documents(summary, path)
    assert written == summary.count()
    assert Counter(spark_rows(documents.read_documents(spark, path))) == Counter(spark_rows(summary))
    assert documents.export_documents(summary, path) == written
    assert documents.read_documents(spark, path).count() == written
    doc = json.loads(_exported_lines(path)[0])
    assert set(doc) == set(summary.columns)
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}(Z|[+-]\d\d:\d\d)", doc["order_date"])
    # NULL fields are written, not dropped.
    nulls = spark.createDataFrame([(None,) * len(summary.columns)], documents.ORDERS_SUMMARY.schema)
    documents.export_documents(nulls, path)
    [line] = _exported_lines(path)
    assert all(v is None for v in json.loads(line).values()) and len(json.loads(line)) == len(summary.columns)
    assert documents.export_documents(summary.limit(0), path) == 0
    assert documents.clear_documents(spark, path) == 0


def test_identity_clusters_match_union_find(spark, odd):
    customers = Q.customers_loaded(spark, odd).collect()
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in Q.customer_identity_clusters(spark, odd).collect()}
    parent = {c.customer_id: c.customer_id for c in customers}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for attr in ("email", "phone"):
        owner = {}
        for c in customers:
            value = getattr(c, attr)
            if value in (None, ""):
                continue
            if value in owner:
                a, b = find(c.customer_id), find(owner[value])
                parent[max(a, b)] = min(a, b)
            else:
                owner[value] = c.customer_id
    groups = Counter(find(c.customer_id) for c in customers)
    expected = {c.customer_id: (find(c.customer_id), groups[find(c.customer_id)]) for c in customers}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_approximate_reports_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = Q.orders_summary(spark, path)
    exact = {r.customer_city: r.n for r in docs.groupBy("customer_city").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    approx_rows = {r.customer_city: r.customers for r in Q.approx_customers_per_city(spark, path).collect()}
    assert set(approx_rows) == set(exact)
    assert all(abs(approx_rows[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    discounts = sorted(r.d for r in docs.select((F.col("product_price") - F.col("amount")).alias("d")).collect()
                       if r.d is not None)
    n = len(discounts)
    for row in Q.approx_discount_quantiles(spark, path).collect():
        target = -(-int(row.q * 1000) * n // 1000)
        ranks = [i + 1 for i, d in enumerate(discounts) if d == row.discount]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1

    facts = Q._kept_facts(spark, path)
    total = facts.count()
    counts = {r.product_id: r.c for r in facts.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    top = {r.product_id: r.orders for r in Q.approx_top_products(spark, path).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in top
        if c < 0.005 * total:
            assert pid not in top
    assert all(counts[p] - 0.001 * total <= v <= counts[p] for p, v in top.items())


def _check_history(rows, key):
    by_key = {}
    for r in rows:
        by_key.setdefault(getattr(r, key), []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda v: v.valid_start_date)
        assert sum(v.valid_end_date is None for v in versions) == 1
        assert versions[-1].valid_end_date is None
        for a, b in zip(versions, versions[1:]):
            assert a.valid_end_date == b.valid_start_date


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("feed,table,key,attrs", [
    ("customer_changes", "dim_customers", "customer_id", warehouse.CUSTOMER_ATTRIBUTES),
    ("product_changes", "dim_products", "product_id", warehouse.PRODUCT_ATTRIBUTES)])
def test_incremental_history(spark, request, tmp_path, folder, feed, table, key, attrs):
    path = request.getfixturevalue(folder)
    store = TableStore(spark, str(tmp_path / "store"))
    changes = read_input(spark, path, feed)
    earlier, later = warehouse.split_at_lower_median(changes)
    ids = sorted({r.change_id for r in changes.collect()})
    cut = ids[(len(ids) + 1) // 2 - 1]
    assert earlier.agg(F.max("change_id")).first()[0] == cut
    build = warehouse.customer_dimension if table == "dim_customers" else warehouse.product_dimension
    existing = build(earlier)
    store.replace(table, existing)
    result = warehouse.apply_history_batch(store, table, later).collect()
    _check_history(result, key)
    closed_before = {tuple(r) for r in existing.filter(F.col("valid_end_date").isNotNull()).collect()}
    assert closed_before <= {tuple(r) for r in result}
    rejected = store.read("quarantine").filter(F.col("table_name") == table).select(
        F.col("row_id").alias("change_id"))
    kept_changes = changes.join(rejected, "change_id", "left_anti")
    rebuilt = build_history(kept_changes, key, attrs).drop("id")
    assert Counter(spark_rows(rebuilt)) == Counter(
        tuple(v for k, v in r.asDict().items() if k != "id") for r in result)


def test_payment_report_counts_add_up(spark, sf_small):
    for row in Q.payment_membership_load(spark, sf_small).collect():
        assert row.rows_read == row.rows_duplicate + row.rows_rejected + row.rows_loaded


def test_daily_sales_sql_is_consistent_with_fact_load(sf_small):
    from ledgerlake.streaming.jobs import DAILY_SALES_WATERMARKED_SQL

    _, days = duck_rows(sf_small, DAILY_SALES_WATERMARKED_SQL)
    _, facts = duck_rows(sf_small, warehouse.FACT_ORDERS_LOAD_SQL)
    assert sum(d[1] for d in days) <= len(facts)


# Made-up files in the layout without line numbers: children name parents by row position.
CSV_FILES = {
    "customer_file": """name,email,phone,address
Ada Test,ada@example.com,555-0001,1 Test Street
Bo Test,bo@example.com,555-0002,2 Test Street
""",
    "order_file": """customer_id,order_date,total_amount,product_id,product_category,product_name
2,2023-09-03,18.40,8801,Garden,Trowel
1,2023-11-21,310.00,8802,Music,Cello
9,2023-12-05,7.25,8802,Music,Cello
""",
    "delivery_file": """order_id,delivery_date,status
1,2023-09-09,Pending
2,2023-12-01,Delivered
"""}
CSV_COLUMNS = {"order_file": ["customer_id", "order_date", "total_amount", "product_id", "product_category",
                              "product_name"]}


def _csv_files(spark, folder, change=lambda text: text):
    folder.mkdir()
    for name, text in CSV_FILES.items():
        (folder / f"{name}.csv").write_text(change(text))
    return [read_csv_lines(spark, str(folder / f"{name}.csv"), name, CSV_COLUMNS.get(name)) for name in CSV_FILES]


def test_two_sets_of_csv_files_load_by_position(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = _csv_files(spark, tmp_path / "first")
    second = _csv_files(spark, tmp_path / "second", lambda text: text.replace("Test", "Other").replace("2023", "2022"))
    assert [r.rows_loaded for r in retail.load_retail(store, *first).collect()] == [2, 2, 2]
    assert [r.rows_loaded for r in retail.load_retail(store, *second, file_no=1).collect()] == [2, 2, 2]
    for files, file_no in ((first, 0), (second, 1)):
        assert [r.rows_loaded for r in retail.load_retail(store, *files, file_no=file_no).collect()] == [0, 0, 0]
    named = store.read("orders").join(store.read("customers"), "customer_id").select("name", "product_name")
    assert Counter(map(tuple, named.collect())) == Counter(
        [("Bo Test", "Trowel"), ("Ada Test", "Cello"), ("Bo Other", "Trowel"), ("Ada Other", "Cello")])
    assert store.read("deliveries").join(store.read("orders"), "order_id").count() == 4


def test_positions_follow_large_and_split_files(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text("name,email,phone,address\n" + "".join(f"n{i},e,p,{'x' * 40}\n" for i in range(1, 3001)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_lines(spark, str(path), "customer_file").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(rows) == 3000 and all(r.name == f"n{r.line_no}" for r in rows)


def test_late_repeat_of_a_stored_purchase_is_skipped(spark, sf_small):
    feed, customers, products = _files(spark, sf_small, "fact_order_feed", "customer_changes", "product_changes")
    row = warehouse.plan_fact_load(feed, customers, products).kept.filter("amount IS NOT NULL").limit(1)
    purchase = feed.join(row.select("feed_seq"), "feed_seq", "left_semi").dropDuplicates(["feed_seq"]).checkpoint()
    stored = purchase.withColumn("feed_seq", F.lit(10).cast("long"))
    late = purchase.withColumn("feed_seq", F.lit(5).cast("long"))
    assert warehouse.fresh_facts(stored, late, customers, products).count() == 0
    no_amount = [f.withColumn("amount", F.lit(None).cast("decimal(18,2)")) for f in (stored, late)]
    assert warehouse.fresh_facts(*no_amount, customers, products).count() == 1


def test_stored_card_tokens_reject_later_payments(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("customers", spark.createDataFrame([(1, "Ada Test")], "customer_id long, name string"))
    # Made-up card tokens.
    lines = "line_no long, payment_method string, card_token string, expiration_date date, customer_id long"
    first = spark.createDataFrame([(1, "card", "token-a", None, 1)], lines)
    later = spark.createDataFrame([(2, "other card", "token-a", None, 1), (3, "card", "token-b", None, 1)], lines)
    members = spark.createDataFrame([(1, 1, "Gold")], "line_no long, customer_id long, membership_level string")
    report = lambda files: [tuple(r)[1:] for r in payments.load_payments_and_memberships(store, files, members).collect()]
    assert report(first) == [(1, 0, 0, 1), (1, 0, 0, 1)]
    assert report(first) == [(1, 1, 0, 0), (1, 1, 0, 0)]
    assert report(later) == [(2, 0, 1, 1), (1, 1, 0, 0)]
    assert {r.payment_id for r in store.read("payment_information").collect()} == {1, 3}


def test_unmatched_edits_are_quarantined_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create("deliveries")
    edits = spark.createDataFrame([(1, 7, "Delivered", None), (2, 7, "Shipped", None)],
                                  "edit_id long, delivery_id long, status string, edited_at timestamp")
    for _ in range(2):
        retail.update_delivery_status(store, edits)
        assert sorted(r.row_id for r in store.read("quarantine").collect()) == [1, 2]


def test_a_second_export_takes_the_place_of_the_first(spark, sf_small):
    first, second = (Q.orders_summary_export(spark, sf_small).first()[0] for _ in range(2))
    folder = output_folder(spark, "orders-summary-export")
    assert first == second == documents.read_documents(spark, folder).count()


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_a_batch_completes_the_warehouse_and_loads_once(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    store = TableStore(spark, str(tmp_path / "store"))
    halves = [warehouse.split_at_lower_median(df, seq) for df, seq in zip(
        _files(spark, path, "fact_order_feed", "customer_changes", "product_changes"), ("feed_seq", "change_id", "change_id"))]
    (feed, new_feed), (customers, new_customers), (products, new_products) = halves
    store.replace("dim_customers", warehouse.customer_dimension(customers))
    store.replace("dim_products", warehouse.product_dimension(products))
    before = {r.feed_seq: r.order_id for r in warehouse.load_fact_orders(store, feed, customers, products).collect()}
    refused = {r.feed_seq for r in store.read(warehouse.REFUSED_FACTS).collect()}
    batch = new_customers, new_products, new_feed
    report = {r.table_name: r for r in warehouse.load_warehouse_batch(store, *batch).collect()}
    facts = {r.feed_seq: r.order_id for r in store.read("fact_orders").collect()}
    _, whole = duck_rows(path, warehouse.FACT_ORDERS_LOAD_SQL)
    assert len(facts) == len(whole) == report["fact_orders"].rows_before + report["fact_orders"].rows_added
    assert before.items() <= facts.items() and len(set(facts.values())) == len(facts)
    _, unknown = duck_rows(path, warehouse.UNKNOWN_FACT_KEYS_SQL)
    assert report["fact_orders"].rows_rejected == len({r[0] for r in unknown})
    assert {r.row_id for r in store.read("quarantine").filter("table_name = 'fact_order_feed'").collect()} == {r[0] for r in unknown}
    assert refused & facts.keys(), "no refused order loaded after its customer or product arrived"
    assert report["dim_customers"].new_members > 0 and report["dim_products"].new_members > 0
    again = warehouse.load_warehouse_batch(store, *batch).collect()
    assert [(r.rows_added, r.new_members) for r in again] == [(0, 0)] * 3


def test_resets_follow_the_declared_references(spark, tmp_path):
    order = referring_first(["customers"])
    assert set(order) == {"customers", "orders", "deliveries", "payment_information", "membership_subscribers"}
    assert order.index("deliveries") < order.index("orders") < order.index("payment_information") < order.index("customers")
    returns = TableSpec("returns", DELIVERIES.schema, foreign_keys=(ForeignKey("delivery_id", "deliveries", "delivery_id"),))
    store = TableStore(spark, str(tmp_path / "store"))
    for name in ("returns", "customers"):
        store.append(name, spark.createDataFrame([(1,)], "customer_id long" if name == "customers" else "delivery_id long"))
    removed = {r.table_name: r.rows_removed for r in retail.reset_tables(store, ["customers"], TABLES | {"returns": returns}).collect()}
    assert removed["returns"] == removed["customers"] == 1 and store.count("returns") == 0
    with pytest.raises(ValueError):
        referring_first(["a"], {"a": TableSpec("a", DELIVERIES.schema, foreign_keys=(ForeignKey("x", "a", "x"),))})


def test_backfill_keeps_ids_and_changes_nothing_twice(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    changes, backfill = _files(spark, sf_small, "customer_changes", "customer_backfill")
    old = {tuple(r)[1:]: r.id for r in warehouse.customer_dimension(changes).collect()}
    store.replace("dim_customers", warehouse.customer_dimension(changes))
    first = {tuple(r)[1:]: r.id for r in warehouse.merge_customer_backfill(store, changes, backfill).collect()}
    assert first != old and len(set(first.values())) == len(first)
    assert all(first[row] == old[row] for row in first.keys() & old.keys())
    assert {tuple(r)[1:]: r.id for r in warehouse.merge_customer_backfill(store, changes, backfill).collect()} == first


def test_compacted_facts_are_the_same(spark, sf_small):
    row = Q.fact_orders_compaction(spark, sf_small, writes=6).first()
    _, facts = duck_rows(sf_small, warehouse.FACT_ORDERS_LOAD_SQL)
    assert row.rows == len(facts) and row.total_amount == sum(f[4] for f in facts if f[4] is not None)
    assert row.files_after < row.files_before


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_quarantine_lists_every_reason_once(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    got = Q.quarantine_listing(spark, path)
    assert_same_rows(got.filter("table_name <> 'product_changes'"), path, refusals.REFUSED_ROWS_SQL)
    store = TableStore(spark, str(tmp_path / "store"))
    earlier, later = warehouse.split_at_lower_median(read_input(spark, path, "product_changes"))
    store.replace("dim_products", warehouse.product_dimension(earlier))
    warehouse.apply_history_batch(store, "dim_products", later)
    assert Counter(map(tuple, store.read("quarantine").select("row_id", "reason").collect())) == Counter(
        map(tuple, got.filter("table_name = 'product_changes'").select("row_id", "reason").collect()))


def test_a_row_with_two_faults_gives_two_reasons_and_reruns_add_none(spark, sf_small, tmp_path):
    names = ("customer_file", "order_file", "delivery_file", "payment_file", "membership_file", "delivery_edits", "fact_order_feed",
             "customer_changes", "product_changes", "customer_backfill")
    files = dict(zip(names, _files(spark, sf_small, *names)))
    # A made-up payment without a method, of a customer nobody knows.
    files["payment_file"] = spark.createDataFrame([(5, None, "token-x", None, -1)], files["payment_file"].schema)
    store = TableStore(spark, str(tmp_path / "store"))
    first = refusals.quarantine_refused(store, files).checkpoint()
    assert {r.reason for r in first.filter("table_name = 'payment_file'").collect()} == {"missing_value", "unknown_customer"}
    assert refusals.quarantine_refused(store, files).count() == first.count()


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_sync_writes_only_documents_that_differ(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    new, export = Q.orders_summary(spark, path).checkpoint(), str(tmp_path / "export")
    old = (new.filter("order_id % 5 <> 0").withColumn("customer_city", F.when(F.col("order_id") % 7 == 0, None).otherwise(F.col("customer_city")))
           .unionByName(new.limit(3).withColumn("order_id", -F.col("order_id"))))
    documents.export_documents(old, export)
    changes = {r.order_id: r for r in documents.sync_documents(new, export).collect()}
    before, after = ({r.order_id: r for r in df.collect()} for df in (old, new))
    want = {i: "added" if i not in before else "removed" if i not in after else "replaced"
            for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    assert {i: r.action for i, r in changes.items()} == want and set(want.values()) == {"added", "removed", "replaced"}
    assert all(tuple(after.get(i) or before[i])[1:] == tuple(r)[2:] for i, r in changes.items())
    assert len(_exported_lines(export)) == len(changes)
    assert Counter(spark_rows(documents.read_documents(spark, export))) == Counter(spark_rows(new))
    assert documents.sync_documents(new, export).count() == 0
    documents.sync_documents(old, export)
    assert Counter(spark_rows(documents.read_documents(spark, export))) == Counter(spark_rows(old))


def test_texts_convert_exactly_or_are_reported(spark, tmp_path):
    # Made-up order lines.
    rows = [("1", "7", "2024-02-29", "12.5", "41", None), ("2", " 8 ", "2023-02-29", "-3", "4.0", "NaT"),
            ("3", "99999999999999999999", "2024-1-5", "1e3", "", "  "), ("4", "x", "NaT", "12.505", "+5", "6\n")]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("line_no", *text_import.TYPED)))
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        got = {r.line_no: tuple(r)[1:] for r in text_import.import_order_lines(store, lines).collect()}
    money = lambda text: decimal.Decimal(text).quantize(decimal.Decimal("0.01"))
    assert got == {1: (7, dt.date(2024, 2, 29), money("12.5"), 41, None, []),
                   2: (8, None, money("-3"), None, None, ["order_date", "product_id"]),
                   3: (None, None, None, None, None, ["customer_id", "order_date", "total_amount"]),
                   4: (None, None, None, 5, None, ["customer_id", "payment_id", "total_amount"])}
    assert store.count("quarantine") == 3 and store.count(text_import.UNREADABLE) == 8
    assert ("order_file", 4, "total_amount", "12.505") in set(map(tuple, store.read(text_import.UNREADABLE).collect()))


def test_single_steps_give_the_expected_values(spark, sf_small):
    rows = {name: len(duck_rows(sf_small, sql)[1]) for name, sql in {
        "customers": retail.CUSTOMERS_LOADED_SQL, "orders": retail.ORDERS_LOADED_SQL, "fact_orders": warehouse.FACT_ORDERS_LOAD_SQL,
        "dim_customers": warehouse.SCD2_CUSTOMER_BUILD_SQL, "dim_products": warehouse.SCD2_PRODUCT_BUILD_SQL}.items()}
    created = {r.table_name: r for r in steps.create_table(spark, sf_small).collect()}
    assert all(r.created and not r.created_again for r in created.values()) and len(created) == 8
    assert {name: created[name].rows for name in rows} == rows
    _, customers = duck_rows(sf_small, retail.CUSTOMERS_LOADED_SQL)
    assert sorted(r[0] for r in steps.insert_returning(spark, sf_small).collect()) == sorted(c[0] for c in customers)
    widened = steps.add_column(spark, sf_small)
    assert widened.columns[-1] == "coupon_id" and widened.filter("coupon_id IS NULL").count() == rows["orders"]
    _, at_order = duck_rows(sf_small, warehouse.CUSTOMER_CITY_AT_ORDER_SQL)
    renamed = steps.rename_column(spark, sf_small)
    assert "customer_name" not in renamed.columns
    assert Counter(spark_rows(renamed.select("order_id", "customer_full_name"))) == Counter((r[0], r[4]) for r in at_order)
    assert steps.temp_result(spark, sf_small).count() == sum(r[1] == 1000000001 for r in at_order)
    cities = {(r[0], c) for r in duck_rows(sf_small, documents.DOC_CITIES_ORDERED_FROM_SQL)[1] for c in r[2]}
    assert Counter(spark_rows(steps.array_unwind(spark, sf_small))) == Counter(cities)
    cleared = steps.document_clear(spark, sf_small).first()
    assert cleared.documents_removed == len(duck_rows(sf_small, documents.ORDERS_SUMMARY_SQL)[1]) and cleared.documents_left == 0
