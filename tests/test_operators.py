"""Operators on small made-up rows, including the awkward ones: repeated keys, nulls, empty
lists, empty tables and extra columns."""

from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docshift.functions import array_count, array_field_sum, array_size, differs
from docshift.model import ORDER_DETAILS, ORDER_HEADERS, ORDERS_COLLECTION, PAYMENTS, PRODUCTS
from docshift.operators import (
    embed_many,
    embed_one,
    lookup,
    lookup_by_keys,
    lookup_flat,
    natural_join,
    unwind,
)
from docshift.plans.migration import orders_collection
from docshift.plans.relational import loss_sales, top_margin_products
from docshift.session import scratch_path
from docshift.sources import storage
from docshift.sources.collections import (
    CollectionWriter,
    committed_versions,
    read_collection,
    read_json_documents,
    write_collection,
)


def test_embed_many_keeps_repeats_and_gives_empty_lists(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    child = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (None, 30)], "k long, x long")
    got = {r["k"]: [i["x"] for i in r["items"]] for r in embed_many(parent, child, "k", "items").collect()}
    assert got == {1: [10, 10], 2: [20], 3: []}


def test_embed_many_shares_lists_between_parents(spark):
    orders = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "orderNumber long, customerNumber long")
    pays = spark.createDataFrame([(7, 5), (7, 6)], "customerNumber long, amount long")
    got = {r["orderNumber"]: sorted(i["amount"] for i in r["payments"])
           for r in embed_many(orders, pays, "customerNumber", "payments").collect()}
    assert got == {1: [5, 6], 2: [5, 6], 3: []}


def test_embed_one_takes_smallest_record_and_null(spark):
    emp = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "e long, code string")
    offices = spark.createDataFrame([("A", "Zurich"), ("A", "Basel"), ("C", "Rome")], "code string, city string")
    got = {r["e"]: r["office"] for r in embed_one(emp, offices, "code", "office").collect()}
    assert got[1]["city"] == "Basel" and got[2] is None and got[3] is None


def test_lookup_by_keys_matches_each_foreign_row_once(spark):
    emp = spark.createDataFrame([(1, [7, 7, 8]), (2, []), (3, [9])], "e long, keys array<long>")
    orders = spark.createDataFrame([(100, 7), (101, 7), (102, 8), (103, 5)], "o long, c long")
    got = {r["e"]: sorted(i["o"] for i in r["orders"])
           for r in lookup_by_keys(emp, "e", "keys", orders, "c", "orders").collect()}
    assert got == {1: [100, 101, 102], 2: [], 3: []}


def test_lookup_and_lookup_flat(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "k long, v string")
    listed = {r["k"]: len(r["m"]) for r in lookup(left, right, "k", "k", "m").collect()}
    assert listed == {1: 2, 2: 0}
    assert lookup_flat(left, right, "k", "k", "m").count() == 2
    kept = lookup_flat(left, right, "k", "k", "m", keep_unmatched=True).collect()
    assert len(kept) == 3 and sum(r["m"] is None for r in kept) == 1


def test_unwind_with_and_without_empty(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k long, a array<long>")
    assert unwind(df, "a").count() == 2
    assert unwind(df, "a", keep_empty=True).count() == 4


def test_natural_join_orders_columns_and_skips_nulls(spark):
    a = spark.createDataFrame([(1, "p"), (None, "q")], "c long, x string")
    b = spark.createDataFrame([(1, "r"), (None, "s")], "c long, y string")
    out = natural_join(a, b)
    assert out.columns == ["c", "x", "y"] and out.count() == 1


def test_list_folds_and_two_valued_inequality(spark):
    df = spark.createDataFrame([([D("1.10"), D("2.20")],), ([],), (None,)], "a array<decimal(12,2)>")
    df = df.select(F.transform("a", lambda x: F.struct(x.alias("amount"))).alias("a"))
    got = [(r[0], r[1]) for r in df.select(array_field_sum("a", "amount"), array_size("a")).collect()]
    assert got == [(D("3.30"), 2), (D("0.00"), 0), (D("0.00"), 0)]
    pairs = spark.createDataFrame([("x", "x"), ("x", None), (None, None)], "a string, b string")
    assert [r[0] for r in pairs.select(differs("a", "b")).collect()] == [False, True, False]


def test_orders_collection_passes_extra_columns_and_handles_empty_tables(spark):
    headers = spark.createDataFrame([(1, None, None, None, "Shipped", None, 5, "extra")],
                                    StructType(ORDER_HEADERS.fields + [StructField("channel", StringType())]))
    empty_lines = spark.createDataFrame([], ORDER_DETAILS)
    empty_pays = spark.createDataFrame([], PAYMENTS)
    docs = orders_collection(headers, empty_lines, empty_pays).collect()
    assert docs[0]["channel"] == "extra" and docs[0]["orderDetails"] == [] and docs[0]["payments"] == []
    assert orders_collection(headers.limit(0), empty_lines, empty_pays).count() == 0


def _products(spark, rows):
    return spark.createDataFrame([(c, n, "L", None, None, None, None, D(b), None) for c, n, b in rows], PRODUCTS)


def test_top_ten_breaks_ties_by_code(spark):
    products = _products(spark, [(f"P{i:02d}", f"n{i}", "10") for i in range(12)])
    # Made-up lines: P00..P08 have margins 9..1; P09, P10 and P11 tie at margin 0.5.
    lines = [(1, f"P{i:02d}", 1, D(str(19 - i)), 1) for i in range(9)]
    lines += [(1, f"P{i:02d}", 1, D("10.50"), 1) for i in (11, 10, 9)]
    top = top_margin_products(products, spark.createDataFrame(lines, ORDER_DETAILS)).collect()
    assert [r["productCode"] for r in top] == [f"P{i:02d}" for i in range(10)]


def test_identical_loss_lines_stay_repeated(spark):
    products = _products(spark, [("P1", "Coupe", "10")])
    lines = spark.createDataFrame([(1, "P1", 1, D("9"), 1), (1, "P1", 1, D("9"), 1), (2, "P1", 1, D("10"), 1)],
                                  ORDER_DETAILS)
    headers = spark.createDataFrame([(1, None, None, None, "Shipped", None, 5)], ORDER_HEADERS)
    customers = spark.createDataFrame([(5, "Alpha", "A", "c", "X", None, None)],
                                      "customerNumber long, customerName string, contactLastName string, "
                                      "city string, country string, salesRepEmployeeNumber long, "
                                      "creditLimit decimal(12,2)")
    rows = loss_sales(products, lines, headers, customers).collect()
    assert len(rows) == 2 and all(r["customerName"] == "Alpha" for r in rows)


def test_collections_publish_only_committed_versions(spark):
    path = scratch_path(spark, "operator-test")
    df = spark.createDataFrame([(1,), (2,)], "k long")
    write_collection(df, path)
    write_collection(df.limit(1), path)
    assert len(committed_versions(spark, path)) == 2
    assert read_collection(spark, path).count() == 1


def test_json_documents_round_trip_and_rejects(spark, tmp_path):
    headers = spark.createDataFrame([(1, None, None, None, "Shipped", None, 5), (2, None, None, None, "Shipped", None, 6)],
                                    ORDER_HEADERS)
    lines = spark.createDataFrame([(1, "P1", 2, D("12.30"), 1)], ORDER_DETAILS)
    pays = spark.createDataFrame([(5, "CHK", None, D("0.10"))], PAYMENTS)
    docs = orders_collection(headers, lines, pays)
    path = scratch_path(spark, "json-test")
    version = write_collection(docs, path, "json")
    # Made-up damaged input: a truncated document and a line of junk.
    bad = tmp_path / "bad.json"
    bad.write_text('{"orderNumber": 3, "orderDetails": [\nnot json at all\n')
    back, rejected = read_json_documents(spark, version, ORDERS_COLLECTION, f"{path}-parsed")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    assert rejected.count() == 0
    _, rejected2 = read_json_documents(spark, str(bad), ORDERS_COLLECTION, f"{path}-bad")
    assert rejected2.count() == 2


def test_array_count_reads_parent_fields(spark):
    df = spark.createDataFrame([("USA", ["USA", "usa", None]), ("Spain", []), ("Spain", None)],
                               "office string, clients array<string>")
    got = [r[0] for r in df.select(array_count("clients", lambda c: differs(c, F.col("office")))).collect()]
    assert got == [2, 0, 0]


def test_writer_removes_what_its_newer_copies_replace(spark):
    path = scratch_path(spark, "expiring")
    foreign = write_collection(spark.range(9), path)
    writer = CollectionWriter(spark, path)
    assert writer.expire() == []
    versions = [writer.write(spark.range(n)) for n in (1, 2, 3)]
    assert writer.expire(keep=2) == versions[:1]
    assert writer.expire() == versions[1:2] and writer.expire() == []
    assert [f"{path}/{n}" for n in storage.list_names(spark, path)] == [foreign, versions[2]]
    assert read_collection(spark, path).count() == 3


def test_json_collections_equal_parquet_collections(spark, sf0001):
    from docshift.plans.migration import read_collections, write_collections
    from docshift.sources.tables import read_sales_tables
    tables = read_sales_tables(spark, sf0001)
    as_parquet, as_json = scratch_path(spark, "mig-parquet"), scratch_path(spark, "mig-json")
    counts_p = sorted(write_collections(spark, tables, as_parquet).collect())
    counts_j = sorted(write_collections(spark, tables, as_json, "json").collect())
    assert counts_p == counts_j
    p, j = read_collections(spark, as_parquet), read_collections(spark, as_json, "json")
    for name in p:
        assert p[name].exceptAll(j[name]).count() == 0 and j[name].exceptAll(p[name]).count() == 0, name


def test_command_line_runs_a_job(spark, sf0001):
    from docshift.cli import job_names, main
    assert "migrate_collections" in job_names() and "country_sales" in job_names()
    out = scratch_path(spark, "cli")
    version = main(["country_sales", sf0001, out])
    assert spark.read.parquet(version).count() > 0


def test_salted_join_equals_plain_join(spark):
    from docshift.operators.skew import hot_keys, salted_join
    # Made-up lines: key "H" holds most rows, "A" a few, one key is null and "Z" has no match.
    big = spark.createDataFrame([(i, "H", i % 3) for i in range(300)] + [(1000 + i, "A", 1) for i in range(5)]
                                + [(2000, None, 0), (2001, "Z", 0), (2002, "H", 0)], "id long, k string, v long")
    dim = spark.createDataFrame([("H", "hot"), ("A", "ay"), ("Q", "unused")], "k string, name string")
    assert [(r["k"], r["__hot"]) for r in hot_keys(big, "k", 0.1).collect()] == [("H", 10)]
    for how in ("inner", "left"):
        plain = big.join(dim, "k", how)
        salted = salted_join(big, dim, "k", how, share=0.1)
        assert salted.columns == plain.columns
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
