"""Keep a stored first-order feature table current as order-side rows arrive.

Each batch carries rows of the four order-side tables (orders, lines,
payments, reviews); the other five tables are fixed.  A batch can change the
first orders only of people who have an order among its rows, so only their
rows are built again.  Applying batch ``i`` writes, each to a folder of its own:

1. ``arrived/<table>/batch=i``, its rows, and ``received/<table>/batch=i``, those
   that no earlier batch had;
2. ``rows/batch=i``, the first orders of all people it touches, with every
   feature and the label;
3. ``categories/batch=i``, its lines per product category;
4. the marker ``commits/i``, last.  Readers and later batches look only at
   batches with a marker, so they never see half a batch.

``current_table`` takes each person's latest rows.  What depends on all data
is settled there: who is eligible, the categories that keep their names, and
which rows are equal.

A restart skips batches that already have a marker, and a batch without new
rows changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import items, orders
from ordersight.plans import features as fx
from ordersight.session import cut_lineage
from ordersight.sources import tables as src

#: Order-side tables and the columns that name a row; rows equal in them are copies.
ORDER_SIDE = {"shop_orders": ["order_id"], "order_lines": ["order_id", "order_item_id"],
              "order_payments": ["order_id", "payment_sequential"],
              "order_reviews": ["order_id", "review_id"]}


def _committed(spark: SparkSession, store: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(path)
                  if s.getPath().getName().isdigit())


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Overwrites, so a replay after a stop writes the same rows once."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _read(spark: SparkSession, path: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(path).where(F.col("batch").isin(batches))


def _received(spark: SparkSession, store: str, name: str, batches: list[int]) -> DataFrame:
    return _read(spark, f"{store}/received/{name}", batches).select(
        *[F.col(f.name).cast(f.dataType) for f in src.SCHEMAS[name].fields])


def touched_tables(t: src.Tables, new: dict[str, DataFrame]) -> src.Tables:
    """``t`` with the orders of those people only who have an order among the
    ``new`` rows, and with what belongs to these orders."""
    ids = reduce(DataFrame.unionByName, [rows.select("order_id") for rows in new.values()]).distinct()
    people = orders.person_orders(t.shop_orders.join(ids, "order_id", "left_semi"), t.buyers).select(
        orders.PERSON).distinct()
    buyers = cut_lineage(t.buyers.join(people, orders.PERSON, "left_semi").select(*t.buyers.columns))
    placed = cut_lineage(t.shop_orders.join(buyers, "customer_id", "left_semi").select(*t.shop_orders.columns))
    rest = {name: getattr(t, name).join(placed, "order_id", "left_semi").select(*getattr(t, name).columns)
            for name in ORDER_SIDE if name != "shop_orders"}
    return t.replace(buyers=buyers, shop_orders=placed, **rest)


def apply_batch(spark: SparkSession, store: str, static: src.Tables, batch_id: int,
                batch: dict[str, DataFrame]) -> None:
    """Merge one batch into the table under ``store``.  Batches come in rising
    order of their ids; ids may be left out."""
    done = _committed(spark, store)
    if batch_id in done:
        return
    new = {}
    for name, key in ORDER_SIDE.items():
        rows = batch.get(name)
        if rows is None:
            rows = spark.createDataFrame([], src.SCHEMAS[name])
        new[name] = _write(rows.dropDuplicates(key), f"{store}/arrived/{name}/batch={batch_id}")
        if done:
            # Of all that is known, only rows of this batch's orders can be equal.
            known = _received(spark, store, name, done).select(*key).join(new[name], "order_id", "left_semi")
            new[name] = new[name].join(known, key, "left_anti").select(*rows.columns)
    new = {name: _write(rows, f"{store}/received/{name}/batch={batch_id}") for name, rows in new.items()}
    if done and all(rows.isEmpty() for rows in new.values()):
        return
    if done and batch_id < done[-1]:
        raise ValueError(f"batch {batch_id} has new rows but comes after batch {done[-1]}")
    t = static.replace(**{n: _received(spark, store, n, [*done, batch_id]) for n in ORDER_SIDE})
    touched = touched_tables(t, new)
    firsts = fx.first_orders_with_labels(touched).drop("eligible")
    _write(fx.order_features(touched, firsts, keep=None), f"{store}/rows/batch={batch_id}")
    lines = items.enriched_order_lines(new["order_lines"], t.products, t.category_names, t.merchants)
    _write(items.category_line_counts(lines), f"{store}/categories/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode(
        "overwrite").json(f"{store}/commits/{batch_id}")


def current_table(spark: SparkSession, store: str, days: int = fx.DAYS,
                  keep: int = fx.KEEP_CATEGORIES) -> DataFrame:
    """The prepared table over all rows of committed batches."""
    done = _committed(spark, store)
    if not done:
        raise FileNotFoundError(f"no committed batch under {store}")
    rows = _read(spark, f"{store}/rows", done)
    latest = rows.groupBy(orders.PERSON).agg(F.max("batch").alias("batch"))
    rows = rows.join(latest, [orders.PERSON, "batch"])
    rows = rows.where(F.col("first_purchase") < orders.purchase_cutoff(rows, days))
    lines = _read(spark, f"{store}/categories", done).groupBy(items.CATEGORY).agg(
        F.sum("line_count").alias("line_count"))
    return items.keep_categories(rows, lines, keep).select(*fx.FEATURE_COLUMNS).distinct()


def split_batches(tables: src.Tables, n: int, seed: int = 7) -> list[dict[str, DataFrame]]:
    """Any split of the order-side rows: by a seeded hash of each row's
    values, so copies of a row may land in different batches."""
    out = []
    for i in range(n):
        part = {}
        for name in ORDER_SIDE:
            df = getattr(tables, name)
            h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(n))
            part[name] = df.where(h == i)
        out.append(part)
    return out


def upsert_in_batches(spark: SparkSession, root: str, store: str, n_batches: int = 3) -> DataFrame:
    """Feed the order-side tables under ``root`` in ``n_batches`` batches
    and return the stored table after the last one."""
    tables = src.load_tables(spark, root)
    static = tables
    for i, batch in enumerate(split_batches(tables, n_batches)):
        apply_batch(spark, store, static, i, batch)
    return current_table(spark, store)
