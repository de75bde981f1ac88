"""Entity rollups over the facts: order-line and coupon lifecycles, first purchases, per-user
and per-product daily activity, and the reporting view of placed lines.

Each is a set of aggregations keyed by the entity, combined with left or outer joins on that
key, or a union of measure rows folded by one aggregation. No entity's history is gathered
into one task: every measure is an associative fold (count, sum, min, max of a struct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.timefmt import day_of_millis, day_of_time
from shoplane.functions.values import MONEY, typed_field, typed_fields
from shoplane.operators.joins import enrich
from shoplane.operators.sequence import last_per_group
from shoplane.operators.windows import union_measures
from shoplane.plans.dims import Dimensions
from shoplane.plans.summaries import shop_and_dimensions
from shoplane.plans.trade import (PAYMENT_SUCCEEDED, REFUND_PAYMENT_DONE, ShopChanges,
                                  landed_changes)
from shoplane.plans.traffic import TrafficLog
from shoplane.sources.tables import BEHAVIOUR_LOG, read_table

INTEGER_TEXT = r"^-?[0-9]+$"


def order_line_lifecycle_of(c: ShopChanges) -> DataFrame:
    lines = c.placed_lines.select("id", "order_id", "user_id", "sku_id",
                                  F.col("create_time").alias("placed_time"))
    paid = c.paid_lines.select(F.col("order_detail_id").alias("id"),
                               F.col("callback_time").alias("paid_time"))
    cancel = c.cancelled.groupBy("id").agg(F.min("cancel_time").alias("cancel_time"))
    requested = (c.refund_requests.groupBy("order_id", "sku_id")
                 .agg(F.min("create_time").alias("refund_request_time")))
    refunded = (c.refund_payments(strict=True).groupBy("order_id", "sku_id")
                .agg(F.min("callback_time").alias("refund_paid_time")))
    status = c.latest_lines.select("id", F.col("order_status").alias("current_status"))
    out = (lines.join(paid, "id", "left").join(cancel, "id", "left")
                .join(requested, ["order_id", "sku_id"], "left")
                .join(refunded, ["order_id", "sku_id"], "left")
                .join(status, "id", "left"))
    return out.select("id", "order_id", "user_id", "sku_id", "placed_time", "paid_time",
                      "cancel_time", "refund_request_time", "refund_paid_time",
                      "current_status")


def order_settlement_of(c: ShopChanges) -> DataFrame:
    """Each order's total against its lines, payments and refunds. A line, payment or refund counts once,
    by its latest record; records without an id of their own count in no sum."""
    data = F.col("data")
    ids = {"id": "id", "order_id": "id"}

    def amounts(table: str, counts, field: str, name: str) -> DataFrame:
        counted = c.table(table).where(counts).select(
            *typed_fields(data, ids), "ts", "change_offset",
            F.coalesce(typed_field(data, field, "money"), F.lit(0).cast(MONEY)).alias(name))
        return last_per_group(counted.where("id is not null"), ["id"], ["ts", "change_offset"]
                              ).select("order_id", name)

    orders = last_per_group(
        c.table("order_info").select(
            typed_field(data, "id", "id").alias("order_id"), "ts", "change_offset",
            *typed_fields(data, {"order_status": "text", "total_amount": "money",
                                 "feight_fee": "money", "feight_fee_reduce": "money"})),
        ["order_id"], ["ts", "change_offset"]).select(
        "order_id", F.struct("order_status", "total_amount", (
            F.coalesce("feight_fee", F.lit(0)) - F.coalesce("feight_fee_reduce", F.lit(0))
        ).cast(MONEY).alias("freight")).alias("order"))
    named = c.records.where(F.col("table_name").isin("order_detail", "payment_info", "refund_payment"))
    rows = [orders, named.select(typed_field(data, "order_id", "id").alias("order_id")),
            amounts("order_detail", F.col("type") == "insert", "split_total_amount", "lines"),
            amounts("payment_info", data["payment_status"] == PAYMENT_SUCCEEDED, "total_amount",
                    "paid"),
            amounts("refund_payment", data["refund_status"] == REFUND_PAYMENT_DONE, "total_amount",
                    "refunded")]
    together = rows[0]
    for more in rows[1:]:
        together = together.unionByName(more, allowMissingColumns=True)
    sums = together.where("order_id is not null").groupBy("order_id").agg(
        F.max("order").alias("order"), *[F.sum(m).alias(m) for m in ("lines", "paid", "refunded")])
    total, line_amount = F.col("order.total_amount"), F.coalesce("lines", F.lit(0))
    return sums.select(
        "order_id", "order.order_status", "order.total_amount", "order.freight",
        line_amount.cast(MONEY).alias("line_amount"),
        F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid_amount"),
        F.coalesce("refunded", F.lit(0)).cast(MONEY).alias("refunded_amount"),
        (total - line_amount - F.col("order.freight")).cast(MONEY).alias("line_gap"),
        (F.col("paid") - total).cast(MONEY).alias("payment_gap"))


def coupon_lifecycle_of(c: ShopChanges) -> DataFrame:
    base = ["id", "coupon_id", "user_id", "ts", "change_offset"]
    claims = c.coupon_claims.select(*base, F.lit(None).cast("bigint").alias("order_id"),
                                    "get_time")
    orders = c.coupon_orders.select(*base, "order_id", "order_time")
    pays = c.coupon_payments.select(*base, "order_id", "payment_time")
    rows = claims.unionByName(orders, allowMissingColumns=True) \
                 .unionByName(pays, allowMissingColumns=True)
    agg = rows.groupBy("id").agg(
        F.max(F.struct("ts", "change_offset", "coupon_id", "user_id")).alias("_latest"),
        F.max(F.when(F.col("order_id").isNotNull(),
                     F.struct("ts", "change_offset", "order_id"))).alias("_order"),
        F.min("get_time").alias("get_time"),
        F.min("order_time").alias("order_time"),
        F.min("payment_time").alias("payment_time"))
    return agg.select(F.col("id").alias("coupon_use_id"),
                      F.col("_latest.coupon_id").alias("coupon_id"),
                      F.col("_latest.user_id").alias("user_id"),
                      F.col("_order.order_id").alias("order_id"),
                      "get_time", "order_time", "payment_time")


def user_first_order_of(c: ShopChanges) -> DataFrame:
    orders = (c.placed.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.min("create_time").alias("first_order_time")))
    pays = (c.paid_lines.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("callback_time").alias("first_payment_time")))
    out = orders.join(pays, "user_id", "full")
    return out.select("user_id", "first_order_time",
                      day_of_time("first_order_time").alias("first_order_day"),
                      "first_payment_time",
                      day_of_time("first_payment_time").alias("first_payment_day"))


USER_MEASURES = ["cart_add_num", "order_line_ct", "order_amount", "paid_amount",
                 "cancelled_line_ct", "refund_amount"]


def user_daily_trade_of(c: ShopChanges) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    carts = c.cart_adds.select(
        "user_id", day_of_time(F.coalesce("operate_time", "create_time")).alias("day"),
        F.col("sku_num").cast("bigint").alias("cart_add_num"))
    lines = c.placed_lines.select(
        "user_id", day_of_time("create_time").alias("day"),
        F.lit(1).cast("bigint").alias("order_line_ct"),
        F.col("split_total_amount").alias("order_amount"))
    paid = c.paid_lines.select("user_id", day_of_time("callback_time").alias("day"),
                               F.col("split_payment_amount").alias("paid_amount"))
    cancelled = (c.cancelled.select("user_id", "id", day_of_time("cancel_time").alias("day"))
                 .dropDuplicates(["user_id", "day", "id"])
                 .select("user_id", "day", F.lit(1).cast("bigint").alias("cancelled_line_ct")))
    refunds = (c.refund_requests.groupBy("id")
               .agg(F.min(F.struct("order_change_offset", "user_id", "create_time",
                                   "refund_amount")).alias("_r"))
               .select(F.col("_r.user_id").alias("user_id"),
                       day_of_time("_r.create_time").alias("day"),
                       F.col("_r.refund_amount").alias("refund_amount")))
    frames = []
    for f in [carts, lines, paid, cancelled, refunds]:
        for m in USER_MEASURES:
            if m not in f.columns:
                f = f.withColumn(m, zero if m.endswith("amount") else F.lit(0).cast("bigint"))
        frames.append(f.select("user_id", "day", *USER_MEASURES))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    rows = rows.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    return (rows.groupBy("user_id", "day")
                .agg(*[F.coalesce(F.sum(m), zero if m.endswith("amount") else F.lit(0))
                       .cast(MONEY if m.endswith("amount") else "bigint").alias(m)
                       for m in USER_MEASURES]))


SKU_MEASURES = ["detail_pv_ct", "display_ct", "cart_add_num", "order_num", "favorite_ct",
                "comment_ct", "good_comment_ct"]


def sku_daily_interactions_of(t: TrafficLog, c: ShopChanges) -> DataFrame:
    one = F.lit(1).cast("bigint")
    views = (t.pages.where((F.col("page_id") == "good_detail")
                           & (F.col("item_type") == "sku_id")
                           & F.col("item").rlike(INTEGER_TEXT))
             .select(F.col("item").try_cast("bigint").alias("sku_id"),
                     day_of_millis("ts").alias("day"), one.alias("detail_pv_ct")))
    shows = (t.displays.where((F.col("item_type") == "sku_id")
                              & F.col("item").rlike(INTEGER_TEXT))
             .select(F.col("item").try_cast("bigint").alias("sku_id"),
                     day_of_millis("ts").alias("day"), one.alias("display_ct")))
    carts = c.cart_adds.select(
        "sku_id", day_of_time(F.coalesce("operate_time", "create_time")).alias("day"),
        F.col("sku_num").cast("bigint").alias("cart_add_num"))
    orders = c.placed_lines.select("sku_id", day_of_time("create_time").alias("day"),
                                   F.col("sku_num").cast("bigint").alias("order_num"))
    favs = c.favorite_adds.select("sku_id", F.col("date_id").alias("day"),
                                  one.alias("favorite_ct"))
    reviews = c.comments.select("sku_id", F.col("date_id").alias("day"),
                                one.alias("comment_ct"),
                                (F.col("appraise_code") == "1201").cast("bigint")
                                .alias("good_comment_ct"))
    rows = union_measures([views, shows, carts, orders, favs, reviews], SKU_MEASURES)
    rows = rows.where(F.col("sku_id").isNotNull() & F.col("day").isNotNull())
    return (rows.groupBy("sku_id", "day")
                .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m)
                       for m in SKU_MEASURES]))


def order_line_enriched_of(c: ShopChanges, d: Dimensions) -> DataFrame:
    lines = c.placed_lines.select("id", "order_id", "user_id", "create_time", "province_id",
                                  "sku_id", "sku_name", "source_type_name", "sku_num",
                                  "split_total_amount")
    provinces = d.provinces.withColumnRenamed("name", "province_name")
    h = d.hierarchy.select(F.col("sku_id").alias("_sku"), "spu_name", "tm_name",
                           "category1_name", "category2_name", "category3_name")
    out = enrich(lines, provinces, "province_id")
    out = out.join(h, out["sku_id"] == h["_sku"], "left").drop("_sku")
    return out.select("id", "order_id", "user_id", "create_time", "province_id",
                      "province_name", "sku_id", "sku_name", "spu_name", "tm_name",
                      "category1_name", "category2_name", "category3_name",
                      "source_type_name", "sku_num", "split_total_amount")


# ---------------------------------------------------------------- jobs

def order_line_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per placed line with its payment, cancellation and refund times and status."""
    return order_line_lifecycle_of(landed_changes(spark, root))


def coupon_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """One row per claimed coupon with claim, order and payment times."""
    return coupon_lifecycle_of(landed_changes(spark, root))


def user_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's first order and first payment."""
    return user_first_order_of(landed_changes(spark, root))


def user_daily_trade(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: cart quantity, order lines and amount, paid amount, cancellations
    and refund requests."""
    return user_daily_trade_of(landed_changes(spark, root))


def sku_daily_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day: detail views, impressions, cart adds, ordered quantity,
    favourites and reviews."""
    return sku_daily_interactions_of(TrafficLog(read_table(spark, root, BEHAVIOUR_LOG)),
                                     landed_changes(spark, root))


def order_line_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Placed lines with province, product family, trademark and category names."""
    return order_line_enriched_of(*shop_and_dimensions(spark, root))


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Every order's total against its lines, payments and refunds, to find those that don't balance."""
    return order_settlement_of(landed_changes(spark, root, "order_info", "order_detail", "payment_info",
                                              "refund_payment"))
