"""Change-feed fact jobs: cart adds, the order-wide join and its placed and cancelled lines,
payments, refunds, coupons, favourites, reviews and registrations.

Every job reads the distinct records of the shop database (identical lines are one record, at
their smallest offset), picks one or two source tables and types them. Dictionary names are
inner lookups against the broadcast code dictionary, so an unknown or null code drops the fact.
Joins between tables are on order or line ids, which are never hot (a hot user or SKU is spread
over many orders), so they are plain shuffled equi-joins; time bounds are added as join
conditions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.timefmt import day_of_time, seconds_to_time
from shoplane.functions.values import typed_field, typed_fields
from shoplane.operators.joins import dictionary_lookup, time_bounded_join
from shoplane.operators.selection import quantity_increase, select_changes, status_transition
from shoplane.operators.sequence import first_per_group, last_per_group
from shoplane.sources import changes
from shoplane.sources.dictionary import code_names
from shoplane.sources.landing import landed
from shoplane.sources.tables import CHANGE_FEED, CODE_DICTIONARY, read_table


# Status codes the facts react to.
ORDER_CANCELLED = "1003"
ORDER_REFUND_REQUESTED = "1005"
ORDER_REFUNDED = "1006"
PAYMENT_SUCCEEDED = "1602"
COUPON_CLAIMED = "1401"
COUPON_USED = "1402"
REFUND_PAYMENT_DONE = "0702"
REFUND_REQUEST_DONE = "0705"
GOOD_REVIEW = "1201"

# Time bounds of the joins, in seconds.
PAYMENT_JOIN_SECONDS = 905
REFUND_JOIN_SECONDS = 5

LINE_SPEC = {
    "id": "id", "order_id": "id", "sku_id": "id", "sku_name": "text", "order_price": "money",
    "sku_num": "int", "create_time": "time", "source_type": "text", "source_id": "id",
    "split_total_amount": "money", "split_activity_amount": "money",
    "split_coupon_amount": "money",
}
ORDER_SPEC = {
    "consignee": "text", "consignee_tel": "text", "total_amount": "money",
    "order_status": "text", "user_id": "id", "payment_way": "text",
    "delivery_address": "text", "order_comment": "text", "out_trade_no": "text",
    "trade_body": "text", "operate_time": "time", "expire_time": "time",
    "process_status": "text", "tracking_no": "text", "parent_order_id": "id",
    "province_id": "id", "activity_reduce_amount": "money", "coupon_reduce_amount": "money",
    "original_total_amount": "money", "feight_fee": "money", "feight_fee_reduce": "money",
    "refundable_time": "time",
}
ORDER_WIDE_COLUMNS = [
    "id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
    "source_type_id", "source_type_name", "source_id", "split_total_amount",
    "split_activity_amount", "split_coupon_amount", *ORDER_SPEC.keys(),
    "order_detail_activity_id", "activity_id", "activity_rule_id", "order_detail_coupon_id",
    "coupon_id", "coupon_use_id", "type", "old", "row_op_ts", "order_change_offset",
]
# Types of the order-wide columns, from the field kinds of the line and order records.
KIND_TYPES = {"id": "bigint", "int": "int", "money": "decimal(16,2)", "time": "timestamp",
              "text": "string"}
ORDER_WIDE_TYPES = {
    **{("source_type_id" if c == "source_type" else c): KIND_TYPES[k]
       for c, k in LINE_SPEC.items()},
    "source_type_name": "string",
    **{c: KIND_TYPES[k] for c, k in ORDER_SPEC.items()},
    "order_detail_activity_id": "bigint", "activity_id": "bigint", "activity_rule_id": "bigint",
    "order_detail_coupon_id": "bigint", "coupon_id": "bigint", "coupon_use_id": "bigint",
    "type": "string", "old": "map<string,string>", "row_op_ts": "timestamp",
    "order_change_offset": "bigint",
}
ORDER_WIDE_SCHEMA = ", ".join(f"{c} {ORDER_WIDE_TYPES[c]}" for c in ORDER_WIDE_COLUMNS)
# One order-wide row per line, order change and activity and coupon record.
ORDER_WIDE_KEY = ["id", "order_change_offset", "order_detail_activity_id",
                  "order_detail_coupon_id"]
PLACED_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "sku_num", "order_price",
    "province_id", "activity_id", "activity_rule_id", "coupon_id", "create_time", "source_id",
    "source_type_id", "source_type_name", "split_activity_amount", "split_coupon_amount",
    "split_total_amount", "row_op_ts", "date_id",
]
CANCEL_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "sku_name", "sku_num", "order_price",
    "province_id", "activity_id", "activity_rule_id", "coupon_id", "source_id",
    "source_type_id", "source_type_name", "split_activity_amount", "split_coupon_amount",
    "split_total_amount", "date_id", "cancel_time", "order_change_offset",
]
REFUND_PAYMENT_COLUMNS = [
    "id", "user_id", "order_id", "sku_id", "province_id", "payment_type_code",
    "payment_type_name", "date_id", "callback_time", "refund_num", "refund_amount", "ts",
    "row_op_ts", "payment_offset", "order_offset", "refund_offset",
]


def placed_lines_of(order_wide: DataFrame) -> DataFrame:
    """Order-wide rows of the order's insert: the placed lines, dated by creation."""
    return (order_wide.where(F.col("type") == "insert")
            .withColumn("date_id", day_of_time("create_time"))
            .select(*PLACED_COLUMNS))


def cancelled_lines_of(order_wide: DataFrame) -> DataFrame:
    """Order-wide rows whose order update set the status to cancelled."""
    cond = status_transition("order_status", ORDER_CANCELLED, current=F.col("order_status"))
    return (order_wide.where(cond)
            .withColumn("cancel_time", F.col("operate_time"))
            .withColumn("date_id", day_of_time("operate_time"))
            .select(*CANCEL_COLUMNS))


# Columns of a matched (placed line, payment) row that a paid line keeps, and the order that
# picks a line's payment: the latest payment, then the greatest activity and coupon.
PAID_SOURCE_COLUMNS = [
    "order_id", "user_id", "sku_id", "sku_name", "province_id", "activity_id",
    "activity_rule_id", "coupon_id", "payment_type_code", "payment_type_name", "callback_time",
    "source_id", "source_type_id", "source_type_name", "sku_num", "order_price",
    "split_activity_amount", "split_coupon_amount", "split_total_amount",
]
PAYMENT_ORDER = ["_p_ts", "_p_offset", "activity_id", "coupon_id"]
PAID_LINE_SCHEMA = (
    "order_detail_id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_name string, "
    "province_id bigint, activity_id bigint, activity_rule_id bigint, coupon_id bigint, "
    "payment_type_code string, payment_type_name string, callback_time timestamp, "
    "source_id bigint, source_type_id string, source_type_name string, sku_num int, "
    "order_price decimal(16,2), split_activity_amount decimal(16,2), "
    "split_coupon_amount decimal(16,2), split_payment_amount decimal(16,2), date_id date, "
    "row_op_ts timestamp"
)


def successful_payments(records: DataFrame, names: DataFrame) -> DataFrame:
    """``payment_info`` updates whose status is paid, with the payment-type name (an unknown
    type drops the payment): ``_p_order``, ``payment_type_code``, ``callback_time``,
    ``_p_ts`` (epoch seconds), ``_p_offset``, ``payment_type_name``."""
    data = F.col("data")
    paid = (select_changes(records, "payment_info", ["update"])
            .where(data["payment_status"] == PAYMENT_SUCCEEDED)
            .select(typed_field(data, "order_id", "id").alias("_p_order"),
                    data["payment_type"].alias("payment_type_code"),
                    typed_field(data, "callback_time", "time").alias("callback_time"),
                    F.col("ts").alias("_p_ts"),
                    F.col("change_offset").alias("_p_offset")))
    return dictionary_lookup(paid, names, "payment_type_code", "payment_type_name")


def paid_line_columns() -> list:
    """The paid-line columns of a matched row (line ``id`` and ``PAID_SOURCE_COLUMNS``)."""
    return [F.col("id").alias("order_detail_id"), *PAID_SOURCE_COLUMNS[:-1],
            F.col("split_total_amount").alias("split_payment_amount"),
            day_of_time("callback_time").alias("date_id"),
            seconds_to_time("_p_ts").alias("row_op_ts")]


class ShopChanges:
    """Facts derived from one raw change feed and the code dictionary (lazy, shared lineage)."""

    def __init__(self, raw: DataFrame | None, dictionary: DataFrame,
                 database: str | None = changes.SHOP_DATABASE,
                 typed: DataFrame | None = None):
        """``raw`` is the change topic; alternatively ``typed`` holds already landed distinct
        records (as :func:`shoplane.sources.changes.change_records` returns them)."""
        if raw is None and typed is None:
            raise ValueError("give the raw change feed or landed typed records")
        self.raw = raw
        self.typed = typed
        self.dictionary = dictionary
        self.database = database

    @cached_property
    def records(self) -> DataFrame:
        if self.typed is not None:
            recs = self.typed
            if self.database is not None:
                recs = recs.where(F.col("database") == F.lit(self.database))
            return recs
        return changes.shop_records(self.raw, self.database)

    @cached_property
    def names(self) -> DataFrame:
        return code_names(self.dictionary)

    def table(self, name: str, types=None) -> DataFrame:
        return select_changes(self.records, name, types)

    # ------------------------------------------------------------ cart

    @cached_property
    def cart_adds(self) -> DataFrame:
        added = quantity_increase("sku_num")
        carts = (self.table("cart_info")
                 .select("change_offset", "ts",
                         *typed_fields(F.col("data"), {"id": "id", "user_id": "id", "sku_id": "id",
                                              "cart_price": "money"}),
                         added.try_cast("int").alias("sku_num"),
                         *typed_fields(F.col("data"), {"sku_name": "text", "is_checked": "text",
                                              "create_time": "time", "operate_time": "time",
                                              "is_ordered": "text", "order_time": "time",
                                              "source_type": "text", "source_id": "id"}))
                 .where(F.col("sku_num").isNotNull()))
        named = dictionary_lookup(carts, self.names, "source_type", "source_type_name")
        return named.select(
            "change_offset", "id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name",
            "is_checked", "create_time", "operate_time", "is_ordered", "order_time",
            F.col("source_type").alias("source_type_id"), "source_type_name", "source_id",
            "ts")

    # ------------------------------------------------------------ orders

    @cached_property
    def order_wide(self) -> DataFrame:
        """Each line insert joined to every insert and update of its order, left-joined to
        its activity and coupon records, with the source-type name."""
        lines = (self.table("order_detail", ["insert"])
                 .select(*typed_fields(F.col("data"), LINE_SPEC)))
        lines = dictionary_lookup(lines, self.names, "source_type", "source_type_name")
        lines = lines.withColumnRenamed("source_type", "source_type_id")
        activities = (self.table("order_detail_activity", ["insert"])
                      .select(typed_field(F.col("data"), "order_detail_id", "id").alias("_a_line"),
                              typed_field(F.col("data"), "id", "id").alias("order_detail_activity_id"),
                              typed_field(F.col("data"), "activity_id", "id").alias("activity_id"),
                              typed_field(F.col("data"), "activity_rule_id", "id")
                              .alias("activity_rule_id")))
        coupons = (self.table("order_detail_coupon", ["insert"])
                   .select(typed_field(F.col("data"), "order_detail_id", "id").alias("_c_line"),
                           typed_field(F.col("data"), "id", "id").alias("order_detail_coupon_id"),
                           typed_field(F.col("data"), "coupon_id", "id").alias("coupon_id"),
                           typed_field(F.col("data"), "coupon_use_id", "id").alias("coupon_use_id")))
        orders = (self.table("order_info", ["insert", "update"])
                  .select(typed_field(F.col("data"), "id", "id").alias("_o_id"),
                          *typed_fields(F.col("data"), ORDER_SPEC),
                          "type", "old",
                          seconds_to_time("ts").alias("row_op_ts"),
                          F.col("change_offset").alias("order_change_offset")))
        with_orders = lines.join(orders, lines["order_id"] == orders["_o_id"], "inner")
        with_act = with_orders.join(activities, F.col("id") == F.col("_a_line"), "left")
        with_cpn = with_act.join(coupons, F.col("id") == F.col("_c_line"), "left")
        return with_cpn.select(*ORDER_WIDE_COLUMNS)

    @cached_property
    def placed(self) -> DataFrame:
        """Order-wide rows of the order's insert: the placed lines."""
        return placed_lines_of(self.order_wide)

    @cached_property
    def placed_lines(self) -> DataFrame:
        """One row per placed line id (rows of one line agree on the line's values)."""
        return first_per_group(self.placed, ["id"],
                               ["activity_id", "coupon_id", "row_op_ts"])

    @cached_property
    def cancelled(self) -> DataFrame:
        """Order-wide rows whose order update set the status to cancelled."""
        return cancelled_lines_of(self.order_wide)

    @cached_property
    def latest_lines(self) -> DataFrame:
        """The latest order-wide version of every line."""
        cols = ["order_id", "user_id", "sku_id", "province_id", "order_status",
                "split_total_amount", "create_time", "operate_time",
                "order_detail_activity_id", "order_detail_coupon_id"]
        latest = last_per_group(self.order_wide, ["id"], ["row_op_ts", "order_change_offset"],
                                cols)
        return latest.select("id", "order_id", "user_id", "sku_id", "province_id",
                             "order_status", "split_total_amount", "create_time",
                             "operate_time", "row_op_ts", "order_change_offset")

    @cached_property
    def status_transitions(self) -> DataFrame:
        moved = self.table("order_info").where(
            (F.col("type") == "update")
            & F.coalesce(F.map_contains_key("old", F.lit("order_status")), F.lit(False)))
        return moved.select(
            "change_offset",
            typed_field(F.col("data"), "id", "id").alias("order_id"),
            typed_field(F.col("data"), "user_id", "id").alias("user_id"),
            F.col("old")["order_status"].alias("from_status"),
            F.col("data")["order_status"].alias("to_status"),
            "ts",
            typed_field(F.col("data"), "operate_time", "time").alias("operate_time"))

    # ------------------------------------------------------------ payments

    @cached_property
    def payments(self) -> DataFrame:
        """Payment updates with a successful status (``old`` is not checked)."""
        return successful_payments(self.records, self.names)

    @cached_property
    def paid_lines(self) -> DataFrame:
        """Placed lines paid within the payment bound, one row per line: the latest payment."""
        placed = self.placed.withColumn("_l_ts", F.unix_seconds("row_op_ts"))
        pays = self.payments
        matched = time_bounded_join(placed, pays, placed["order_id"] == pays["_p_order"],
                                    placed["_l_ts"], pays["_p_ts"], PAYMENT_JOIN_SECONDS)
        best = last_per_group(matched, ["id"], PAYMENT_ORDER, PAID_SOURCE_COLUMNS)
        return best.select(*paid_line_columns())

    # ------------------------------------------------------------ refunds

    def _orders_moved_to(self, status: str) -> DataFrame:
        return (self.table("order_info").where(status_transition("order_status", status))
                .select(typed_field(F.col("data"), "id", "id").alias("_o_order"),
                        typed_field(F.col("data"), "user_id", "id").alias("_o_user"),
                        typed_field(F.col("data"), "province_id", "id").alias("province_id"),
                        F.col("ts").alias("_o_ts"),
                        F.col("change_offset").alias("order_change_offset")))

    @cached_property
    def refund_requests(self) -> DataFrame:
        refunds = (self.table("order_refund_info", ["insert"])
                   .select("ts",
                           *typed_fields(F.col("data"), {"id": "id", "user_id": "id", "order_id": "id",
                                                "sku_id": "id", "create_time": "time",
                                                "refund_type": "text",
                                                "refund_reason_type": "text",
                                                "refund_reason_txt": "text",
                                                "refund_num": "int",
                                                "refund_amount": "money"})))
        orders = self._orders_moved_to(ORDER_REFUND_REQUESTED)
        joined = time_bounded_join(refunds, orders, refunds["order_id"] == orders["_o_order"],
                                   refunds["ts"], orders["_o_ts"], REFUND_JOIN_SECONDS)
        named = dictionary_lookup(joined, self.names, "refund_type", "refund_type_name")
        named = dictionary_lookup(named, self.names, "refund_reason_type",
                                  "refund_reason_type_name")
        return named.select(
            "id", "user_id", "order_id", "sku_id", "province_id",
            day_of_time("create_time").alias("date_id"), "create_time",
            F.col("refund_type").alias("refund_type_code"), "refund_type_name",
            F.col("refund_reason_type").alias("refund_reason_type_code"),
            "refund_reason_type_name", "refund_reason_txt", "refund_num", "refund_amount",
            "ts", seconds_to_time("_o_ts").alias("row_op_ts"), "order_change_offset")

    def refund_payments(self, strict: bool = False) -> DataFrame:
        """Refund payments joined to the order change that set 'refunded' and to the refund
        request of the same (order, sku), all within the refund bound of the payment."""
        rp = self.table("refund_payment")
        ori = self.table("order_refund_info")
        if strict:
            rp = rp.where((F.col("type") == "update")
                          & (F.col("data")["refund_status"] == REFUND_PAYMENT_DONE))
            ori = ori.where((F.col("type") == "update")
                            & (F.col("data")["refund_status"] == REFUND_REQUEST_DONE))
        rp = rp.select(F.col("change_offset").alias("payment_offset"), "ts",
                       *typed_fields(F.col("data"), {"id": "id", "order_id": "id", "sku_id": "id",
                                            "callback_time": "time"}),
                       F.col("data")["payment_type"].alias("payment_type_code"),
                       typed_field(F.col("data"), "total_amount", "money").alias("refund_amount"))
        ori = ori.select(F.col("change_offset").alias("refund_offset"),
                         F.col("ts").alias("_r_ts"),
                         typed_field(F.col("data"), "order_id", "id").alias("_r_order"),
                         typed_field(F.col("data"), "sku_id", "id").alias("_r_sku"),
                         typed_field(F.col("data"), "refund_num", "int").alias("refund_num"))
        orders = (self._orders_moved_to(ORDER_REFUNDED)
                  .withColumnRenamed("order_change_offset", "order_offset"))
        j1 = time_bounded_join(rp, orders, rp["order_id"] == orders["_o_order"], rp["ts"],
                               orders["_o_ts"], REFUND_JOIN_SECONDS)
        j2 = time_bounded_join(j1, ori, (j1["order_id"] == ori["_r_order"])
                               & (j1["sku_id"] == ori["_r_sku"]),
                               j1["ts"], ori["_r_ts"], REFUND_JOIN_SECONDS)
        named = dictionary_lookup(j2, self.names, "payment_type_code", "payment_type_name")
        return named.select(
            "id", F.col("_o_user").alias("user_id"), "order_id", "sku_id", "province_id",
            "payment_type_code", "payment_type_name",
            day_of_time("callback_time").alias("date_id"), "callback_time", "refund_num",
            "refund_amount", "ts", seconds_to_time("_o_ts").alias("row_op_ts"),
            "payment_offset", "order_offset", "refund_offset")

    # ------------------------------------------------------------ coupons and interactions

    @cached_property
    def coupon_claims(self) -> DataFrame:
        return (self.table("coupon_use", ["insert"])
                .select("change_offset",
                        *typed_fields(F.col("data"), {"id": "id", "coupon_id": "id", "user_id": "id",
                                             "get_time": "time"}), "ts")
                .select("change_offset", "id", "coupon_id", "user_id", "get_time",
                        day_of_time("get_time").alias("date_id"), "ts"))

    @cached_property
    def coupon_orders(self) -> DataFrame:
        cond = status_transition("coupon_status", COUPON_USED, from_=COUPON_CLAIMED)
        return (self.table("coupon_use").where(cond)
                .select("change_offset",
                        *typed_fields(F.col("data"), {"id": "id", "coupon_id": "id", "user_id": "id",
                                             "order_id": "id"}),
                        typed_field(F.col("data"), "using_time", "time").alias("order_time"), "ts")
                .select("change_offset", "id", "coupon_id", "user_id", "order_id",
                        "order_time", day_of_time("order_time").alias("date_id"), "ts"))

    @cached_property
    def coupon_payments(self) -> DataFrame:
        return (self.table("coupon_use", ["update"])
                .where(F.col("data")["used_time"].isNotNull())
                .select("change_offset",
                        *typed_fields(F.col("data"), {"id": "id", "coupon_id": "id", "user_id": "id",
                                             "order_id": "id"}),
                        typed_field(F.col("data"), "used_time", "time").alias("payment_time"), "ts")
                .select("change_offset", "id", "coupon_id", "user_id", "order_id",
                        "payment_time", day_of_time("payment_time").alias("date_id"), "ts"))

    @cached_property
    def favorite_adds(self) -> DataFrame:
        fav = self.table("favor_info").where(
            (F.col("type") == "insert")
            | ((F.col("type") == "update") & (F.col("data")["is_cancel"] == "0")))
        return (fav.select("change_offset",
                           *typed_fields(F.col("data"), {"id": "id", "user_id": "id", "sku_id": "id",
                                                "create_time": "time"}), "ts")
                .select("change_offset", "id", "user_id", "sku_id", "create_time",
                        day_of_time("create_time").alias("date_id"), "ts"))

    @cached_property
    def comments(self) -> DataFrame:
        c = (self.table("comment_info", ["insert"])
             .select("change_offset",
                     *typed_fields(F.col("data"), {"id": "id", "user_id": "id", "sku_id": "id",
                                          "order_id": "id", "create_time": "time"}),
                     F.col("data")["appraise"].alias("appraise_code"), "ts"))
        named = dictionary_lookup(c, self.names, "appraise_code", "appraise_name")
        return named.select("change_offset", "id", "user_id", "sku_id", "order_id",
                            "create_time", day_of_time("create_time").alias("date_id"),
                            "appraise_code", "appraise_name", "ts")

    @cached_property
    def registrations(self) -> DataFrame:
        return (self.table("user_info", ["insert"])
                .select("change_offset",
                        typed_field(F.col("data"), "id", "id").alias("user_id"),
                        typed_field(F.col("data"), "create_time", "time").alias("create_time"), "ts")
                .select("change_offset", "user_id", "create_time",
                        day_of_time("create_time").alias("date_id"), "ts"))


def shop_changes(spark: SparkSession, root: str) -> ShopChanges:
    """Facts for a job that reads one source table."""
    return ShopChanges(read_table(spark, root, CHANGE_FEED),
                       read_table(spark, root, CODE_DICTIONARY))


# Source tables of the order-wide join.
ORDER_TABLES = ("order_detail", "order_detail_activity", "order_detail_coupon", "order_info")
REFUND_TABLES = ("order_info", "order_refund_info", "refund_payment")


def landed_changes(spark: SparkSession, root: str, *tables: str) -> ShopChanges:
    """Facts for a job that joins several source ``tables`` (all, if none is named): the feed is
    parsed and de-duplicated once and landed by table."""
    records = changes.whole_records(read_table(spark, root, CHANGE_FEED)).where(
        F.col("database") == changes.SHOP_DATABASE)
    if tables:
        records = records.where(F.col("table_name").isin(*tables))
    return ShopChanges(None, read_table(spark, root, CODE_DICTIONARY),
                       typed=landed(records, "changes", ("table_name",)))


# ---------------------------------------------------------------- jobs

def change_feed_typed(spark: SparkSession, root: str) -> DataFrame:
    """The raw change feed as distinct typed records of every database."""
    return changes.change_records(read_table(spark, root, CHANGE_FEED))


def dirty_change_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined change-feed lines with their text."""
    return changes.dirty_change_lines(read_table(spark, root, CHANGE_FEED))


def cart_add_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cart additions with the added quantity and source-type name."""
    return shop_changes(spark, root).cart_adds


def order_wide_detail(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to every insert and update of their order."""
    return landed_changes(spark, root, *ORDER_TABLES).order_wide


def order_placed_detail(spark: SparkSession, root: str) -> DataFrame:
    """Placed order lines."""
    return landed_changes(spark, root, *ORDER_TABLES).placed


def order_cancel_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled order lines."""
    return landed_changes(spark, root, *ORDER_TABLES).cancelled


def payment_success_detail(spark: SparkSession, root: str) -> DataFrame:
    """Paid order lines, one per line."""
    return landed_changes(spark, root, *ORDER_TABLES, "payment_info").paid_lines


def refund_request_detail(spark: SparkSession, root: str) -> DataFrame:
    """Refund requests joined to the order change that requested the refund."""
    return landed_changes(spark, root, "order_info", "order_refund_info").refund_requests


def refund_payment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Refund payments joined to the refunded order and the request, without status filters."""
    return landed_changes(spark, root, *REFUND_TABLES).refund_payments(strict=False)


def refund_payment_detail_strict(spark: SparkSession, root: str) -> DataFrame:
    """Successful refund payments of completed refund requests only."""
    return landed_changes(spark, root, *REFUND_TABLES).refund_payments(strict=True)


def coupon_claim_detail(spark: SparkSession, root: str) -> DataFrame:
    """Coupons claimed by users."""
    return shop_changes(spark, root).coupon_claims


def coupon_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Coupons applied to an order."""
    return shop_changes(spark, root).coupon_orders


def coupon_payment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Coupons whose order was paid."""
    return shop_changes(spark, root).coupon_payments


def favorite_add_detail(spark: SparkSession, root: str) -> DataFrame:
    """Products added to favourites."""
    return shop_changes(spark, root).favorite_adds


def comment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Product reviews with the rating name."""
    return shop_changes(spark, root).comments


def registration_detail(spark: SparkSession, root: str) -> DataFrame:
    """New user registrations."""
    return shop_changes(spark, root).registrations


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every order status change with the status before and after."""
    return shop_changes(spark, root).status_transitions


def order_line_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order line."""
    return landed_changes(spark, root, *ORDER_TABLES).latest_lines
