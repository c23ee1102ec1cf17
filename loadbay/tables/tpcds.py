"""Base and refresh staging table definitions for the retail warehouse in the public TPC-DS specification.

Delimited files map fields by position, so columns are listed in file order. Each column is named
``<table prefix>_<name>``, and column groups shared by several tables are defined once.
Surrogate keys and order numbers are 64-bit integers, as required by the largest scale factors.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadbay.tables.spec import TableSet, TableSpec

# The date key that each fact table is partitioned by.
DATE_KEYS = {
    "catalog_returns": "cr_returned_date_sk",
    "catalog_sales": "cs_sold_date_sk",
    "inventory": "inv_date_sk",
    "store_returns": "sr_returned_date_sk",
    "store_sales": "ss_sold_date_sk",
    "web_returns": "wr_returned_date_sk",
    "web_sales": "ws_sold_date_sk",
}

# Composite primary keys of the fact tables. A dimension's primary key is the surrogate key in its first column.
_FACT_KEYS = {
    "catalog_returns": ("cr_order_number", "cr_item_sk"),
    "catalog_sales": ("cs_order_number", "cs_item_sk"),
    "inventory": ("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
    "store_returns": ("sr_ticket_number", "sr_item_sk"),
    "store_sales": ("ss_ticket_number", "ss_item_sk"),
    "web_returns": ("wr_order_number", "wr_item_sk"),
    "web_sales": ("ws_order_number", "ws_item_sk"),
}

# The dimension table referenced by a foreign key column ending in `_<key name>_sk`.
_DIMENSION_BY_KEY_NAME = {
    "addr": "customer_address",
    "call_center": "call_center",
    "catalog_page": "catalog_page",
    "cdemo": "customer_demographics",
    "customer": "customer",
    "date": "date_dim",
    "hdemo": "household_demographics",
    "income_band": "income_band",
    "item": "item",
    "promo": "promotion",
    "reason": "reason",
    "ship_mode": "ship_mode",
    "store": "store",
    "time": "time_dim",
    "warehouse": "warehouse",
    "web_page": "web_page",
    "web_site": "web_site",
}

_Columns = list[tuple[str, DataType]]


def _typed_columns(data_type: DataType, names: str) -> _Columns:
    return [(name, data_type) for name in names.split()]


_strings = partial(_typed_columns, StringType())
_ints = partial(_typed_columns, IntegerType())
_longs = partial(_typed_columns, LongType())
_dates = partial(_typed_columns, DateType())
_money = partial(_typed_columns, DecimalType(7, 2))
_rates = partial(_typed_columns, DecimalType(5, 2))


def _surrogate_keys(names: str) -> _Columns:
    return [(f"{name}_sk", LongType()) for name in names.split()]


def _dimension_keys(entity: str) -> _Columns:
    """Return a dimension's surrogate key and business key columns."""
    return _surrogate_keys(entity) + _strings(f"{entity}_id")


def _customer_keys(role: str = "") -> _Columns:
    """Return the customer, demographics and address foreign key columns, prefixed with ``role``."""
    return _surrogate_keys(f"{role}customer {role}cdemo {role}hdemo {role}addr")


def _return_amounts(amount_column: str, credit_column: str) -> _Columns:
    return _ints("return_quantity") + _money(
        f"{amount_column} return_tax return_amt_inc_tax fee return_ship_cost refunded_cash reversed_charge {credit_column} net_loss"
    )


def _staged_return_amounts(credit_column: str) -> _Columns:
    return _ints("return_qty") + _money(
        f"return_amt return_tax return_fee return_ship_cost refunded_cash reversed_charge {credit_column}"
    )


def _table(name: str, prefix: str, *groups: _Columns) -> TableSpec:
    schema = StructType(
        [
            StructField(prefix + column, data_type)
            for group in groups
            for column, data_type in group
        ]
    )
    primary_key = _FACT_KEYS.get(name) or tuple(
        column for column in schema.names[:1] if column.endswith("_sk")
    )
    foreign_keys = {
        column: dimension
        for column in schema.names
        for key_name, dimension in _DIMENSION_BY_KEY_NAME.items()
        if column.endswith(f"_{key_name}_sk") and dimension != name
    }
    return TableSpec(name, schema, DATE_KEYS.get(name), primary_key, foreign_keys)


_VALIDITY_DATES = _dates("rec_start_date rec_end_date")
_ADDRESS = [
    *_strings(
        "street_number street_name street_type suite_number city county state zip country"
    ),
    *_rates("gmt_offset"),
]
_MARKET = _ints("mkt_id") + _strings("mkt_class mkt_desc market_manager")
_PRICING = _ints("quantity") + _money(
    "wholesale_cost list_price sales_price ext_discount_amt ext_sales_price ext_wholesale_cost ext_list_price "
    "ext_tax coupon_amt"
)
_SHIPPED_PRICING = _PRICING + _money(
    "ext_ship_cost net_paid net_paid_inc_tax net_paid_inc_ship net_paid_inc_ship_tax net_profit"
)
_STAGED_ORDER = (
    _longs("order_id")
    + _strings("bill_customer_id ship_customer_id order_date")
    + _ints("order_time")
)
_STAGED_LINE = (
    _ints("line_number") + _strings("item_id promotion_id") + _ints("quantity")
)
_STAGED_ORDER_LINE = (
    _longs("order_id")
    + _STAGED_LINE
    + _money("sales_price coupon_amt")
    + _strings("warehouse_id ship_date")
)
_STAGED_ORDER_RETURN = [
    *_longs("order_id"),
    *_ints("line_number"),
    *_strings("item_id return_customer_id refund_customer_id return_date return_time"),
]

_DIMENSIONS = (
    _table(
        "call_center",
        "cc_",
        _dimension_keys("call_center"),
        _VALIDITY_DATES,
        _surrogate_keys("closed_date open_date"),
        _strings("name class"),
        _ints("employees sq_ft"),
        _strings("hours manager"),
        _MARKET,
        _ints("division"),
        _strings("division_name"),
        _ints("company"),
        _strings("company_name"),
        _ADDRESS,
        _rates("tax_percentage"),
    ),
    _table(
        "catalog_page",
        "cp_",
        _dimension_keys("catalog_page"),
        _surrogate_keys("start_date end_date"),
        _strings("department"),
        _ints("catalog_number catalog_page_number"),
        _strings("description type"),
    ),
    _table(
        "customer",
        "c_",
        _dimension_keys("customer"),
        _surrogate_keys(
            "current_cdemo current_hdemo current_addr first_shipto_date first_sales_date"
        ),
        _strings("salutation first_name last_name preferred_cust_flag"),
        _ints("birth_day birth_month birth_year"),
        _strings("birth_country login email_address"),
        _surrogate_keys("last_review_date"),
    ),
    _table(
        "customer_address",
        "ca_",
        _dimension_keys("address"),
        _ADDRESS,
        _strings("location_type"),
    ),
    _table(
        "customer_demographics",
        "cd_",
        _surrogate_keys("demo"),
        _strings("gender marital_status education_status"),
        _ints("purchase_estimate"),
        _strings("credit_rating"),
        _ints("dep_count dep_employed_count dep_college_count"),
    ),
    _table(
        "date_dim",
        "d_",
        _dimension_keys("date"),
        _dates("date"),
        _ints(
            "month_seq week_seq quarter_seq year dow moy dom qoy fy_year fy_quarter_seq fy_week_seq"
        ),
        _strings("day_name quarter_name holiday weekend following_holiday"),
        _ints("first_dom last_dom same_day_ly same_day_lq"),
        _strings("current_day current_week current_month current_quarter current_year"),
    ),
    _table(
        "dbgen_version",
        "dv_",
        _strings("version"),
        _dates("create_date"),
        _strings("create_time cmdline_args"),
    ),
    _table(
        "household_demographics",
        "hd_",
        _surrogate_keys("demo income_band"),
        _strings("buy_potential"),
        _ints("dep_count vehicle_count"),
    ),
    _table(
        "income_band",
        "ib_",
        _surrogate_keys("income_band"),
        _ints("lower_bound upper_bound"),
    ),
    _table(
        "item",
        "i_",
        _dimension_keys("item"),
        _VALIDITY_DATES,
        _strings("item_desc"),
        _money("current_price wholesale_cost"),
        _ints("brand_id"),
        _strings("brand"),
        _ints("class_id"),
        _strings("class"),
        _ints("category_id"),
        _strings("category"),
        _ints("manufact_id"),
        _strings("manufact size formulation color units container"),
        _ints("manager_id"),
        _strings("product_name"),
    ),
    _table(
        "promotion",
        "p_",
        _dimension_keys("promo"),
        _surrogate_keys("start_date end_date item"),
        _typed_columns(DecimalType(15, 2), "cost"),
        _ints("response_target"),
        _strings(
            "promo_name channel_dmail channel_email channel_catalog channel_tv channel_radio channel_press"
        ),
        _strings("channel_event channel_demo channel_details purpose discount_active"),
    ),
    _table("reason", "r_", _dimension_keys("reason"), _strings("reason_desc")),
    _table(
        "ship_mode",
        "sm_",
        _dimension_keys("ship_mode"),
        _strings("type code carrier contract"),
    ),
    _table(
        "store",
        "s_",
        _dimension_keys("store"),
        _VALIDITY_DATES,
        _surrogate_keys("closed_date"),
        _strings("store_name"),
        _ints("number_employees floor_space"),
        _strings("hours manager"),
        _ints("market_id"),
        _strings("geography_class market_desc market_manager"),
        _ints("division_id"),
        _strings("division_name"),
        _ints("company_id"),
        _strings("company_name"),
        _ADDRESS,
        _rates("tax_precentage"),
    ),
    _table(
        "time_dim",
        "t_",
        _dimension_keys("time"),
        _ints("time hour minute second"),
        _strings("am_pm shift sub_shift meal_time"),
    ),
    _table(
        "warehouse",
        "w_",
        _dimension_keys("warehouse"),
        _strings("warehouse_name"),
        _ints("warehouse_sq_ft"),
        _ADDRESS,
    ),
    _table(
        "web_page",
        "wp_",
        _dimension_keys("web_page"),
        _VALIDITY_DATES,
        _surrogate_keys("creation_date access_date"),
        _strings("autogen_flag"),
        _surrogate_keys("customer"),
        _strings("url type"),
        _ints("char_count link_count image_count max_ad_count"),
    ),
    _table(
        "web_site",
        "web_",
        _dimension_keys("site"),
        _VALIDITY_DATES,
        _strings("name"),
        _surrogate_keys("open_date close_date"),
        _strings("class manager"),
        _MARKET,
        _ints("company_id"),
        _strings("company_name"),
        _ADDRESS,
        _rates("tax_percentage"),
    ),
)

_FACTS = (
    _table(
        "catalog_returns",
        "cr_",
        _surrogate_keys("returned_date returned_time item"),
        _customer_keys("refunded_"),
        _customer_keys("returning_"),
        _surrogate_keys("call_center catalog_page ship_mode warehouse reason"),
        _longs("order_number"),
        _return_amounts("return_amount", "store_credit"),
    ),
    _table(
        "catalog_sales",
        "cs_",
        _surrogate_keys("sold_date sold_time ship_date"),
        _customer_keys("bill_"),
        _customer_keys("ship_"),
        _surrogate_keys("call_center catalog_page ship_mode warehouse item promo"),
        _longs("order_number"),
        _SHIPPED_PRICING,
    ),
    _table(
        "inventory",
        "inv_",
        _surrogate_keys("date item warehouse"),
        _ints("quantity_on_hand"),
    ),
    _table(
        "store_returns",
        "sr_",
        _surrogate_keys("returned_date return_time item"),
        _customer_keys(),
        _surrogate_keys("store reason"),
        _longs("ticket_number"),
        _return_amounts("return_amt", "store_credit"),
    ),
    _table(
        "store_sales",
        "ss_",
        _surrogate_keys("sold_date sold_time item"),
        _customer_keys(),
        _surrogate_keys("store promo"),
        _longs("ticket_number"),
        _PRICING,
        _money("net_paid net_paid_inc_tax net_profit"),
    ),
    _table(
        "web_returns",
        "wr_",
        _surrogate_keys("returned_date returned_time item"),
        _customer_keys("refunded_"),
        _customer_keys("returning_"),
        _surrogate_keys("web_page reason"),
        _longs("order_number"),
        _return_amounts("return_amt", "account_credit"),
    ),
    _table(
        "web_sales",
        "ws_",
        _surrogate_keys("sold_date sold_time ship_date item"),
        _customer_keys("bill_"),
        _customer_keys("ship_"),
        _surrogate_keys("web_page web_site ship_mode warehouse promo"),
        _longs("order_number"),
        _SHIPPED_PRICING,
    ),
)

_STAGING = (
    _table(
        "s_catalog_order",
        "cord_",
        _STAGED_ORDER,
        _strings("ship_mode_id call_center_id order_comments"),
    ),
    _table(
        "s_catalog_order_lineitem",
        "clin_",
        _STAGED_ORDER_LINE,
        _ints("catalog_number catalog_page_number"),
        _money("ship_cost"),
    ),
    _table(
        "s_catalog_returns",
        "cret_",
        _strings("call_center_id"),
        _STAGED_ORDER_RETURN,
        _staged_return_amounts("merchant_credit"),
        _strings("reason_id shipmode_id catalog_page_id warehouse_id"),
    ),
    _table(
        "s_inventory",
        "invn_",
        _strings("warehouse_id item_id date"),
        _ints("qty_on_hand"),
    ),
    _table(
        "s_purchase",
        "purc_",
        _longs("purchase_id"),
        _strings("store_id customer_id purchase_date"),
        _ints("purchase_time register_id clerk_id"),
        _strings("comment"),
    ),
    _table(
        "s_purchase_lineitem",
        "plin_",
        _longs("purchase_id"),
        _STAGED_LINE,
        _money("sale_price coupon_amt"),
        _strings("comment"),
    ),
    _table(
        "s_store_returns",
        "sret_",
        _strings("store_id purchase_id"),
        _ints("line_number"),
        _strings("item_id customer_id return_date return_time"),
        _longs("ticket_number"),
        _staged_return_amounts("store_credit"),
        _strings("reason_id"),
    ),
    _table(
        "s_web_order",
        "word_",
        _STAGED_ORDER,
        _strings("ship_mode_id web_site_id order_comments"),
    ),
    _table(
        "s_web_order_lineitem",
        "wlin_",
        _STAGED_ORDER_LINE,
        _money("ship_cost"),
        _strings("web_page_id"),
    ),
    _table(
        "s_web_returns",
        "wret_",
        _strings("web_page_id"),
        _STAGED_ORDER_RETURN,
        _staged_return_amounts("account_credit"),
        _strings("reason_id"),
    ),
    _table("delete", "", _strings("date1 date2")),
    _table("inventory_delete", "", _strings("date1 date2")),
)

BASE_TABLES = TableSet("base", _DIMENSIONS + _FACTS)
REFRESH_TABLES = TableSet("refresh", _STAGING)
