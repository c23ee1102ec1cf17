"""A small synthetic extract of edge-case and malformed rows that a loader is most likely to mishandle."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay import BASE_TABLES

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)
JAN_1 = 2450815
SATURDAY = 2450817
SUNDAY = 2450818
FEB_1 = 2450846
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(7, 2)


def _make_sale_line(day="2450815", item="1", ticket="1", quantity="1", money="1.00"):
    return "|".join([day, "0", item, *[""] * 6, ticket, quantity, *[money] * 12, ""])


def _make_return_line(day="2450815", money="1.00"):
    return "|".join([day, *["7"] * 17, *[money] * 9, ""])


def _make_address_line(street, offset="-5.00"):
    return f"1|AD1|007|{street}|Road||Town|County|QA|00740|Land|{offset}|flat|"


BASE_FILES = {
    ("store_sales", "a.dat"): [
        _make_sale_line(),
        _make_sale_line(),
        "",
        " \t ",
        _make_sale_line(day=""),
        _make_sale_line(day="-3"),
        _make_sale_line(day="+0002450815", quantity="+12"),
        _make_sale_line(day=str(LONG_MAX), item=str(LONG_MAX), ticket=str(LONG_MAX)),
        _make_sale_line(
            day=str(LONG_MAX),
            item=str(LONG_MAX),
            ticket=str(LONG_MIN),
            quantity="-2147483648",
        ),
        _make_sale_line(
            day="0", ticket=str(LONG_MAX + 1), quantity="2147483648", money=""
        ),
        _make_sale_line(
            day=" 12", item="12 ", ticket="3.5", quantity="12x", money=" 1.00"
        ),
        _make_sale_line(day='"2450815"', item='""', ticket='"1|2"', money='"2.50"'),
        *[
            _make_sale_line(money=money)
            for money in (
                "1.005",
                "-1.005",
                "1.500",
                "99999.995",
                "99999.994",
                "-0.001",
                "7",
            )
        ],
        *[
            _make_sale_line(money=money)
            for money in ("100000.00", "+000001.10", "$4.50", "-", "NULL")
        ],
        "|".join(BASE_TABLES["store_sales"].schema.names) + "|",
        _make_sale_line()[:-1],
        _make_sale_line() + " ",
        _make_sale_line() + "|",
        _make_sale_line() + '""',
        _make_sale_line() + "|" * 30_000,
        "2450816",
        "|",
        "#2450816|1|",
    ],
    ("store_sales", "only blanks.dat"): ["", "  "],
    ("catalog_returns", "a.dat"): [
        *[
            _make_return_line(money=money)
            for money in ("1.005", "123456.78", "n/a", "", "-0.10", "3")
        ],
        _make_return_line(day=""),
    ],
    ("inventory", "at the limit.dat"): ["1|1|1|1|"] * 19 + ["1|1|"],
    ("inventory", "über/the limit%.dat"): ["2|1|1|-1|"] * 18 + ["2|1|1|x|"],
    ("customer_address", "a.dat"): [
        *[
            _make_address_line(street)
            for street in (
                '"a|b"',
                r'"say \"hi\""',
                " padded ",
                "  ",
                "📦é",
                "NULL",
                r"a\b",
            )
        ],
        _make_address_line('"' + "long|" * 20_000 + '"'),
        _make_address_line("x", offset="999.995"),
        '2|"only|two"|',
    ],
    ("reason", "a.dat"): ["1|R1|Did not fit|"],
    ("income_band", "empty.dat"): [""],
    ("unknown table", "a.dat"): ["1|2|3|"],
    ("STORE_SALES", "a.dat"): [_make_sale_line()],
}

EARLY = datetime(1998, 2, 10, 11, 59, 59, 999999)
LATE = datetime(1998, 2, 10, 12)
REFRESH_FILES = {
    ("s_inventory", "b.dat", 1, LATE): [
        "W1|I1|1998-01-01|1|",
        "W1|I2|1998-01-03|2|",
        "W1|I2|1998-01-03|3|",
    ],
    ("s_inventory", "a.dat", 2, EARLY): [
        "W1|I1|1998-01-01|4|",
        "w1|I1|1998-01-01|5|",
        "W1|I1 |1998-01-01|6|",
    ],
    ("s_inventory", "é.dat", 2, EARLY): [
        "W1|I1|1998-01-01|x|",
        "W1|I1|1998-1-1|7|",
        "W1|I1|1998-02-30|8|",
        "W1|",
    ],
    ("s_purchase", "a.dat", 1, EARLY): [
        "1|S|C|1998-01-01|10|1|1||",
        "20|S|C|1998-01-01|20|1|1||",
        "21|S|C|1998-02-30||1|1||",
        "|S|C|1998-01-01|20|1|1||",
    ],
    ("s_purchase", "b.dat", 2, LATE): ["20|S|C|1998-02-01|30|1|1|corrected|"],
    ("s_purchase", "blank.dat", 2, LATE): [" "],
    ("s_purchase_lineitem", "a.dat", 1, LATE): [
        "1|1|I1|P|1|1.00|0.00||",
        "1|2|I3|P|1|1.00|0.00||",
        "20|1|I1|P|2|1.50|0.00||",
        "20|1|I1|P|3|1.50|0.00||",
        "20|2|I1|P|2147483647|99999.99|||",
        "20||I1|P|1|1.00|0.00||",
        "20|3|I2|P|1|1.00|0.00||",
        "20|3|unknown|P|1|1.00|0.00||",
        "21|1|I2|P||1.00|0.00||",
        "22|1|I2|P|1|1.00|0.00||",
    ],
    ("s_unknown", "a.dat", 1, EARLY): ["1|"],
}

ADDRESS_FILES = {
    ("mixed.dat",): [
        _make_address_line("Côte 📦").encode(),
        _make_address_line("Côte").encode("latin-1"),
        _make_address_line('"é|é\ufffd"').encode(),
        "3|é|é".encode()[:-1],
        b"4|\xed\xa0\x80|\xc0\xaf|\x80|",
        b"",
        b" ",
    ],
    ("a/b=c %20.dat",): [b"5|\xa0|"],
}

CATALOG_PAGE_FILES = {
    ("a.csv",): [
        "",
        "  ",
        "h,h",
        '1,a,1,1, x ,1,1,"a, \\"b\\" | c",t',
        "2,b",
        "",
        "h,h",
        "3,c,x,1,d,1.5,1,,t,extra",
    ],
    ("header only.csv",): ["H"],
    ("10",): ["9,looks,like,data", "4,é|📦,,,,,,,", ","],
}

WEB_SALES_FILES = {
    ("b.json",): [
        '{"ws_sold_date_sk":2450815,"ws_quantity":1,"ws_sales_price":1.005,"ws_net_paid":-1.005,"ws_promo_sk":null}',
        '{"ws_quantity":"2","ws_item_sk":9223372036854775807,"ws_sales_price":99999.995,"ws_net_paid":7}',
        '{"ws_quantity":2.0,"ws_ship":{"zip":"00740","mode":null},"ws_coupon_codes":[],"ws_is_gift":false}',
        '{"ws_quantity":2147483648,"ws_coupon_codes":["b","a"],"ws_gift_note":" it\'s \\"\\u00e9\\"\\n"}',
        ' { "ws_gift_note" : "" , "odd name.1" : 1e2 } ',
        '{"ws_item_sk":1,"ws_ship":{"mode":"po',
        '{"ws_item_sk":1,"ws_ship":{"mode":oops},"ws_quantity":1}',
        '{"ws_item_sk":1}{"ws_item_sk":2}',
        '{"glued":1} and more',
        '{"ws_item_sk":1}}',
        "{'ws_item_sk':1}",
        "upload interrupted",
        "",
        "\t",
    ],
    ("a.json",): ['{"ws_quantity":3,"ws_order_number":""}', '{"ws_order_number":5}'],
}


def _make_report(
    *timings,
    app="a - b - orc",
    instances="2",
    cores="4",
    gpu=None,
    end="1998-04-05 02:30:00.000001",
):
    settings = {
        "spark.executor.resource.gpu.amount": gpu,
        "spark.app.name": app,
        "spark.executor.instances": instances,
        "spark.executor.cores": cores,
    }
    return "\n".join(
        [
            f"Load Test Finished at: {end}",
            *[f"Time to convert '{table}' was {seconds}" for table, seconds in timings],
            "Spark configuration follows:",
            *[
                f"('{name}', '{value}')"
                for name, value in settings.items()
                if value is not None
            ],
        ]
    )


REPORTS = {
    "copy b": _make_report(("t", "8s"), ("t", "9s"), ("it's", "1.5s"), ("cut", "1.")),
    "copy a": _make_report(("t", "8s"), ("t", "9s"), ("it's", "1.5s"), ("cut", "1.")),
    "even count": _make_report(("t", "11s"), end="1998-04-05 02:30:00")
    + "\n('spark.executor.cores', '99')",
    "larger": _make_report(
        ("t", "5s"),
        ("collinear", "2s"),
        instances="8",
        gpu="0.0",
        end="1998-02-30 00:00:00",
    ),
    "gpu": _make_report(("t", "2s"), ("it's", "0s"), ("collinear", "1s"), gpu="0.25"),
    "no format": _make_report(
        ("t", "1.25s"), app="plain", instances="2000000000", gpu="1", end="1998-04-05"
    ),
    "no cores": _make_report(("t", "3s"), instances="2.0", gpu="many"),
    "zero cores": _make_report(("t", "3s"), instances="0"),
    "cut setting": _make_report(("t", "4s"))[:-2],
    "no heading": "Time to convert 't' was 1s\nSpark configuration follows: soon",
    "empty": "",
}

DESCRIPTIONS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'a|b "c" \\',
    "line\nbreak\r\n\r\ttab",
    "%N %25 %Z",
    "\ufeff📦\0",
    "#",
]


def _make_sale(day, ticket, item, paid):
    amount = None if paid is None else Decimal(paid)
    return (day, None, item, ticket % 2 or None, *[None] * 5, ticket, 1, *[amount] * 12)


SALES = [
    _make_sale(JAN_1, 1, 2, "1.00"),
    _make_sale(JAN_1, 1, 2, "1.00"),
    _make_sale(SATURDAY, 1, 2, "2.00"),
    _make_sale(SATURDAY, 2, 3, "-0.50"),
    _make_sale(SATURDAY, 2, 404, "0.00"),
    _make_sale(SUNDAY, 3, 1, None),
    _make_sale(SUNDAY, 3, 1, None),
    _make_sale(None, 4, 1, "99999.99"),
    _make_sale(0, 5, 1, "5.00"),
    _make_sale(7, 6, 1, "6.00"),
    _make_sale(LONG_MAX, LONG_MAX, LONG_MAX, "-99999.99"),
    _make_sale(LONG_MAX, LONG_MAX - 1, LONG_MIN, "1.00"),
]

# The second update's timestamp falls in that year's North American daylight saving time gap.
UPDATES = [
    (5, 1, datetime(1998, 2, 3, 0, 59, 59, 999999), *_make_sale(FEB_1, 1, 2, None)),
    (4, 7, datetime(1998, 4, 5, 2, 30), *_make_sale(JAN_1, 1, 2, "4.00")),
    (6, 2, datetime(1998, 2, 3, 1), *_make_sale(None, 5, 1, "5.00")),
    (6, 2, datetime(1998, 2, 3, 1), *_make_sale(None, 5, 1, "5.00")),
    (1, 1, datetime(1969, 12, 31, 23, 10), *_make_sale(8, 9, 1, "1.00")),
    (7, 7, datetime(1998, 2, 3, 1, 10), *_make_sale(FEB_1, 9, 1, "2.00")),
    (8, 3, datetime(1998, 2, 3, 1, 50), *_make_sale(7, 6, 1, "6.00")),
]


def write_edge_case_extract(output_dir):
    def write_table(name, columns, rows):
        schema = pa.schema(columns)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    def write_lines_table(name, file_columns, files, line_column=("line", TEXT)):
        rows = [
            (*file_key, line_no, line)
            for file_key, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
        write_table(
            name, [*file_columns, ("line_no", LONG), line_column], reversed(rows)
        )

    table_column = ("table_name", TEXT)
    file_column = ("file_name", TEXT)
    write_lines_table("raw_base_lines", [table_column, file_column], BASE_FILES)
    write_lines_table(
        "raw_refresh_lines",
        [table_column, file_column, ("batch_no", INT), ("arrived_at", TIME)],
        REFRESH_FILES,
    )
    write_lines_table(
        "raw_address_bytes", [file_column], ADDRESS_FILES, ("line_bytes", pa.binary())
    )
    write_lines_table("raw_catalog_page_csv", [file_column], CATALOG_PAGE_FILES)
    write_lines_table("raw_web_sales_json", [file_column], WEB_SALES_FILES)

    sale_columns = to_arrow_schema(BASE_TABLES["store_sales"].schema)
    write_table("store_sales", sale_columns, SALES)
    change_columns = [("change_seq", LONG), ("batch_no", INT), ("changed_at", TIME)]
    write_table("store_sales_updates", [*change_columns, *sale_columns], UPDATES)
    write_table(
        "inventory",
        to_arrow_schema(BASE_TABLES["inventory"].schema),
        [
            (JAN_1, 2, 1, 5),
            (JAN_1, 2, 1, None),
            (JAN_1, 1, 1, -3),
            (-1, 404, 9, 2**31 - 1),
            (-1, 404, 9, 2**31 - 1),
        ],
    )
    write_table(
        "item",
        {
            "i_item_sk": LONG,
            "i_item_id": TEXT,
            "i_rec_start_date": pa.date32(),
            "i_rec_end_date": pa.date32(),
        }
        | {"i_item_desc": TEXT, "i_current_price": MONEY, "i_wholesale_cost": MONEY}
        | {"i_brand": TEXT, "i_category": TEXT, "i_product_name": TEXT},
        [
            (
                key,
                f"I{max(key - 1, 1)}",
                date(1, 1, 1),
                None,
                text,
                Decimal("-0.50"),
                None,
                None,
                text,
                text,
            )
            for key, text in enumerate(DESCRIPTIONS, 1)
        ],
    )
    dates_by_key = {
        key: date(1998, 1, 1) + timedelta(key - JAN_1)
        for key in range(JAN_1 - 5, FEB_1 + 1)
    }
    write_table(
        "date_dim",
        {
            "d_date_sk": LONG,
            "d_date": pa.date32(),
            "d_year": INT,
            "d_moy": INT,
            "d_dom": INT,
            "d_day_name": TEXT,
        },
        [
            (key, day, day.year, day.month, day.day, f"{day:%A}")
            for key, day in dates_by_key.items()
        ],
    )
    write_table(
        "warehouse_dim",
        {"w_warehouse_sk": LONG, "w_warehouse_id": TEXT, "w_warehouse_name": TEXT}
        | {"w_warehouse_sq_ft": INT, "w_gmt_offset": pa.decimal128(5, 2)},
        [(1, "W1", None, None, None)],
    )
    write_table(
        "load_reports",
        {"report_key": TEXT, "uploaded_at": TIME, "report_text": TEXT},
        [(key, LATE, text) for key, text in REPORTS.items()],
    )
    write_table(
        "events",
        {
            "event_id": LONG,
            "ts": TIME,
            "user_id": LONG,
            "event_type": TEXT,
            "value": pa.float64(),
            "props": TEXT,
        },
        [
            (
                1,
                datetime(2024, 3, 10, 2, 30, 0, 1),
                LONG_MAX,
                "",
                0.1 + 0.2,
                '{"k": "\\""}',
            ),
            (
                1,
                datetime(1500, 12, 31, 23, 59, 59, 999999),
                None,
                " ",
                float("nan"),
                "null",
            ),
            (2, None, None, None, float("-inf"), None),
        ],
    )
    write_table(
        "embeddings",
        {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
        [
            (1, None, None),
            (2, [], 0),
            (3, [None, 0.1, 3.4028235e38, float("nan"), float("inf")], -1),
        ],
    )
    date_ranges = [
        "0001-01-01|1998-01-01|",
        "1998-02-01|1998-01-02|",
        "1998-01-02||",
        "1998-1-2|1998-02-01|",
        "",
    ]
    date_ranges += ["1998-01-02|1998-02-30|", " 1998-01-02|1998-02-01|"]
    write_table(
        "raw_delete_lines",
        {"table_name": TEXT, "file_name": TEXT, "line_no": LONG, "line": TEXT},
        [
            ("delete", "a.dat", line_no, line)
            for line_no, line in enumerate(date_ranges, 1)
        ],
    )
