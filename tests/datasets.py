"""A small dataset of edge cases: nulls, ties, duplicates, boundary values and malformed strings.

All rows are synthetic, and the malformed lines and corrupt files are intentional.
"""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmill.queries.dataset import TABLES, table_path
from tests.support import at, make_feed_line

APRIL = at("2025-04-02T02:00")
MAY = at("2025-05-01T00:00")

EDGE_CASE_DATES = [
    *(
        "2024-02-29",
        "2025-02-29",
        "2/30/2015",
        "3/1/2015",
        "03/01/2015",
        "13/1/2015",
        "2024",
    ),
    *(
        "2025-4-1",
        "4/1/25",
        "2025-04-01 10:15",
        "2025-04-01T",
        "2025-04-01\r",
        "\t2025-04-01",
    ),
    *(" 2025-04-03 ", "0000-01-01", "1969-12-31", "٢٠٢٥-٠٤-٠١", "+2025-04-01", ""),
]
EDGE_CASE_INTEGERS = [
    *(
        "+7",
        "007",
        "0",
        "-4",
        "1.5",
        "1e2",
        "abc",
        "10000",
        "10001",
        "2147483647",
        "2147483648",
    ),
    *(" 5 ", "5\r", "5\u00a0", "５", "+", ""),
]
EDGE_CASE_AMOUNTS = [
    *(
        "1.005",
        "-1.005",
        "-0.004",
        "0",
        "99999999.994",
        "99999999.995",
        "123456789",
        ".5",
        "5.",
    ),
    *("1e2", "NaN", "+3.1", "4.20\r", ""),
]


def _make_bronze_lines() -> list[tuple]:
    edge_cases = [
        *(make_feed_line(f"d{n}", text) for n, text in enumerate(EDGE_CASE_DATES)),
        *(
            make_feed_line(f"s{n}", ship_date=text)
            for n, text in enumerate(EDGE_CASE_DATES)
        ),
        *(
            make_feed_line(f"u{n}", units=text)
            for n, text in enumerate(EDGE_CASE_INTEGERS)
        ),
        *(
            make_feed_line(f"p{n}", price=text)
            for n, text in enumerate(EDGE_CASE_AMOUNTS)
        ),
        *(
            make_feed_line(f"c{n}", cost=text)
            for n, text in enumerate(EDGE_CASE_AMOUNTS)
        ),
        make_feed_line("big", units="2147483647", price="99999999.99"),
        make_feed_line("free", "2019-05-05", price="0"),
        make_feed_line("unpriced", "2018-05-05", price="x"),
        make_feed_line("quoted", country='"Aland, Isles"'),
        make_feed_line("extra") + ",more,fields",
        make_feed_line("short").rsplit(",", 2)[0],
        make_feed_line(" padded ", region=" North ", channel="shop"),
        make_feed_line("   ", "never"),
        make_feed_line("\t"),
        make_feed_line("semi").replace(",", ";"),
        "",
        None,
    ]
    return [
        *(
            ("a/odd.csv", APRIL, line_no, line)
            for line_no, line in enumerate(edge_cases, 1)
        ),
        ("a/1.csv", APRIL, 1, make_feed_line("kept", units="1")),
        ("a/2.csv", MAY, 1, make_feed_line("kept", units="0")),
        ("a/1.csv", APRIL, 2, make_feed_line("backdated", "2025-04-20")),
        ("a/2.csv", MAY, 2, make_feed_line("backdated", "2025-03-31")),
        ("a/1.csv", APRIL, 3, make_feed_line("twice", "2025-04-02")),
        ("a/2.csv", MAY, 3, make_feed_line("twice", "2025-04-25")),
        ("b/\uffff.csv", MAY, 9, make_feed_line("tie", units="1")),
        ("b/\U0001f600.csv", MAY, 1, make_feed_line("tie", units="2")),
        ("b/\U0001f600.csv", MAY, 1, make_feed_line("tie", units="3")),
        *[("b/same.csv", MAY, 1, make_feed_line("stored-twice", "2025-04-30"))] * 3,
        *[("b/same.csv", MAY, 2, 'it\'s "broken"')] * 2,
        (None, None, None, make_feed_line("nulls", units="1")),
        (None, None, None, make_feed_line("nulls", units="2")),
        (None, None, None, None),
        (
            "no-folder.csv",
            at("2025-05-03T23:59:59"),
            1,
            make_feed_line("stored", "2025-03-01"),
        ),
        ("/rooted.csv", MAY, 1, make_feed_line("rooted", "2025-02-28")),
        ("junk/1.csv", at("2025-05-04T00:00"), 1, "nothing useful"),
    ]


def _make_silver_orders() -> list[tuple]:
    def make_order(
        order_id, order_date="2024-11-05", file="a/old.csv", **overrides
    ) -> tuple:
        row = {
            "order_id": order_id,
            "order_date": order_date and date.fromisoformat(order_date),
            "ship_date": None,
            "country": "Velmoria",
            "region": "North",
            "item": "Lamp Oil",
            "channel": "Counter",
            "branch": "Quay",
            "category": "Bulk",
            "units": 2,
            "price": Decimal("10.00"),
            "cost": Decimal("6.00"),
        }
        return (*(row | overrides).values(), file, at("2025-04-01T02:00"))

    max_amount = Decimal("99999999.99")
    nulls = dict.fromkeys(
        ["country", "region", "item", "channel", "branch", "category"]
    )
    return [
        make_order(
            "stored", "2024-10-15", "clean/1.csv", units=10_000, price=max_amount
        ),
        make_order(
            "edge", "2025-01-15", "clean/1.csv", ship_date=date(2025, 1, 15), units=1
        ),
        make_order("outside", "2025-01-16", None, country="Ilmmoria", price=Decimal(0)),
        make_order("stored-twice", file="a/one.csv"),
        make_order("stored-twice", file="b/other.csv", units=3),
        *[make_order("repeated", "2023-01-01")] * 2,
        *[
            make_order(
                None, None, "undated/1.csv", units=None, price=None, cost=None, **nulls
            )
        ]
        * 2,
        make_order("", "2024-12-31", country=" Velmoria", units=10_001),
        make_order("Unknown", country="Unknown", units=0),
        make_order(
            "negative",
            country="velmoria",
            units=-1,
            price=Decimal(-1),
            cost=Decimal(-1),
        ),
        make_order("overflow", units=2_147_483_647, price=max_amount, cost=max_amount),
        make_order(
            "early", ship_date=date(2024, 11, 4), item="Rope", country="Velmoria\u00a0"
        ),
        make_order("unpriced", "2020-02-29", country="", price=None),
        make_order("ancient", "1960-01-01", "museum/1.csv"),
    ]


def _make_extract_lines() -> list[tuple]:
    valid_fields = "1,4,2,1,7/11/2015,100000000,7/20/2015,237,126.28,69.45".split(",")

    def make_line(**overrides: str) -> str:
        fields = {f"f{position}": text for position, text in enumerate(valid_fields, 1)}
        return ",".join((fields | overrides).values())

    lines = [
        "Region,Country,Item Type,Sales Channel,Order Date,Order ID,Ship Date,Units,Price,Cost",
        *[make_line()] * 2,
        *(make_line(f5=text, f6=str(n)) for n, text in enumerate(EDGE_CASE_DATES)),
        *(
            make_line(f8=text, f6=str(100 + n))
            for n, text in enumerate(EDGE_CASE_INTEGERS)
        ),
        *(
            make_line(f10=text, f6=str(200 + n))
            for n, text in enumerate(EDGE_CASE_AMOUNTS)
        ),
        *(
            make_line(f1=text)
            for text in ("45", "6", "68", "-1", "#1", '"1"', "\\", "\0", "\ufeff1")
        ),
        make_line(f6="+0100000000", f2="99", f8="2147483647", f9="99999999.99"),
        make_line(f6="9223372036854775807"),
        make_line(f6="-9223372036854775808"),
        make_line(f6="9223372036854775808"),
        make_line(f3="1".rjust(50)),
        make_line(f2="x", f4="1".rjust(51)),
        make_line(f3="\U0001f600" * 50),
        make_line(f3="1\n"),
        make_line() + ",",
        ",,,,,,,,,",
        "",
    ]
    files = [
        "all/a.csv",
        "all/b.csv",
        "r1/a.csv",
        "r3/a.csv",
        "r5/a.csv",
        "r6/a.csv",
        "r10/a.csv",
    ]
    return [
        *(
            (file, line_no, text)
            for file in files
            for line_no, text in enumerate(lines, 1)
        ),
        ("r2/headless.csv", 7, make_line(f6="7")),
        ("r4/only-first.csv", 1, make_line(f6="8")),
    ]


def _make_bucket_objects() -> list[tuple]:
    def make_csv(*order_ids: str, day: str = "2025-06-20", end: str = "\n") -> bytes:
        return "".join(
            make_feed_line(order_id, day) + end for order_id in order_ids
        ).encode()

    old = at("2025-06-23T23:59:59.999999")
    cutoff = at("2025-06-24")
    new = at("2025-06-30")
    bronze_key = "bronze/sales/2025/06/22/{}_20250622_020000.csv".format
    return [
        ("source/a/first.csv", old, make_csv("1", "2", "1")),
        ("source/a/damaged.csv", old, make_csv("3", end="\r\n")),
        ("source/a/sales.csv", cutoff, make_csv("1", "4", day="2025-06-25", end="\r")),
        (
            "source/b/deep/er/sales.csv",
            new,
            b"\xef\xbb\xbf" + make_csv("4", "5", day="2025-06-26"),
        ),
        ("source/b/late.csv", new, make_csv("2", "6") + b"\n\nno final line end"),
        ("source/b/_hidden.csv", new, make_csv("7", day="2025-06-27")),
        ("source/b/.csv", new, make_csv("8", day="2025-06-27")),
        ("source/b/odd: [name] 100%.csv", new, make_csv("9", day="2025-06-27")),
        ("source/b/empty.csv", new, b""),
        ("source/b/only-mark.csv", new, b"\xef\xbb\xbf"),
        ("source/b/latin.csv", new, make_csv("10", day="2025-06-28") + b"\xe9\n"),
        ("source/b/two.dots.gz", new, bytes(range(256))),
        ("source/b/UPPER.CSV", at("2025-07-02"), make_csv("11", day="2025-06-29")),
        ("source/no-feed", new, b"x"),
        ("source/c/taken.csv", new, b"new"),
        ("sources/other.csv", new, b"ignored"),
        (bronze_key("first"), old, make_csv("1", "2", "1")),
        (
            "bronze/sales/2025/06/23/first_20250623_020000.csv",
            old,
            make_csv("1", "2", "1"),
        ),
        (bronze_key("damaged"), old, make_csv("3", end="\r\n")[:-5]),
        (
            bronze_key("_orphan"),
            old,
            b"\xef\xbb\xbf\xef\xbb\xbfa\r\rb\xe2\x80\xa8c\x0bd\n\r\n",
        ),
        (bronze_key("binary"), old, b"\xff"),
        ("bronze/sales/2025/07/01/taken_20250701_020000.csv", old, b"old"),
        ("bronze/sales/notes.csv", old, b"\n"),
    ]


def _make_task_runs() -> list[tuple]:
    def make_run(run_id, task, status, start, seconds, records=None, feed="a") -> tuple:
        started = start and at(start)
        finished = (
            None if seconds is None else (started or APRIL) + timedelta(seconds=seconds)
        )
        return (
            run_id,
            feed,
            task,
            status,
            started,
            finished,
            "first\nsecond line",
            records,
        )

    runs = [
        make_run("n1", "run_gold", "success", "2025-04-02T01:59:59.999999", 10, 100),
        make_run("n2", "run_gold", "success", "2025-04-02T02:00", 20, 200),
        *[make_run("n3", "run_gold", "success", "2025-06-01T02:00", 30.000001, 400)]
        * 2,
        make_run("n4", "run_gold", "success", "2025-06-01T02:00", 30),
        make_run("n5", "run_gold", "success", "2025-06-25T00:00", 0, 0),
        make_run("n6", "run_gold", "success", "2025-07-01T02:00", 900, 5, feed="b"),
        make_run("n7", "run_gold", "success", "2025-06-10", -5, 1),
        make_run("n7", "test_gold", "SUCCESS", "2025-06-10", 5),
        *[make_run("n8", "constant", "success", "2025-05-10", 5, 7)] * 2,
        *(make_run("n9", "untested", "success", f"2025-05-1{n}", n, n) for n in (1, 2)),
        *(
            make_run("n10", "run_silver", "failed", f"2025-06-11T02:0{n}", 1)
            for n in (0, 1, 2, 2)
        ),
        *(
            make_run("n11", "run_silver", "failed", f"2025-06-12T02:0{n}", 1)
            for n in range(5)
        ),
        make_run("n11", "run_silver", "success", "2025-06-12T03:00", 1),
        make_run("n12", "run_silver", "running", "2025-08-01", None),
        make_run("n13", "run_silver", None, None, None),
        make_run("n13", None, "failed", None, -1),
        make_run(None, "run_silver", "failed", None, 0),
    ]
    return [(f"id-{index}", *row) for index, row in enumerate(runs)]


def _make_order_lines() -> list[tuple]:
    def make_line(
        order_id, line_no, keys, day, sales, delta="0", purchase_order=None
    ) -> tuple:
        order_date = date.fromisoformat(day)
        amount = Decimal(sales)
        dates = (
            order_date,
            order_date + timedelta(days=12),
            order_date - timedelta(days=1),
        )
        revenue = (amount, amount + Decimal(delta), 0.1, 0.25)
        costs = (Decimal(3), Decimal(3) - Decimal(delta))
        charges = (amount, Decimal(1), Decimal("0.5"))
        key_fields = (order_id, line_no, *keys, 1, 100)
        return (
            *key_fields,
            *dates,
            1,
            1,
            *revenue,
            *costs,
            *charges,
            None,
            purchase_order,
        )

    return [
        make_line("A", 1, (1, 1, 1), "2024-06-30", "130000", delta="0.01"),
        make_line(
            "A",
            2,
            (2, 2, 2),
            "2024-07-01",
            "130000.0001",
            delta="0.0099",
            purchase_order="",
        ),
        make_line("a", 1, (3, 3, 1), "2024-01-31", "50", purchase_order="PO"),
        make_line("B", 1, (4, 4, 99), "2021-03-01", "50"),
        make_line("B", 2, (99, 3, 2), "2021-03-01", "7"),
        make_line("B", 3, (1, 99, 1), "2019-12-31", "0"),
        make_line("C", 1, (99, 99, 99), "2017-01-01", "1"),
        make_line("D", 1, (1, 2, 1), "2027-12-25", "-5"),
    ]


def _make_customer(key: int, first_name, email, education, income=None) -> tuple:
    person = (key, f"C{key}", first_name, "Lark", email, date(1980, 2, key), "S", None)
    return (
        *person,
        income and Decimal(income),
        0,
        education,
        education,
        "1",
        None,
        "",
        "1 Way",
    )


def _make_product(key: int, name: str, product_line: str | None) -> tuple:
    return (key, "P", name, name, name, "Red", product_line, Decimal(1), None, None)


EDGE_CASE_DATASET = {
    "bronze_lines": _make_bronze_lines(),
    "silver_orders": _make_silver_orders(),
    "extract_lines": _make_extract_lines(),
    "bucket_objects": _make_bucket_objects(),
    "task_runs": _make_task_runs(),
    "web_order_lines": _make_order_lines(),
    "master_members": [
        *[("country", 1, "Velmoria")] * 2,
        ("country", 4, "Ilmmoria "),
        ("country", 5, "Unknown"),
        ("country", 6, None),
        ("country", 7, ""),
        ("country", None, "Aland"),
        ("country", None, None),
        ("country", -1, "velmoria"),
        ("product", 10, "Lamp Oil"),
        ("product", 2, "Lamp Oil"),
        ("product", 3, "Rope"),
        ("product", 3, "Cord"),
        ("region", 1, "North"),
        ("region", -1, "Unknown"),
        ("channel", -7, "Counter"),
        ("channel", 1, "Shop"),
        ("branch", 1, ' The "Quay", east\\west\r\nupstairs\n'),
        ("branch", 2, "x" * 51),
        ("branch", 3, "  "),
        ("Category", 1, "Bulk"),
    ],
    "check_results": [
        ("ids", "PASS", None, None, at("2025-06-01T02:00")),
        ("ids", "pass", 0, None, at("2025-06-01T01:59:59")),
        *[("ids", "Fail", 3, "{}", at("2025-07-01T02:00"))] * 2,
        ("ids", "pass ", 1, None, at("2025-07-01T00:00")),
        (None, None, None, None, at("2025-06-30T23:59:59")),
        ("ids", "fail", 1, None, None),
    ],
    "file_deliveries": [
        (
            "source/a/1.csv",
            APRIL,
            f"{make_feed_line('1')}\n{make_feed_line('2')}".encode(),
        ),
        *[("source/a/1.csv", MAY, f"{make_feed_line('1', units='9')}\r\njunk".encode())]
        * 2,
        ("source/a/2.csv", APRIL, b"\xff"),
        ("source/a/2.csv", MAY, make_feed_line("1", units="0").encode()),
        ("source/a/3.CSV", MAY, make_feed_line("3").encode()),
    ],
    "row_count_snapshots": [
        (at("2025-06-01T23:59:59"), None, "gold", "fact", 2**63 - 1),
        (at("2025-06-02T00:00"), None, "gold", "fact", 5),
        *[
            (at("2025-06-02T01:00"), None, "gold", "fact", count)
            for count in (99, 100, 100, -1)
        ],
        *[
            (at(f"2025-06-1{n}"), None, "gold", "fact", c)
            for n, c in enumerate([90, 80, 0, 1])
        ],
        (at("2025-06-20"), None, "gold", "fact", None),
        (None, "a", "gold", "fact", 1),
        (MAY, "a", "Gold", None, 1),
    ],
    "master_revisions": [
        ("country", 7, "Velmoria "),
        ("country", None, "Aland"),
        ("X", 1, "x"),
    ],
    "web_order_reasons": [
        ("A", 1, 1),
        ("A", 1, 2),
        ("a", 1, 1),
        ("a", 2, 1),
        ("B", 2, 3),
    ],
    "web_customers": [
        _make_customer(1, "Ana", "shared@example.test", "School", "0"),
        _make_customer(2, None, "shared@example.test", None, "10000.5"),
        _make_customer(3, "", None, "College"),
        _make_customer(4, "ana", None, "College"),
        _make_customer(5, "Idle", "idle@example.test", "School"),
    ],
    "web_products": [
        _make_product(1, "Vélo", "Road"),
        _make_product(2, "Vélo", None),
        _make_product(3, "", None),
        _make_product(4, "Zebra", "Road"),
        _make_product(5, "Unsold", "Road"),
    ],
    "web_territories": [
        (1, "East", "Velmoria", "Isles"),
        (2, "West", "Elsewhere", None),
    ],
}


def write_dataset(data_dir: Path, table_rows: dict[str, list[tuple]]) -> str:
    """Write every dataset table as Parquet. Tables missing from `table_rows` are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in table_rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)
