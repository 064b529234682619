"""Small input tables covering edge cases: nulls, duplicates, ties, boundary values and malformed files.

All data is synthetic, and the corruption is deliberate. Values are sampled from small
pools, so collisions that are rare in real data occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from lakewright import schemas
from lakewright.plans.warehouse.config import SHOP_TABLES
from tests.support import make_arrow_table

CODES = [
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "ÉÉÉ",
    "aaa",
    "AAA ",
    "",
    "ZZZ",
]
MOVEMENT_TYPES = [
    "CREATED",
    "QUOTED",
    "QUOTED",
    "quoted",
    "SYNC",
    "CONFIRMED",
    "CONFIRMED",
    "REJECTED",
    "EXPIRED",
    "",
]
TEXTS = [
    "plain",
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "crlf\r\ninside",
    "Ünï 😀",
    "\\N",
]
REGIONS = ["ca", "ca", "gb", "us", "us", "us", "US", "ca ", "", "de"]
EDGE_CASE_EXPORT_VALUES = [
    " 1",
    "1.0",
    "t",
    "2024-02-30",
    "2024-01-01 24:00:00",
    "9" * 20,
    "+5",
    "TRUE",
    "2024",
]
EDGE_CASE_SHOP_VALUES = [
    "",
    " 1",
    "four",
    "13/1/2024",
    "2023-02-29",
    "99999999.995",
    "2147483648",
    "1e3",
    ".5",
]
COMMENT_COUNTS = [
    "12",
    " 12\t",
    "\n+7\r",
    "-0",
    "1,204",
    "3.5K",
    "1.0",
    "",
    "9" * 20,
    "\x0112",
]


class RowGenerator(random.Random):
    """Generates random rows for each input table."""

    def maybe(self, values):
        return None if self.random() < 0.07 else self.choice(values)

    def moment(self) -> datetime:
        """Return a timestamp near a cutoff, year end or DST transition, offset to hit interval boundaries."""
        base_times = [
            "2024-03-10 02:00",
            "2024-03-31 01:30",
            "2024-07-01",
            "2024-07-01 07:00",
            "2024-10-01",
            "2024-12-31",
        ]
        offsets = [
            0,
            0,
            -0.000001,
            0.25,
            899,
            900,
            1800,
            1800.000001,
            3600,
            5400,
            86_400,
            86_400.5,
        ]
        return datetime.fromisoformat(self.choice(base_times)) + timedelta(
            seconds=self.choice(offsets)
        )

    def day(self) -> date:
        base_dates = [
            "2022-12-28",
            "2023-01-31",
            "2023-12-28",
            "2024-01-31",
            "2024-02-27",
            "2024-09-28",
            "2024-12-28",
        ]
        return date.fromisoformat(self.choice(base_dates)) + timedelta(
            self.randrange(7)
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def request_id(self):
        return self.maybe([7] * 20 + list(range(-1, 40)) + [2**40])

    def booking_requests(self) -> list:
        return self.with_copies(
            [
                (
                    self.request_id() if self.random() < 0.3 else self.maybe(range(60)),
                    self.maybe(
                        [
                            "P1",
                            "P1",
                            "P2",
                            "",
                            "123456",
                            "1234567",
                            "😀😀😀😀😀😀",
                            "P1     ",
                        ]
                    ),
                    self.maybe(["WEB", "AGENCY", "web", ""]),
                    self.maybe(CODES),
                    self.maybe(CODES),
                    self.maybe([self.day()]),
                    self.maybe([0, 0, 1, 12, 30, 30, -1, 2**31 - 1]),
                    self.maybe(["", "k1", *[f"K{i}" for i in range(70)]]),
                    self.maybe([*MOVEMENT_TYPES, "CONFIRMED", "PENDING"]),
                    self.maybe([self.moment()]),
                    self.maybe(
                        [self.moment().replace(microsecond=0, second=0, minute=0)]
                    ),
                )
                for _ in range(160)
            ]
        )

    def booking_movements(self) -> list:
        return self.with_copies(
            [
                (
                    self.maybe(range(2**33, 2**33 + 12)),
                    self.request_id(),
                    self.maybe([self.moment()]),
                    self.maybe(MOVEMENT_TYPES),
                    self.maybe(TEXTS),
                    self.maybe([True, True, False]),
                )
                for _ in range(500)
            ]
        )

    def airports(self) -> list:
        rows = [
            (code, "ICAO", f"{code} Field", "Xland", "n/a", "1,5", None, "")
            for code in CODES[:8]
        ]
        extra_rows = [
            tuple(
                self.maybe(pool) for pool in [CODES[:11], *[["", "Yland", "Zland"]] * 7]
            )
            for _ in range(8)
        ]
        return rows + extra_rows

    def shop_sales(self) -> list:
        return [
            (
                f"S{i}",
                self.maybe([self.day()]),
                self.maybe([self.day()]),
                self.maybe([1] * 8 + list(range(20)) + [2**40]),
                self.maybe([1] * 15 + list(range(30)) + [2**40]),
                self.maybe([1, 1, 2, 3, 99]),
                self.maybe([1, 2]),
                self.maybe([1, 1, 1, 2, 3, 0, -1, -40, 2**31 - 1]),
            )
            for i in range(400)
        ]

    def shop_customers(self) -> list:
        incomes = [
            "$45,000",
            " $ 25,000 ",
            "24999",
            "",
            "lots",
            "1234567890",
            "-5",
            "٣٠٠٠٠",
            "$0",
        ]
        return [
            dict(
                customerkey=key,
                firstname=self.maybe(TEXTS),
                birthdate=self.maybe([date(1969, 12, 31), date(1970, 1, 1)]),
                gender="F  ",
                annualincome=self.maybe(incomes),
                occupation=self.maybe(["Clerk", "clerk", ""]),
            )
            for key in range(3, 35)
        ] + [dict(customerkey=1), dict(customerkey=2, gender="M  ")]

    def shop_products(self) -> list:
        amounts = list(
            map(Decimal, ["0.00", "1.01", "1.01", "5.00", "-2.35", "99999999.99"])
        )
        return [
            dict(
                productkey=key,
                productsubcategorykey=self.maybe([1, 2, 3, 99]),
                productname=self.maybe(TEXTS),
                productcost=self.maybe(amounts),
                productprice=self.maybe(amounts),
            )
            for key in range(1, 18)
        ]

    def shop_subcategories(self) -> list:
        return [(1, "", 1), (2, "Tents", None), (3, None, 2), (4, "Tents", 2)]

    def shop_territories(self) -> list:
        return [
            (1, "North", "Xland", "Inner"),
            (2, "North", None, "Inner"),
            (3, None, None, None),
            (4, "Idle", "", ""),
        ]

    def load_ledger(self) -> list:
        names = [
            "sales_0.csv",
            "SALES_1.CSV",
            "Customers_2.csv",
            " sales_3.csv",
            "sales.csv",
            "a.csv_b.csv",
            "",
        ]
        rows = [
            (
                self.maybe(names),
                self.maybe(["sales", "SALES", "a"]),
                self.maybe([self.moment()]),
            )
            for _ in range(9)
        ]
        return self.with_copies(rows)

    def inbox_files(self) -> list:
        files = {}
        for feed, rows in [
            ("booking_request", self.booking_requests()),
            ("booking_movement", self.booking_movements()),
            ("airport", self.airports()),
        ]:
            columns = schemas.TABLES[f"{feed}s"].names
            for part, name in enumerate(
                [f"{feed} é+%20.csv", f"_{feed}[1].csv", f".{feed}_10:00.csv"]
            ):
                files[name] = (
                    feed,
                    0,
                    self.file(columns, map(self.export_line, rows[part::3])),
                )
            files[f"{feed}_none.txt"] = (feed, 0, "")

        for table in SHOP_TABLES:
            for i in range(22 if table.name == "sales" else 9):
                name = self.choice([str.lower, str.title, str.upper])(
                    f"{table.name}_{i}"
                )
                day = self.randrange(3)
                records = [
                    self.shop_record(table, day) for _ in range(self.randrange(5))
                ]
                files[f"{name}.csv"] = (
                    "shop",
                    day,
                    self.file(table.columns.names, records),
                )
                if self.random() < 0.3:
                    duplicate_name = name.swapcase() + self.choice(
                        [".csv", ".csv", ".CSV", ".csv.tmp", "b.csv"]
                    )
                    files[duplicate_name] = ("shop", 2, files[f"{name}.csv"][2])
        for name in (
            "Sales_empty.csv",
            "sales_EMPTY.csv",
            "returns_1.csv",
            "sales_products_1.csv",
            "Sales.csv.csv",
        ):
            files[name] = ("shop", self.randrange(3), "")
        edge_case_names = [
            "_territories_2.csv",
            "territories_10:00.csv",
            "territories_a/b.csv",
        ]
        for key, name in enumerate(
            [*edge_case_names, f"territories_{'é' * 200}.csv"], 900
        ):
            files[name] = ("shop", 0, f"header\n{key},a,b,c\r")
        start = datetime(2025, 1, 1)
        return [
            (
                name,
                feed,
                start + timedelta(day, seconds=self.choice([0, 0, 1, 86_399])),
                content,
            )
            for name, (feed, day, content) in files.items()
        ]

    def file(self, columns: list[str], records) -> str:
        quoted_columns = [f' "{name.upper()}"' for name in columns]
        header = self.choice(
            [columns] * 3
            + [columns[::-1], columns[:-1], [*columns, ""], quoted_columns]
        )
        lines = [",".join(header), *records]
        text = self.choice(["", "", "\r\n\n"]) + "".join(
            line + self.choice(["\n", "\r\n", "\n\n"]) for line in lines
        )
        return self.choice([text, text.rstrip("\r\n")])

    def export_line(self, row: tuple) -> str:
        def format_field(value) -> str:
            if (
                value is not None
                and not isinstance(value, str)
                and self.random() < 0.05
            ):
                return self.choice(EDGE_CASE_EXPORT_VALUES)
            if isinstance(value, datetime):
                return value.isoformat(self.choice(" T"), "seconds")
            text = "" if value is None else str(value).replace("\n", " ")
            if set(text) & set(',"') or self.random() < 0.2:
                return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
            return text

        fields = list(map(format_field, row))
        return ",".join(
            self.choice(
                [fields] * 12
                + [fields[:2], fields[:-1], [*fields, "x"], [*fields, ""], ["  "]]
            )
        )

    def shop_record(self, table, day: int) -> str:
        """Generate a CSV record. After day 0, it may have a duplicate key, a missing reference or malformed fields."""

        def generate_field(column) -> str | None:
            data_type = column.dataType.simpleString()
            if column.name in table.key:
                may_conflict = day and self.random() < 0.5
                key = (
                    self.maybe([2, *range(100, 110)])
                    if may_conflict
                    else self.randrange(1000, 10**9)
                )
                if key is None:
                    return None
                return (
                    f"S{key}"
                    if data_type == "string"
                    else self.choice(["", "0", "+"]) + str(key)
                )
            if column.name in table.references:
                return self.maybe(
                    ["1", "2", "003"] * 4 + (["100", "101", "102"] if day else [])
                )
            if day and data_type != "string" and self.random() < 0.02:
                return self.choice(EDGE_CASE_SHOP_VALUES)
            values_by_type = {
                "date": ["2024-02-29", "1/2/1990", "01/02/1990", "12/31/2024"],
                "char(3)": ["M", "", "abc", "😀"],
                "decimal(10,2)": ["1.005", "1.01", "-2.345", "+5", "99999999.994"],
                "string": (
                    TEXTS
                    if table.file_format == "quoted"
                    else ["plain", "", '"q"', " é "]
                ),
            }
            return self.maybe(values_by_type.get(data_type, ["1", "-2", "007"]))

        def format_field(text: str | None) -> str:
            if table.file_format == "plain":
                return "\\N" if text is None else text
            if text is None or (
                text and not set(text) & set(',"\n') and self.random() < 0.8
            ):
                return text or ""
            return '"' + text.replace('"', '""') + '"'

        fields = [format_field(generate_field(column)) for column in table.columns]
        malformed = [fields[:-1], [*fields, ""], [*fields[:-1], '"cut']] if day else []
        return ",".join(self.choice([fields] * 50 + malformed))

    def video_statistics(self) -> list:
        def generate_row() -> dict:
            day = self.choice(
                [date(2024, 2, 27), date(2024, 4, 28), date(2024, 5, 12)]
            ) + timedelta(self.randrange(5))
            invalid_dates = ["24.30.02", "24.1.3", "2024-03-01", " 24.01.03", ""]
            publish_times = [
                "2024-02-25T23:59:59.999Z",
                "2024-03-10T02:30:00.000Z",
                "2024-05-20T00:00:00.000Z",
            ]
            tags = [
                'a|"B"|" b "',
                "[none]",
                '"[NONE]"|c',
                "",
                "||",
                'É|é|"x y"|x  y',
                'q"uo"te|a|a',
            ]
            lag_hours = self.choice([30, 30, 30, 30, 5, 54, 71.9999, 72, 200])
            return dict(
                video_id=self.maybe(
                    ["hot"] * 6 + ["", "V1", *[f"v{i}" for i in range(10)]]
                ),
                trending_date=self.maybe(
                    [day.strftime("%y.%d.%m")] * 40 + invalid_dates
                ),
                title=self.maybe(TEXTS),
                channel_title=self.maybe(["One", "one", "One ", *map(str, range(25))]),
                category_id=self.maybe([1, 2, 7, -3, 99]),
                publish_time=self.maybe(
                    [
                        *publish_times,
                        "2024-02-30T01:00:00.000Z",
                        "2024-01-01T01:00:00Z",
                        "",
                        "",
                    ]
                ),
                tags=self.maybe(tags),
                **{
                    metric: self.maybe([0, -5, 10, 10, 250, 999, 2**35])
                    for metric in ("views", "likes", "dislikes")
                },
                comment_count=self.maybe(COMMENT_COUNTS),
                comments_disabled=self.maybe([True, False]),
                description=self.maybe(TEXTS),
                region=self.maybe(REGIONS),
                ingested_at=datetime.combine(day, datetime.min.time())
                + timedelta(hours=lag_hours),
            )

        return self.with_copies([generate_row() for _ in range(500)])

    def video_files(self) -> list:
        def generate_record() -> str:
            quoted_texts = [
                '"' + text.replace('"', '""') + '"'
                for text in [*TEXTS, "lone\rreturn", "a\n\nb,c"]
            ]
            values = [
                *quoted_texts,
                "",
                "bare",
                " 7",
                "+7",
                '"12"',
                "9" * 20,
                "n/a",
                "TRUE",
                "false",
                "no",
            ]
            fields = self.choices(values, k=16)
            malformed = [fields[:-1], [*fields, ""], [" "], [*fields[:-1], '5" stray']]
            return ",".join(self.choice([fields] * 20 + malformed))

        names = [
            "list.csv",
            "_hidden.csv",
            ".dot",
            "a b [1].CSV",
            "10:00.csv",
            "é%20+.txt",
            "in/folder.csv",
        ]
        timestamps = ["2024-02-29 23:59:59", "2024-03-01", "2024-04-30", "2024-05-01"]
        files = [
            (
                name + suffix,
                self.choice(REGIONS),
                self.file(
                    ["header"], [generate_record() for _ in range(self.randrange(20))]
                ),
            )
            for name in names
            for suffix in ("", "2", "3")
        ]
        files.append(("none.csv", "us", ""))
        return [
            (name, region, datetime.fromisoformat(self.choice(timestamps)), text)
            for name, region, text in files
        ]

    def category_documents(self) -> list:
        def sample_fields(**field_values) -> dict:
            return {
                name: self.maybe(values)
                for name, values in field_values.items()
                if self.random() < 0.9
            }

        def generate_item() -> dict:
            titles = ["Music", "Music", "music", 'É"\n', "", 5]
            snippet = sample_fields(
                channelId=["c"], title=titles, assignable=[True, False, "true", 1]
            )
            ids = ["1", "1", "2", 2, "07", "-3", "x"]
            return sample_fields(
                kind=["k"],
                etag=['"e"'],
                id=ids,
                snippet=[snippet] * 9 + ["text"],
                extra=[[1]],
            )

        def generate_body() -> str:
            items = [generate_item() for _ in range(self.randrange(6))]
            valid = json.dumps(
                {"kind": "list", "items": items}, indent=self.choice([None, 1])
            )
            malformed = ["", valid[:-3], valid + "}", valid + valid, "null", "[]"]
            malformed += ['{"error": {}}', '{"items": {}}', '{"items": [{}, 1]}']
            return self.choice(
                [valid] * 25
                + [
                    *malformed,
                    '{"items": [null]}',
                    f"[{valid}]",
                    valid.replace('"', "'"),
                ]
            )

        keys = ["a/CA_x.json", "a+b%2Fus_x.json", "c%C3%A9/Gb_y_z.json", "US_x.json"]
        keys += ["x%2By/us", "a/_x.json", "a/d%20e=_.json"]
        versions = {
            (self.choice(keys), self.moment()): generate_body() for _ in range(110)
        }
        return self.with_copies(
            [(*version, text) for version, text in versions.items()]
        )


def write_tables(data_dir: Path, seed: int | None) -> str:
    """Write all input tables to ``data_dir`` as Parquet. The tables are empty if ``seed`` is None."""
    generator = RowGenerator(seed)
    for name, schema in schemas.TABLES.items():
        rows = [] if seed is None else getattr(generator, name)()
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
