"""Helpers for building test input tables, including a small edge-case version of each table.

All rows are synthetic, including the malformed requests and log lines.
"""

import json
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.parallelism import MIN_TASK_ROWS_KEY, SMALL_TABLE_BYTES_KEY
from tablewright.sources import schemas

SCHEMAS = {
    "shop_orders": schemas.SHOP_ORDERS,
    "shop_customers": schemas.SHOP_CUSTOMERS,
    "shop_products": schemas.SHOP_PRODUCTS,
    "price_history": schemas.PRICE_HISTORY,
    "employees": schemas.EMPLOYEES,
    "credit_applications": schemas.APPLICATIONS,
    "api_requests": schemas.API_REQUESTS,
    "raw_lines": schemas.RAW_LINES,
    "tracking_events": schemas.TRACKING_EVENTS,
    "model_outputs": schemas.MODEL_OUTPUTS,
    "image_pairs": schemas.IMAGE_PAIRS,
    "reviews": schemas.REVIEWS,
    "embeddings": schemas.EMBEDDINGS,
}

NAN, INF = math.nan, math.inf
NULL_AND_NON_FINITE_VALUES = (None, NAN, INF, -INF)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded\t",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "o'neil élan-vital 3d",
    "VIP may Churn",
    "N/A",
    "\\N",
    "日本 😀",
    "#first",
)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_large_tables(spark: SparkSession):
    """Return a context in which all tables count as large and 20 rows of one key fill a task."""
    return settings(spark, {SMALL_TABLE_BYTES_KEY: "0", MIN_TASK_ROWS_KEY: "20"})


def _to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | dict], part: str = ""
) -> str:
    """Write an input table as one Parquet file, or add the file `part` to a multi-file table."""
    path = data_dir / f"{table_name}.parquet"
    if part:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)
    return str(data_dir)


class _EdgeCaseGenerator(random.Random):
    """Generate random edge-case rows for each table, respecting only its key constraints."""

    def pick(self, *values):
        return self.choice(values)

    def number(self, low: float, high: float, digits: int = 2) -> float | None:
        is_invalid = self.random() < 0.15
        return (
            self.choice(NULL_AND_NON_FINITE_VALUES)
            if is_invalid
            else round(self.uniform(low, high), digits)
        )

    def whole(self, low: int, high: int) -> int | None:
        return None if self.random() < 0.1 else self.randint(low, high)

    def key(self, max_id: int) -> int:
        """Return a skewed random ID: about a third of calls return the hot key 1."""
        return 1 if self.random() < 1 / 3 else self.randint(-1, max_id)

    def day(self) -> date | None:
        random_date = date(2021, 12, 1) + timedelta(self.randrange(1200))
        return self.pick(None, date(2025, 1, 1), date(2024, 2, 29), *[random_date] * 12)

    def moment(self, days: int = 366) -> datetime:
        offset = timedelta(self.randrange(days), hours=self.pick(0, 2, 23))
        return datetime(2024, 1, 1, 0, 0, 0, self.pick(0, 0, 123456)) + offset

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=20) + [rows[3]] * 60

    def shop_orders(self) -> list:
        def make_order(order_id: int) -> tuple:
            foreign_keys = [
                None if self.random() < 0.05 else self.key(max_id)
                for max_id in (70, 25)
            ]
            measures = (self.whole(-1, 9), self.number(0, 0.3), self.whole(-1, 9))
            return order_id, *foreign_keys, self.day(), *measures, self.moment()

        return self.with_copies([make_order(order_id) for order_id in range(300)])

    def shop_customers(self) -> list:
        emails = (
            "user07@a.b",
            "a@@b",
            "x@",
            "none",
            f"user{10**20}@z",
            "User1@q.r@s",
            None,
            "",
        )
        return [
            (
                customer_id,
                self.choice(EDGE_CASE_TEXTS),
                self.choice(emails),
                self.pick("US", "DE", "de", "Total", "", None),
                self.pick("Home", "home ", "", None),
                self.day(),
                self.pick(0, 25, 35, 50, 100, 101, -4, None, 44),
                self.pick(0.0, self.number(0, 9e4), self.number(0, 9e4)),
                self.pick(299.0, 579.0, 851.0, self.number(250, 900, 0)),
                self.pick("PhD", "Master", "High School", "phd", None),
                self.pick("Aa", "aa", "Éa", " Aa", "", "😀", "￮", None),
                self.pick("Y", "N", "", None),
                self.choice(EDGE_CASE_TEXTS),
                self.pick(0, 0, 1, 1, None),
            )
            for customer_id in range(60)
        ]

    def shop_products(self) -> list:
        def make_entries() -> list | None:
            entries = [
                (self.pick("a", "b", "A", None), self.whole(-2, 9)) for _ in range(4)
            ]
            return self.pick(None, [], [None], entries, entries, [None, *entries])

        skus = ("SKU-0042-C", "sku-1-A", "xSKU-7-", "SKU--", "SKU-12", "", None)
        return [
            (
                product_id,
                EDGE_CASE_TEXTS[product_id % len(EDGE_CASE_TEXTS)],
                self.choice(skus),
                self.pick("Toys", "toys", "Unknown", "", None),
                None,
                12.5 if product_id == 1 else self.number(-5, 40),
                20.25 if product_id == 1 else self.number(-5, 60),
                make_entries(),
                make_entries(),
            )
            for product_id in range(22)
        ]

    def price_history(self) -> list:
        def make_quote(quote_id: int, product_id: int) -> tuple:
            price_overrides = {2: 0.1, 3: None, 4: self.pick(0.0, 1.0)}
            return (
                quote_id,
                product_id,
                self.moment(150),
                price_overrides.get(product_id, self.number(5, 9)),
            )

        return [make_quote(quote_id, self.key(5)) for quote_id in range(450)] + [
            make_quote(-1, 99)
        ]

    def employees(self) -> list:
        edge_case_salaries = (
            19_999,
            20_000,
            60_000,
            100_000,
            150_000,
            500_000,
            -5,
            0,
            None,
            2**31 - 1,
        )
        return [
            (
                3 * index - 30,
                self.key(200),
                self.choice(EDGE_CASE_TEXTS),
                self.pick(self.key(220), self.key(220), None),
                (
                    "Solo"
                    if index == 5
                    else self.pick("Eng", "Eng", "eng", "HR", "All", "", None)
                ),
                self.pick("Junior", "Mid", "Senior", "senior", None),
                self.pick("US", "US", "DE", None),
                (
                    self.choice(edge_case_salaries)
                    if self.random() < 0.2
                    else 1000 * self.randint(40, 140)
                ),
                self.whole(0, 900),
                self.pick(
                    self.whole(20, 60), self.whole(20, 60), self.whole(20, 60), 999
                ),
                self.whole(-1, 6),
                self.pick(2.5, 4.0, self.number(1, 5, 1)),
                self.day(),
                self.pick(True, False, None),
            )
            for index in range(240)
        ]

    def credit_applications(self) -> list:
        return [
            (
                application_id,
                self.whole(10, 90),
                self.number(1e3, 4e5),
                self.pick(0.0, *[self.number(10, 3e5)] * 9),
                self.number(-0.2, 1.3),
                self.number(-1, 20, 0),
                self.number(300, 850),
                self.pick(0.1, 0.1, 0.1, None),
                self.choice(NULL_AND_NON_FINITE_VALUES),
                self.pick("North", "South", "East", "Total", "", None),
                self.pick("Online", "online", "Branch", None),
                self.pick("own", "rent", None),
                self.pick("car", "Unknown", None, f"rare {application_id}"),
                self.pick(*"ABCDEa", None),
                self.pick(0, 0, 0, 1, 1, 2, None),
            )
            for application_id in range(200)
        ]

    def _json_object(
        self, valid_fields: dict, invalid_values: Sequence, error_rate: float
    ) -> dict:
        overrides = {
            name: self.choice(invalid_values)
            for name in valid_fields
            if self.random() < error_rate
        }
        fields = valid_fields | overrides
        return {name: value for name, value in fields.items() if value != "absent"}

    def _json_text(self, payload: dict) -> str:
        text = json.dumps(payload)
        malformed = (
            "",
            "[]",
            "null",
            "7",
            text[:-1],
            text + "x",
            f"[{text}]",
            f"{text},{text}",
        )
        return (
            self.choice(malformed)
            if self.random() < 0.15
            else self.pick(text, f" {text} ")
        )

    def api_requests(self) -> list:
        invalid_values = (
            None,
            "absent",
            "n/a",
            "40",
            40.0,
            33.5,
            -1,
            True,
            [1],
            {"age": 3},
            "NaN",
            "west",
        )

        def make_purchase_payload() -> dict:
            record = {
                "age": self.pick(0, 40, 120),
                "income": self.pick(0, 15e4),
                "vip": False,
            }
            return self._json_object(
                record | {"vip": self.pick(True, False)}, invalid_values, 0.1
            )

        def make_request(request_id: int) -> tuple:
            credit_payload = {
                "age": 75,
                "income": "15000",
                "loan_amount": 1e3,
                "credit_utilization": 1,
            }
            credit_payload |= {
                "late_payments_12m": 2.5,
                "region": "West",
                "channel": "Online",
            }
            items = [make_purchase_payload() for _ in range(3)]
            batch = self.pick(
                items, items, [], items[:1] * 200, items[:1] * 201, [5], [None], "x"
            )
            payloads = {
                "/credit/predict": self._json_object(
                    credit_payload, invalid_values, 0.1
                ),
                "/predict": make_purchase_payload(),
                "/predict_batch": {"items": batch},
                "/health": {},
            }
            endpoint = self.choice(list(payloads))
            body = None if self.random() < 0.03 else self._json_text(payloads[endpoint])
            return request_id, self.moment(), endpoint, body

        return self.with_copies([make_request(request_id) for request_id in range(250)])

    def _csv_line(self) -> str:
        dates = (
            "2024-03-09",
            "2024/03/09",
            "09 Mar 2024",
            "09/03/2024",
            "2024-03-10 02:30:00",
        )
        fields = [
            self.pick("U1", " U2 ", "", "N/A", "7"),
            self.pick(
                *dates,
                "2023-02-29",
                "31/04/2024",
                "2024-03-09 25:00:00",
                "soon",
                "",
                "N/A",
            ),
            self.pick("31", " 31 ", "+4", "31.0", "forty", "3000000000", '"8"', ""),
            self.pick(
                "Town",
                '"Town, Upper"',
                '"The ""Old"" Town"',
                '""',
                "N/A",
                "back\\slash",
            ),
            self.pick("12.5", "-3", "5100 ", "12k", "12d", "NaN", "N/A"),
            self.pick("0", "1", "", "yes"),
            "extra",
        ]
        header = "user_id,signup_date,age,city,income,is_paid"
        return self.pick(
            "", header, *[",".join(fields[: self.pick(1, 3, 7, *[6] * 9)])] * 20
        )

    def _log_line(self) -> str:
        timestamp = self.pick(
            "2024-03-10 02:30:00", "2024-11-03 01:59:59", "2024-02-30 10:00:00", "20"
        )
        user = self.pick("ann", "Ann", "zoë_2", "- user=late", "", "名前")
        duration = self.pick("5", "007", "?", "? duration_ms=9", str(10**20))
        response_fields = f"status={self.pick(200, 404, 503, 99)} latency_ms={self.pick(1, 2.5, 40, '-')}"
        return self.pick(
            f"{timestamp} INFO  user={user} action=save duration_ms={duration}",
            f"{timestamp} WARN  [REQ] method={self.pick('GET', 'get')} path=/a {response_fields}",
            self.pick("", "    at frame(line 1)"),
        )

    def raw_lines(self) -> list:
        user = {
            "user_id": "Ué",
            "age": 30,
            "city": 'a "b"',
            "income": 12.5,
            "active": True,
        }
        invalid_values = (
            None,
            "absent",
            "30",
            30.0,
            7,
            2**40,
            "",
            False,
            {"city": "x"},
            [1],
        )
        line_generators = {
            "users_csv": self._csv_line,
            "users_json": lambda: self._json_text(
                self._json_object(user, invalid_values, 0.3)
            ),
            "app_log": self._log_line,
        }
        lines = [
            (feed, f"{feed}_{self.key(3)}", line_generators[feed]())
            for feed in list(line_generators) * 150
        ]
        incomes = [*range(205), 0.5]
        long_file_lines = [
            ("users_csv", "long", f"U1,2024-01-01,1,,{income}") for income in incomes
        ]
        return [
            (line_id, *line) for line_id, line in enumerate(lines + long_file_lines)
        ]

    def tracking_events(self) -> list:
        names_by_kind = {
            "metric": ("accuracy", "auc", "f1_macro", "Accuracy"),
            "param": ("model", "n_estimators", "max_depth", "accuracy"),
            "status": ("status", "state"),
            "tag": ("note",),
            **dict.fromkeys(["register", "stage", "alias"], ("risk", "risk", "Risk")),
        }

        def make_event(event_id: int) -> tuple:
            kind = self.pick(*names_by_kind, "metric", "stage")
            key_fields = (
                self.pick("a", "a", "b|c"),
                f"run{self.key(12)}",
                kind,
                self.choice(names_by_kind[kind]),
            )
            text = self.pick(
                "Production", "Production", "Staging", "production", "é", None
            )
            version = self.whole(1, 6 if kind == "register" else 8)
            value = self.number(0, 1, 1)
            step = self.whole(0, 2)
            return event_id, self.moment(4), *key_fields, text, value, step, version

        return self.with_copies([make_event(event_id) for event_id in range(400)])

    def vector(self, length: int, scale: float = 1.0) -> list | None:
        values = [round(self.gauss(0, 1), 1) * scale for _ in range(length)]
        invalid_vector = [self.choice(NULL_AND_NON_FINITE_VALUES), *values[1:]]
        edge_cases = (
            None,
            [],
            values[1:],
            [0.0] * length,
            [1.0] * length,
            invalid_vector,
        )
        return self.choice(edge_cases) if self.random() < 0.2 else values

    def model_outputs(self) -> list:
        def make_output(output_id: int, model: str) -> tuple:
            label = (
                1 if model == "one_class" else self.pick(0, 0, 1, 1, 9, 10, -1, None)
            )
            score = self.pick(
                0.0, 0.05, 0.3, 0.5, 0.95, 1.0, *[self.number(-0.1, 1.1, 3)] * 14
            )
            logits = self.vector(10, self.pick(1, 1, 1e4))
            return (
                output_id,
                model,
                label,
                score,
                logits,
                self.number(0, 9),
                self.pick(0.1, None),
            )

        models = ("churn_boosted", "churn_boosted", "churn_linear", "one_class")
        return [make_output(2 * index, self.choice(models)) for index in range(400)]

    def image_pairs(self) -> list:
        def make_box() -> tuple | None:
            x, y = self.randint(0, 6), self.randint(0, 6)
            corner = (x + self.pick(0, -1, 2, 4, 4, 4, NAN, INF), y + self.pick(2, 4))
            score = self.pick(0.5, 0.5, self.number(0, 1))
            return (
                None
                if self.random() < 0.05
                else (x, y, *corner, score, self.whole(0, 2))
            )

        def make_pair(pair_id: int) -> tuple:
            pixels = [self.randrange(256) for _ in range(48)]
            image = self.pick(
                *[pixels] * 6, None, pixels[1:], [None, *pixels[1:]], [7] * 48
            )
            boxes = self.pick(
                None, *[[make_box() for _ in range(self.pick(0, 1, 8, 40))]] * 5
            )
            gallery_id = 50 + pair_id if pair_id < 3 else self.key(1)
            vectors = self.vector(64), self.vector(64)
            return pair_id, gallery_id, self.whole(-1, 3), *vectors, image, boxes

        return [make_pair(pair_id) for pair_id in range(130)]

    def reviews(self) -> list:
        tokens = (
            "good",
            "Good,",
            "bad!",
            "<PAD>",
            "<unk>",
            "naïve",
            "ÉLAN",
            "😀",
            "￮",
            "x1",
        )

        def make_text() -> str | None:
            n_words = self.pick(0, 1, 8, 9, 14, 15, 40)
            words = [
                self.pick(self.choice(tokens), f"w{self.randrange(99)}")
                for _ in range(n_words)
            ]
            text = "".join(word + self.pick(" ", " ", " ", "\t\n") for word in words)
            return self.pick(None, "a" * 24, "b" * 25, "😀" * 49, *[text] * 16)

        return [
            (7 * index - 40, make_text(), self.pick(0, 1, 0, 1, 2, None))
            for index in range(117)
        ]

    def embeddings(self) -> list:
        return [(vec_id, self.vector(64), self.whole(0, 3)) for vec_id in range(30)]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table with nulls, NaNs, ties, duplicates, hot keys and malformed text."""
    for table_name in SCHEMAS:
        write_table(
            data_dir, table_name, getattr(_EdgeCaseGenerator(seed), table_name)()
        )
