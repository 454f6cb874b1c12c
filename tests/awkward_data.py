"""Generate small versions of all input tables with many ties, gaps and invalid values, skewed towards one symbol.

All data, including the deliberately corrupted payloads and CSV lines, is synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from quotewright.schemas import PRICE_COLUMNS, PRICE_KEYS
from tests.support import at, write_tables

SYMBOLS = (
    ["HOT"] * 8
    + ["AAA"] * 3
    + ["aaa", " AAA", "", "\u00c9", "E\u0301", "\U0001f4c8", "\uff21", "it's"]
)
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_PRICES = [
    *NOT_FINITE,
    0.0,
    -1.005,
    1.2345675,
    4e-7,
    5e-7,
    9999.9999995,
    9999.9999994,
    12345678.5,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"[]",
    b"12.5",
    b'"text"',
    b"plain text",
    b'{"name": "HOT", "close": 1',
    b'{"name": "HOT", "close": 1,}',
    b'{"name": "HOT", "close": 1} tail',
    b'{"name": "HOT"}{"close": 1}',
    b'{"name": "HOT"},{"close": 1}',
    b'{"name": "HOT"}]',
    b'[{"name": "HOT", "close": 1}]',
    b'{"name": "\xff\xfe", "close": 1}',
    b'{"name": "HOT", "close": 01}',
    b'{"name": "HOT", "close": 1},{"_end":""}] junk',
    b'{"name": "HOT", "close": +INF}',
    b'{"name": "\\" INF", "extra": [+Infinity]}',
]
EDGE_CASE_NUMBERS = [
    "NaN",
    "Infinity",
    "-Infinity",
    "null",
    "true",
    '"12.5"',
    '"NaN"',
    "[1]",
    '{"close": 1}',
    "1e999",
]
EDGE_CASE_NUMBERS += [
    "12",
    "1e2",
    "1e300",
    "1e-300",
    "1.2345675",
    "1.23456749999999999999",
    "9999.9999995",
    "-10000",
]
EDGE_CASE_NUMBERS += ["123456749999999999999e-20", "1.2345674" + "9" * 40, '"+INF"']
EDGE_CASE_VOLUMES = [
    "3.0",
    "1e2",
    '"7"',
    "null",
    "2147483647",
    "2147483648",
    "-2147483649",
    "9223372036854775808",
]
EDGE_CASE_TIMES = [
    "2024-03-05",
    "2024-02-30",
    "2024-03-05T23:30:00.123456-03:30",
    "15/03/2024",
    "2024",
    "soon",
    None,
]
EDGE_CASE_TIMES += [
    "2024-03-05T25:00:00Z",
    "2024-03-10T02:30:00Z",
    "2024-03-05T10:00Z",
    "1969-12-31T23:59:59.5Z",
]
ENTRIES = [
    "150.5",
    " 7 ",
    "7\n",
    "-0.5e1",
    "0",
    "1e999",
    "9" * 2000,
    "true",
    "null",
    '"5"',
    "[5]",
    '{"a": [1, {}]}',
]
ENTRIES += [
    None,
    "",
    " ",
    "NaN",
    "[NaN]",
    "+5",
    "05",
    "5.",
    ".5",
    "5,5",
    "5 now",
    "5]",
    "$5",
    "'5'",
    "\uff11\uff12",
]
ENTRIES += ['5,"end"] now']
HEADERS = [
    "date,open,high,low,close,adjClose,volume",
    "\ufeffdate,open,high,low,close,adjClose,volume\r",
    'volume,"close",date,name',
    "Date,close,Volume",
]
EDGE_CASE_FIELDS = [
    "",
    "null",
    "NaN",
    "Infinity",
    '"1,200"',
    " 7 ",
    '" 7.5"',
    "+3",
    ".5",
    "1e2",
    "1e999",
    "5d",
    "0x10",
]
EDGE_CASE_FIELDS += [
    "9999.9999995",
    "2147483648",
    "9223372036854775808",
    '"say ""hi"", ok"',
    "2023-02-30",
    "2023-1-5",
]
EDGE_CASE_FIELDS += [
    "1.23456749999999999999",
    "9999.99999949999999999",
    "-007.",
    "-.5e1",
    "00",
    "-0.",
    "0.e3",
    "+0.50",
]


def write_all(output_dir: Path, seed: int) -> str:
    generator = _DataGenerator(random.Random(seed))
    files, lines = generator.csv_files()
    return write_tables(
        output_dir,
        live_quotes=generator.quotes(2400),
        alert_rules=generator.rules(260),
        quote_messages=generator.messages("data", 700, generator.quote_payload),
        rule_messages=generator.messages("config", 120, generator.rule_payload),
        threshold_submissions=generator.submissions(),
        daily_prices=generator.daily_prices(),
        quote_archive=generator.archive(900),
        quote_files=files,
        quote_file_lines=lines,
    )


class _DataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return (
            self.pick(edge_cases) if self.chance.random() < edge_case_rate else default
        )

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        ids = self.chance.sample(range(-50, 3 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]

    def symbol(self) -> str | None:
        return self.mostly(self.pick(SYMBOLS), [None], 0.03)

    def price(self) -> float:
        return self.mostly(
            self.chance.randrange(9700, 10300, 5) / 100,
            [106.0, 112.0, 130.0, 300.0, 1000.0],
            0.03,
        )

    def arrival(self) -> datetime:
        """Pick a time from a coarse five-day grid, so that many rows arrive together or exactly an hour apart."""
        grid_offset = timedelta(
            days=self.pick([0, 1, 2, 6, 7]), minutes=10 * self.chance.randrange(40)
        )
        return (
            at("03-05")
            + grid_offset
            + timedelta(microseconds=self.mostly(0, [1, 1500]))
        )

    def event_time(self, arrived_at: datetime) -> datetime:
        delays = [
            timedelta(days=1, microseconds=1),
            *(timedelta(hours=hours) for hours in (24, 48, 144, -30)),
        ]
        return arrived_at - self.mostly(
            timedelta(minutes=self.pick([0, 0, 10, 60])), delays, 0.15
        )

    def quotes(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            arrived_at = self.arrival()
            quote = {
                column: self.mostly(self.price(), EDGE_CASE_PRICES, 0.04)
                for column in PRICE_COLUMNS
            }
            quote["volume"] = self.mostly(
                self.chance.randrange(900), [None, -5, 2**31, 2**31 - 1, -(2**31)]
            )
            quote |= {
                "symbol": self.symbol(),
                "quote_time": self.mostly(self.event_time(arrived_at), [None], 0.03),
            }
            rows.append(
                {**self.mostly(quote, rows or [quote]), "arrived_at": arrived_at}
            )
        return self.numbered("quote_id", rows)

    def rules(self, count: int) -> list[dict]:
        rows = [
            {
                "symbol": self.mostly(self.symbol(), ["UNQUOTED"], 0.02),
                "price_type": self.pick([None, "", "close"]),
                "threshold": self.mostly(self.price(), [*EDGE_CASE_PRICES, 1e15], 0.15),
                "rule_time": self.mostly(self.event_time(arrived_at), [None], 0.05),
                "arrived_at": arrived_at,
            }
            for arrived_at in (self.arrival() for _ in range(count))
        ]
        return self.numbered("rule_id", rows)

    def messages(self, topic: str, count: int, make_payload) -> list[dict]:
        rows, offsets = [], [2**32 - 300, 0, 1000]
        for arrived_at in sorted(
            (self.arrival() for _ in range(count)), key=self.event_time
        ):
            partition = self.pick(
                [0, 0, 1, 2] if arrived_at >= at("03-11") else [0, 0, 1]
            )
            offsets[partition] += self.mostly(1, [2, 5, 1024, 5000], 0.3)
            message = {
                "partition_no": partition,
                "offset_no": offsets[partition],
                "topic": topic,
            }
            message |= {
                "arrived_at": arrived_at,
                "payload": self.mostly(
                    make_payload(arrived_at), MALFORMED_PAYLOADS, 0.15
                ),
            }
            rows += [message] * self.mostly(1, [2, 9])
        return self.chance.sample(rows, len(rows))

    def json_object(self, members: dict[str, str]) -> bytes:
        serialized = [
            f'"{self.mostly(key, [key.upper()], 0.02)}": {value}'
            for key, value in members.items()
        ]
        sampled = self.chance.sample(serialized, self.mostly(len(serialized), [0, 2]))
        return ("{" + ", ".join(sampled) + self.pick(["}", "}\n"])).encode()

    def json_time(self, arrived_at: datetime) -> str:
        return json.dumps(
            self.mostly(self.event_time(arrived_at).isoformat(), EDGE_CASE_TIMES, 0.15)
        )

    def quote_payload(self, arrived_at: datetime) -> bytes:
        prices = {
            key: self.mostly(str(self.price()), EDGE_CASE_NUMBERS)
            for key in PRICE_KEYS.values()
        }
        name = json.dumps(self.symbol(), ensure_ascii=self.pick([True, False]))
        volume = self.mostly("100", EDGE_CASE_VOLUMES, 0.15)
        quote_time = self.json_time(arrived_at)
        return self.json_object(
            {
                "date": quote_time,
                **prices,
                "volume": volume,
                "name": name,
                "extra": "[{}]",
            }
        )

    def rule_payload(self, arrived_at: datetime) -> bytes:
        return self.json_object(
            {
                "name": json.dumps(self.symbol()),
                "priceTypeConfig": self.pick(["null", '""', '"close"']),
                "conditionConfig": json.dumps(self.pick([None, "\u2265", '"above"'])),
                "priceConfig": self.mostly(str(self.price()), EDGE_CASE_NUMBERS, 0.2),
                "timestampConfig": self.json_time(arrived_at),
            }
        )

    def submissions(self) -> list[dict]:
        texts = ENTRIES * 8
        rows = [
            {
                "symbol": self.pick(SYMBOLS),
                "submitted_at": self.arrival(),
                "entry_text": text,
            }
            for text in texts
        ]
        return self.numbered("submission_id", rows)

    def daily_prices(self) -> list[dict]:
        """Generate a chain of symbols each correlated with the next, two tight clusters, and degenerate series."""
        days = [str(date(2023, 9, 1) + timedelta(days=n)) for n in range(195)]
        factors = [[self.chance.gauss(0, 0.01) for _ in days] for _ in range(30)]
        factors_by_symbol = {
            f"CHAIN{7 * n % 12}": factors[n : n + 4] for n in range(12)
        }
        factors_by_symbol |= {
            symbol: [factors[20 + n % 2]] * 3 + [factors[22 + n]]
            for n, symbol in enumerate(SYMBOLS[11:])
        }
        factors_by_symbol |= {
            "HOT": factors[17:19],
            "FLAT": [],
            "RISING": [[0.01] * len(days)],
            "BRIEF": factors[:1],
        }
        factors_by_symbol |= {"EARLY": [factors[20]], "LATE": [factors[20]]}
        active_days = {
            "BRIEF": range(1),
            "EARLY": range(90),
            "LATE": range(100, len(days)),
        }

        rows = []
        for symbol, symbol_factors in factors_by_symbol.items():
            price = 50.0
            for n in active_days.get(symbol, range(len(days))):
                price *= 1 + sum(factor[n] for factor in symbol_factors)
                for _ in range(
                    self.pick([1, 9, 20])
                    if symbol == "HOT"
                    else self.mostly(1, [0, 2], 0.03)
                ):
                    noisy_price = self.mostly(
                        round(price, 2),
                        EDGE_CASE_PRICES if symbol == "HOT" else NOT_FINITE,
                        0.02,
                    )
                    rows.append(
                        {"symbol": symbol, "price_date": days[n], "price": noisy_price}
                    )
        return self.numbered("price_id", rows)

    def archive(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            bar = {
                column: self.mostly(Decimal(str(self.price())), [None, Decimal(0)])
                for column in PRICE_COLUMNS
            }
            day = date(2024, 3, 7) - timedelta(days=self.chance.randrange(0, 120, 2))
            bar |= {
                "symbol": self.symbol(),
                "trade_date": self.mostly(day, [None]),
                "volume": self.pick([None, 100]),
            }
            boundary_case = {
                "symbol": "FLAT",
                "close_price": self.pick([Decimal("50.005"), Decimal("50.005001")]),
            }
            rows.append(
                self.mostly(
                    self.mostly(bar, [bar | boundary_case, {}]), rows or [bar], 0.3
                )
            )
        return self.numbered("archive_id", rows)

    def csv_files(self) -> tuple[list[dict], list[dict]]:
        """Generate file and line records. File 5 has no header, 6 only a header, 7 no lines, and 8 no file record."""
        files = [
            {"file_id": n, "file_name": f"export {n}.csv", "symbol": self.pick(SYMBOLS)}
            for n in range(8)
        ]
        lines = []
        for file_id, count in {
            0: 400,
            1: 60,
            2: 60,
            3: 20,
            4: 1,
            5: 5,
            6: 0,
            8: 5,
        }.items():
            header = HEADERS[file_id % len(HEADERS)]
            invalid_lines = ["", "\r", header, "junk " * 3000]
            texts = [
                header,
                *(
                    self.mostly(self.csv_line(header), invalid_lines)
                    for _ in range(count)
                ),
            ]
            first_line_no = 2 if file_id == 5 else 1
            lines += [
                {"file_id": file_id, "line_no": n, "line_text": text}
                for n, text in enumerate(texts, first_line_no)
            ]
        return files, lines

    def csv_line(self, header: str) -> str:
        names = header.lower().split(",")
        defaults = [
            (
                "2023-05-17"
                if "date" in name
                else "300" if "volume" in name else str(self.price())
            )
            for name in names
        ]
        fields = [self.mostly(field, EDGE_CASE_FIELDS, 0.15) for field in defaults]
        return ",".join(
            self.mostly(fields, [fields[:2], [*fields, ""], [*fields, "1"]])
        ) + self.mostly("", ["\r"])
