"""Small edge-case input tables with ties, boundary values and invalid data within a few hours.

All data is synthetic, including the corrupted records.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import (
    make_bronze_file,
    make_landing_file,
    poll,
    tick,
    trade,
    make_user_update,
)

# Midnight boundaries of the plans' default date ranges, plus a DST transition.
ANCHOR_TIMES = [
    datetime(2025, 12, 22),
    datetime(2025, 12, 29),
    datetime(2026, 1, 5),
    datetime(2026, 1, 12),
    datetime(2026, 1, 17),
    datetime(2026, 1, 18),
    datetime(2025, 3, 9, 2, 30),
]
EDGE_CASE_NUMBERS = [0.0, -1.5, math.nan, math.inf, -math.inf, 2e9]
COUNTRIES = [
    "XA",
    "XB",
    "xa",
    "XA ",
    "",
    "Île",
    "🪙",
    "ｚ",
    *(f"Q{letter}" for letter in "MNOPQR"),
]
EXCHANGES = ["binance", "kraken", "okx", "bybit"]
QUOTES = {"kraken": "USD"}

PRICE_VALUES = ["0.25", " 0.26 ", "2.7e-1", 0.28, 3, "0", "-1", "NaN", "Infinity"]
INVALID_PRICE_VALUES = [
    True,
    False,
    None,
    "",
    "n/a",
    "0,25",
    "1d",
    ["0.25"],
    {"value": 1},
]
INVALID_PAYLOAD_SHAPES = [
    None,
    5,
    "text",
    '{"last":"1"}',
    '[{"last":"1"}]',
    [],
    [None],
    [5, {}],
    [[]],
    {},
]
ERROR_FIELD_VALUES = [["EFeed:Fermé", "second"], ["a=b"], [7], [None], "text", None]
MALFORMED_JSON = [
    "",
    "  \n",
    '{"transaction_id":"cut',
    '{"a":1}{"a":2}',
    '{"a":1}\n{"a":2}\n',
    '{"a":1},{"a":2}',
    '{"a":1}]',
    '{"a":1}}',
    '1,"b":2',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
    '{"a":01}',
    '{"a":"\\q"}',
    '{"a":"tab\there"}',
    "\ufeff{}",
    "<html>closed</html>",
]
NON_RECORD_JSON = [
    "null",
    " 7 ",
    "true",
    '"text"',
    '""',
    "[]",
    '[{"transaction_id":"a"}]',
    "{}",
]
EDGE_CASE_FILE_NAMES = [
    "tok_{} (é).json",
    "TOK_{}.json",
    "tok_{}.json.tmp",
    "tokx{}.json",
]
INVALID_EXPORT_OVERRIDES = [
    {"event_ts": None},
    {"exchange": None},
    {"last_price": math.nan},
]
TIMESTAMP_SUFFIXES = [
    *(".678Z", ".6Z", ".67+05", ".678-0330", ".678+05:30", ".678901Z", "Z", "", ".678"),
    *(".678z", ".678Z ", ".678Z\n", ".678 UTC"),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        1767355200,
        "",
        "pending",
        "2026",
        "2026-01-02",
        "2026-01-02 23:30",
        "2026-1-2",
    ),
    *(
        "2026-02-30T00:00:00.000Z",
        "2026-01-02T24:00:00.000Z",
        "2026-01-02T23:59:60.000Z",
    ),
]


class _DataGenerator(random.Random):
    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def time(self):
        if self.random() < 0.6:
            offset = timedelta(seconds=20 * self.randint(-45, 45))
        else:
            offset = timedelta(minutes=5 * self.randint(-30, 30))
        return (
            self.choice(ANCHOR_TIMES)
            + offset
            + timedelta(microseconds=self.mostly(0, [-1, 1, 999]))
        )

    def arrival(self, event_ts):
        delay = self.mostly(
            self.uniform(0, 90), [-3, 0, 3600, 7200, 7200.000001, 86400 * 6], 0.3
        )
        return event_ts + timedelta(seconds=delay)

    def number(self, default, event_ts):
        """Return the default or, occasionally, an edge-case value.

        Non-finite values are limited to one day so that sums for other days stay meaningful.
        """
        edge_cases = (
            EDGE_CASE_NUMBERS if event_ts.day == 21 else [0.0, -1.5, default * 10]
        )
        return self.mostly(default, edge_cases, 0.15 if event_ts.day == 21 else 0.04)

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def trade(self):
        event_ts = self.time()
        price = round(self.gauss(0.4, 0.004), 5)
        volume = self.randint(1, 900) / 4
        return trade(
            event_ts,
            transaction_id=self.mostly(
                f"id{self.randint(0, 900)}", ["", "ID1", "id1 "], 0.03
            ),
            user_id=self.mostly(
                self.randint(1, 60), [1, 1, 1, 1, None, 2**63 - 1, -(2**63)], 0.5
            ),
            price=self.number(price, event_ts),
            volume=self.mostly(self.number(volume, event_ts), [None], 0.05),
            notional=self.mostly(
                self.number(round(price * volume, 2), event_ts), [None], 0.05
            ),
            arrived_at=self.arrival(event_ts),
        )

    def tick(self):
        event_ts = self.time()
        exchange = self.mostly(self.choice(EXCHANGES), ["OKX", ""], 0.03)
        is_stale = exchange == "bybit" and self.random() < 0.93
        return tick(
            event_ts,
            (
                0.404
                if is_stale
                else self.number(round(self.gauss(0.4, 0.001), 7), event_ts)
            ),
            exchange=exchange,
            quote_symbol=self.mostly(
                QUOTES.get(exchange, "USDT"), [None, "usd", "USD"]
            ),
            arrived_at=self.arrival(event_ts),
        )

    def answer(self, exchange):
        def maybe_corrupt(value):
            return self.mostly(value, INVALID_PAYLOAD_SHAPES, 0.12)

        def sample_price():
            return self.mostly(self.choice(PRICE_VALUES), INVALID_PRICE_VALUES, 0.2)

        last = sample_price()
        bid = sample_price()
        ask = sample_price()
        if exchange == "kraken":
            markets = {
                "ZZ": maybe_corrupt(
                    {"c": maybe_corrupt([last, "1"]), "b": [bid], "a": [ask]}
                )
            }
            markets |= self.mostly(
                {}, [{"AA": {"c": ["9"], "b": ["8"], "a": ["9"]}}], 0.4
            )
            errors = self.mostly([], ERROR_FIELD_VALUES)
            return maybe_corrupt({"error": errors, "result": maybe_corrupt(markets)})
        if exchange == "okx":
            return maybe_corrupt(
                {
                    "data": maybe_corrupt(
                        [maybe_corrupt({"last": last, "bidPx": bid, "askPx": ask}), 5]
                    )
                }
            )
        if exchange == "bybit":
            ticker = {"lastPrice": last, "bid1Price": bid, "ask1Price": ask}
            return maybe_corrupt(
                {
                    "result": maybe_corrupt(
                        {"list": maybe_corrupt([maybe_corrupt(ticker)])}
                    )
                }
            )
        return maybe_corrupt({"lastPrice": last, "bidPrice": bid, "askPrice": ask})

    def text(self, value):
        serialized = json.dumps(
            value, indent=self.mostly(None, [1]), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            serialized + self.choice(["", "\n", "\r\n"]),
            MALFORMED_JSON + NON_RECORD_JSON,
        )

    def poll(self, poll_id):
        exchange = self.mostly(
            self.choice(EXCHANGES), ["Kraken", "okx ", "vélmora"], 0.05
        )
        return poll(
            poll_id,
            exchange,
            self.mostly(self.text(self.answer(exchange)), [None], 0.02),
            collector_id=self.mostly(1, [2, 3, 4, 5], 0.5),
            iteration=self.randint(1, 90),
            url=self.mostly("https://feed.example/é", [None]),
            polled_at=self.time(),
            fetch_ok=self.random() < 0.55,
        )

    def record(self, event_ts):
        timestamp_text = f"{event_ts:%Y-%m-%dT%H:%M:%S}{self.mostly('.000Z', TIMESTAMP_SUFFIXES, 0.3)}"
        record = {"event_ts": self.mostly(timestamp_text, INVALID_TIMESTAMPS)}
        record["asset_symbol"] = self.mostly("TOK", [7])
        record_type = self.choice(["trade"] * 5 + ["tick"] * 5 + ["both"])
        if record_type != "tick":
            record["transaction_id"] = self.mostly(
                f"id{self.randint(0, 99)}", [None, "", 12, [1]]
            )
            record["user_id"] = self.mostly(
                self.randint(1, 60), [None, "7", 7.0, 2**63, -(2**63)]
            )
            for name in ("price", "volume", "notional"):
                record[name] = self.mostly(
                    self.randint(1, 999) / 8, [None, "1", True, 0, -2, 1e-7]
                )
            record["schema_version"] = self.mostly("v1", [None, 1, "V1"])
        if record_type != "trade":
            exchange = self.mostly(self.choice(EXCHANGES), [None, "", "vélmora"])
            parsed = {
                "last_price": self.mostly(
                    0.25, PRICE_VALUES[:-2] + INVALID_PRICE_VALUES, 0.3
                ),
                "quote_symbol": self.mostly(QUOTES.get(exchange, "USDT"), [None]),
                "parse_error": self.mostly(None, ["", "payload_not_dict", False]),
            }
            record["exchange"], record["response"] = exchange, self.answer(exchange)
            record["parsed"] = self.mostly(
                parsed, [None, 5, [parsed], json.dumps(parsed)], 0.05
            )
            record["schema_version"] = self.mostly(
                "api_v1", ["API_V1", "api_v2", ["api_v1"]]
            )
        nested_fields = {
            "a.b": {"": [[[{"x1": [[[{'q":"': -1.5e3, "\\": "\\"}]]]}]]]},
            "a": {"b": '": 1'},
        }
        record |= self.mostly({}, [nested_fields, {"": None, "Price": 9}])
        sampled_fields = [item for item in record.items() if self.random() > 0.02]
        return self.text(dict(self.sample(sampled_fields, len(sampled_fields))))


def build_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    generator = _DataGenerator(seed)
    name_templates = ["tok_{}.json"] * 20 + EDGE_CASE_FILE_NAMES
    timestamps = [generator.time() for _ in range(900)]
    runs = [f"price_ticks__2026010{day}T000000000000Z" for day in range(1, 9)]
    export_paths = [
        f"{run}/part-{part}.parquet" for run in runs[:4] + runs[5:7] for part in (1, 2)
    ]
    export_paths += [
        f"{run}/_temporary/part.parquet" for run in (runs[4], runs[6], runs[7])
    ]
    export_paths += [
        "price_ticks/_x.parquet",
        "price_ticks_z/a.parquet",
        "_z/a.parquet",
        "notes",
    ]
    ticks = generator.with_repeats([generator.tick() for _ in range(3000)])
    updates = [
        make_user_update(
            number,
            generator.mostly(generator.randint(30, 70), [1, 1, 1, None], 0.4),
            generator.mostly(generator.choice(COUNTRIES[:4]), [None, ""]),
            generator.time(),
        )
        for number in range(250)
    ]
    return {
        "exchange_polls": [
            generator.poll(poll_id) for poll_id in generator.sample(range(1200), 1200)
        ],
        "landing_files": [
            make_landing_file(
                generator.choice(name_templates).format(n),
                generator.mostly(generator.record(t), [None], 0.02),
                t,
            )
            for n, t in enumerate(timestamps[:500])
        ],
        "bronze_files": [
            make_bronze_file(f"tok_{n}.json", generator.record(t), t)
            for n, t in enumerate(timestamps)
            if n > 300
        ],
        "trades": generator.with_repeats([generator.trade() for _ in range(1500)]),
        "price_ticks": ticks,
        "tick_exports": [
            generator.choice(ticks[:40])
            | generator.mostly({}, INVALID_EXPORT_OVERRIDES, 0.2)
            | {"file_path": generator.choice(export_paths)}
            for _ in range(900)
        ],
        "user_registry": [
            {"user_id": user_id, "country_code": generator.mostly("XA", COUNTRIES, 0.8)}
            for user_id in [*range(1, 50), 2**63 - 1, -(2**63)]
        ],
        "user_updates": generator.with_repeats(updates),
    }
