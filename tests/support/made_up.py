"""Builders for small test inputs. All names, addresses and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.rules import (
    DATE_RULES,
    FIELDS,
    TIMESTAMPED_ENDPOINTS,
    TOPICS,
    Record,
    sent_name,
)

START = datetime(2025, 7, 5)
TIME = pa.timestamp("us")
_TYPES = {"text": pa.string(), "int": pa.int32(), "count": pa.int32()} | dict.fromkeys(
    DATE_RULES, TIME
)

SCHEMAS = {
    "api_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "endpoint": pa.string(),
            "fetched_at": TIME,
            "status_code": pa.int32(),
            "body": pa.string(),
        }
    ),
    "topic_messages": pa.schema(
        {
            "topic": pa.string(),
            "partition_no": pa.int32(),
            "msg_offset": pa.int64(),
            "msg_time": TIME,
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        }
    ),
    "consumer_offsets": pa.schema(
        {
            "group_id": pa.string(),
            "topic": pa.string(),
            "partition_no": pa.int32(),
            "next_offset": pa.int64(),
        }
    ),
} | {
    f"stg_{name}": pa.schema(
        {
            column: _TYPES.get(rule, pa.decimal128(38, 18))
            for column, rule in rules.items()
        }
        | {"md5_hash": pa.string()}
        | ({"dv_load_timestamp": TIME} if name in TIMESTAMPED_ENDPOINTS else {})
    )
    for name, rules in FIELDS.items()
}


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), SCHEMAS[table])


def make_df(spark, table, rows):
    """Build a DataFrame with the named table's schema from dicts. Omitted columns are null."""
    arrow_table = make_arrow_table(table, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_dataset(folder, **tables):
    """Write a dataset folder. Omitted tables are written empty, and existing landing folders are left unchanged."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        if not Path(folder, f"{table}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                f"{folder}/{table}.parquet",
            )
    return str(folder)


def write_landing_file(folder, table, rows):
    """Add a Parquet file to a landing folder atomically, so readers never see a partial write."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    name = f"{len(list(Path(folder).iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table, rows), Path(folder, f".{name}"))
    Path(folder, f".{name}").rename(Path(folder, name))


def make_response(response_id, endpoint, payload, minute=None, status=200):
    """Build an API response row. A list payload is serialized as JSON; anything else is used as the raw body."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "fetched_at": START
        + timedelta(minutes=response_id if minute is None else minute),
        "status_code": status,
        "body": json.dumps(payload) if isinstance(payload, list) else payload,
    }


def make_message(topic, offset, value, minute=None, partition=0):
    """Build a topic message row. A dict value is serialized as JSON; anything else is used as the raw bytes."""
    return {
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "msg_time": START + timedelta(minutes=offset if minute is None else minute),
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


# JSON literals covering the edge cases of every field type.
EDGE_CASE_VALUES = r"""null true false 0 -0 0.0 7 -7 2.5 -2.5 0.5 3.7 5.0 12.50 1.25E+01 1e3 5e-05 0.0001 0.00025 1e-19 6e-19
    12345678.9 1e16 1.5e16 99999999999999999999 100000000000000000000 9.9999e19 1e20 1e21 2e23 1e400 -1e400 1e-400
    2147483647 2147483648 -2147483648 -2147483649 2147483647.4 2147483647.5 -2147483648.9 0.1234567890123456789
    123456789012345678 [] {} [1,null] {"a":{"b":[true,"]"]}} "" "0" "7" "+7" "-007" "2.5" "5." ".5" "." "1e3" "1E+2"
    "1e" "0e50" "1e-999999999" "1e999999999" "99999999999999999999.9999999999999999995" "0.0000000000000000005" "12,50"
    "1d" "1f" "NaN" "Infinity" "0x1F" "1_000" "\u0663" "true" "True" "False" "None" "null" "|5|" "||" "|" "{}" "[1]"
    "\u007c5|" "\"" "\\" "\\\"" "a\":1" "\t7" "7\n" "\u00e9" "e\u0301" "\ud83d\ude00" "2025-03-09T02:30:00" "2025-3-9"
    "3/9/2025" "2/30/2025" "2/29/2024" "13/1/2025" "001/2/2018" "1/2/18" "1/1/0001" "1/1/0000" "10/10/1582"
    "2025-03-09t02:30:00" "3/9/2025\t2:30" "3/9/2025\u00a02:30" "3/9/2025\n" """.split() + [
    '" "',
    '" 02 "',
    '" 1.5 "',
    '"1 2"',
    '"2025-03-09 02:30:00"',
    '"2025-3- 9 2:3:4"',
    '"2025-03-09 02:30"',
    '"2025-03-09 24:00:00"',
    '"2025-03-09 23:59:60"',
    '"2025-03-09 02:30:00.5"',
    '"9999-12-31 23:59:59"',
    '"3/9/2025 2:30"',
    '"3/ 9/2025   02:30"',
    '"3/ 09/2025 02:30"',
    '"1/2/0099 3:04"',
    '"3/9/2025 2:30:15"',
    '" 3/9/2025"',
    '"3/9/2025 "',
]

# Response bodies that are not a valid JSON array of objects, mostly because of subtle errors.
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    "{}",
    '{"data":[{}]}',
    "<html>Bad gateway \U0001f6a7</html>" * 20,
    "[",
    "[{}",
    "[{},]",
    "[{}]]",
    "[{}] x",
    "[{}] 1",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}],null",
    "[{}],null]}",
    '[{}]],"x":[1',
    '[{}]],"doc":[[{}]',
    "[[]]",
    "[null]",
    "[{},1]",
    '[{},""]',
    '[{},"{}"]',
    "\ufeff[{}]",
    "[{}]\x0c",
    "[{'a':1}]",
    "[{a:1}]",
    "[{1:2}]",
    "[{null:2}]",
    '[{"a":1,}]',
    '[{"a" 1}]',
    '[{"a":01}]',
    '[{"a":1.}]',
    '[{"a":.5}]',
    '[{"a":+1}]',
    '[{"a":-}]',
    '[{"a":1e}]',
    '[{"a":1 2}]',
    '[{"a":NaN}]',
    '[{"a":-Infinity}]',
    '[{"a":True}]',
    '[{"a":nullx}]',
    '[{"a":[1}]',
    '[{"a":{"b":tru}}]',
    '[{"a":1}/*c*/]',
    '[{"a":"x\ny"}]',
    r'[{"a":"\x"}]',
    r'[{"a":"\u12"}]',
    r'[{"a":"x\1}]',
    '[{"a":"cut',
]


class _Generator:
    """Random data generator with low cardinality, so that duplicates, conflicts and hash collisions are common."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def usual(self, column, rule):
        choice = self.random.choice
        if rule in DATE_RULES:
            return choice(
                ["3/9/2025 2:30", "1/31/2025 23:59", "2/1/2025 0:00", "7/4/2025 12:00"]
            )
        if rule != "text":
            return choice(
                [1, 2, 3, 11]
                if rule in ("int", "count")
                else [1, 10.5, 0.1, -3.25, 12345678]
            )
        if column == "user_name":
            return choice(["ann", "Ann", "bo", "BO ", " cy", "", " "]) + choice(
                ["", "1", "2", "3"]
            )
        if column == "email":
            return choice(
                ["", "none@example.com", " NONE@example.com"]
                + [f"m{n}@example.org" for n in range(20)]
            )
        if column.endswith("_id"):
            return column[0] + str(
                self.random.randrange(
                    30 if column in ("order_id", "feedback_id") else 12
                )
            )
        return choice(["ab", "a", "bc", "c", "Card", "card ", "", "unknown", "all"])

    def record(self, endpoint, edge_case_rate):
        members = []
        for column, rule in FIELDS[endpoint].items():
            draw = self.random.random()
            value = json.dumps(self.usual(column, rule))
            if draw < edge_case_rate:
                value = self.random.choice(EDGE_CASE_VALUES + ["null"] * 30)
            if not edge_case_rate < draw < 1.3 * edge_case_rate:
                members.append(f'"{sent_name(column)}": {value}')
        if self.random.random() < 0.2:
            name = self.random.choice(
                ["rating", "Email", "", "|x", "meta", *map(sent_name, FIELDS[endpoint])]
            )
            members.insert(0, f'"{name}"\n:{self.random.choice(EDGE_CASE_VALUES)}')
        return "{" + ",".join(members) + "}"

    def moment(self, hours):
        hour = self.random.randrange(hours)
        within_hour = timedelta(milliseconds=self.random.choice([0, 0, 250, 600_000]))
        return START + timedelta(hours=hour) + within_hour

    def stored(self, endpoint):
        rows, json_records = {}, []
        for _ in range(70 if endpoint in ("order_items", "payments") else 22):
            json_records.append(self.record(endpoint, 0.15))
            record = Record(
                endpoint,
                json.loads(json_records[-1]),
                (self.moment(48) - timedelta(days=5), 0, 0),
            )
            if not record.bad and all(
                abs(v) < 1e17 for v in record.values.values() if hasattr(v, "quantize")
            ):
                rows[record.key] = record.row
        hashes = [row["md5_hash"] for row in rows.values()]
        for row in rows.values():
            row["md5_hash"] = self.random.choice(
                [row["md5_hash"]] * 5 + [None, "stale", self.random.choice(hashes)]
            )
            if endpoint in TIMESTAMPED_ENDPOINTS and self.random.random() < 0.15:
                row["dv_load_timestamp"] = None
        return list(rows.values()), json_records

    def body(self, endpoint, prior_records):
        if self.random.random() < 0.12:
            return self.random.choice(MALFORMED_BODIES)
        size = self.random.choice([0, 1, 1, 2, 3, 5, 8])
        records = [
            self.random.choice([self.record(endpoint, 0.06)] * 2 + prior_records[:1])
            for _ in range(size)
        ]
        prior_records += records
        self.random.shuffle(prior_records)
        return f" [{', '.join(records)}]\r\n"

    def responses(self, json_records):
        rows = []
        for response_id in range(420):
            endpoint = self.random.choice([*FIELDS, "payments"])
            body = self.body(endpoint, json_records[endpoint])
            if rows and self.random.random() < 0.15:
                earlier = self.random.choice(rows)
                endpoint = self.random.choice(
                    [earlier["endpoint"]] * 8 + ["Orders", "refunds"]
                )
                body = earlier["body"]
            status = self.random.choice(
                [200] * 30 + [None, 204, 301, 399, 400, 599, 600]
            )
            rows.append(
                make_response(response_id, endpoint, body, status=status)
                | {"fetched_at": self.moment(120)}
            )
        for response_id, duplicate_index in ((500, 99), (501, 100), (502, 100)):
            ids = [
                f"long{0 if index == duplicate_index else index}"
                for index in range(130)
            ]
            sellers = [
                {"seller_id": key, "seller_city": index}
                for index, key in enumerate(ids)
            ]
            payments = [
                {"order_id": key, "payment_value": index}
                for index, key in enumerate(ids)
            ]
            rows += [
                make_response(response_id, "sellers", sellers),
                make_response(response_id + 10, "payments", payments),
            ]
        return rows

    def messages(self, json_records):
        rows = []
        for offset in range(10, 900, 2):
            topic = self.random.choice([*TOPICS, *TOPICS, "heartbeat", "007"])
            endpoint = topic if topic in TOPICS else "orders"
            value = self.random.choice(
                [
                    self.record(endpoint, 0.08),
                    self.random.choice(json_records[endpoint]),
                ]
            ).encode()
            if self.random.random() < 0.15:
                invalid_utf8 = [b"\xff{}", b"\xed\xa0\x80"]
                malformed = [
                    None,
                    b"",
                    b" ",
                    b"null",
                    *invalid_utf8,
                    b"\xef\xbf\xbd",
                    value[:-1],
                    value * 2,
                ]
                value = self.random.choice(
                    malformed + [b"[" + value + b"]", value + b",null"]
                )
            row = make_message(topic, offset, value, partition=self.random.randrange(3))
            rows.append(
                row
                | {
                    "msg_time": self.moment(72),
                    "msg_key": self.random.choice([None, b"", b"o1", b"\xc3"]),
                }
            )
        rows += self.random.choices(rows, k=60)
        self.random.shuffle(rows)
        return rows

    def commits(self):
        return [
            {"group_id": group, "topic": topic, "partition_no": partition}
            | {"next_offset": self.random.choice([0, 301, 500, 5000])}
            for group in ("staging_loader", "audit", "billing", "idle")
            for topic in (*TOPICS, "heartbeat", "retired")
            for partition in range(4)
            if self.random.random() < 0.5
        ]


def write_edge_case_dataset(folder, seed=1):
    """Write a small synthetic dataset covering a wide range of edge cases."""
    generator = _Generator(seed)
    tables = {}
    json_records = {}
    for endpoint in FIELDS:
        tables[f"stg_{endpoint}"], json_records[endpoint] = generator.stored(endpoint)
    responses = generator.responses(json_records)
    messages = generator.messages(json_records)
    return write_dataset(
        folder,
        api_responses=responses,
        topic_messages=messages,
        consumer_offsets=generator.commits(),
        **tables,
    )
