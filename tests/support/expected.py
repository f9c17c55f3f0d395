"""Expected job results, computed row by row in plain Python. Each reference function is named after its job."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cache, reduce
from itertools import accumulate, groupby, pairwise

import pyarrow.parquet as pq

from tests.support.rules import (
    ABSENT,
    DATE_RULES,
    FIELDS,
    INSERT_ONLY,
    KEYS,
    TOPICS,
    HIGH_PRECISION_CONTEXT,
    Message,
    Response,
    detect_date_format,
    get_key,
    get_json_type,
    has_duplicate_key_in_page,
    sent_name,
    apply_upserts,
)

SECOND = timedelta(seconds=1)


@cache
class InMemoryDataset:
    """A dataset folder in memory, with responses sorted by arrival and messages by time, partition and offset."""

    def __init__(self, folder):
        def read_table(table):
            return pq.read_table(f"{folder}/{table}.parquet").to_pylist()

        self.stored = {
            name: {get_key(name, row): row for row in read_table(f"stg_{name}")}
            for name in FIELDS
        }
        self.known_hashes = frozenset(
            row["md5_hash"] for row in self.stored["payments"].values()
        )
        responses = [
            Response(**row, known_hashes=self.known_hashes)
            for row in read_table("api_responses")
        ]
        self.responses = sorted(responses, key=lambda r: (r.fetched_at, r.response_id))
        rows = {
            (r["msg_time"], r["partition_no"], r["msg_offset"], r["topic"]): r
            for r in read_table("topic_messages")
        }
        self.messages = [
            Message(**row) for _, row in sorted(rows.items()) if row["topic"] in TOPICS
        ]

    def of(self, endpoint):
        return [
            response for response in self.responses if response.endpoint == endpoint
        ]

    def readable(self, endpoint):
        return [record for response in self.of(endpoint) for record in response.records]

    def valid(self, endpoint):
        return [record for record in self.readable(endpoint) if not record.bad]

    def accepted(self, endpoint):
        return [
            record
            for response in self.of(endpoint)
            if response.accepted
            for record in response.records
        ]

    def streamed(self, topic):
        return [
            message.record
            for message in self.messages
            if message.topic == topic and not message.failure
        ]

    def loaded(self, endpoint):
        records = self.accepted(endpoint)
        if endpoint == "payments":
            latest_response_ids = {record.key: record.position[1] for record in records}
            records = [
                r
                for r in records
                if r.position[1] == latest_response_ids[r.key]
                and r.hash not in self.known_hashes
            ]
        return apply_upserts(self.stored[endpoint], records)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def table_rows(table):
    return [tuple(row.values()) for row in table.values()]


def _revenue(rows):
    return reduce(
        HIGH_PRECISION_CONTEXT.add,
        (row["price"] or 0 for row in rows),
        HIGH_PRECISION_CONTEXT.create_decimal(0),
    )


def _make_expected_load(endpoint):
    return lambda dataset: table_rows(dataset.loaded(endpoint))


load_users = _make_expected_load("users")
load_sellers = _make_expected_load("sellers")
load_products = _make_expected_load("products")
load_orders = _make_expected_load("orders")
load_order_items = _make_expected_load("order_items")
load_payments = _make_expected_load("payments")
load_feedback = _make_expected_load("feedback")
stream_load_feedback = _make_expected_load("feedback")


def load_all_endpoints(dataset):
    for name in FIELDS:
        before, after, responses = (
            dataset.stored[name],
            dataset.loaded(name),
            dataset.of(name),
        )
        changed = sum(
            before[key]["md5_hash"] != after[key]["md5_hash"] for key in before
        )
        input_counts = (
            len(responses),
            sum(r.accepted for r in responses),
            len(dataset.readable(name)),
        )
        yield name, *input_counts, len(before), len(after) - len(before), changed, len(
            after
        )


def _simulate_payment_runs(dataset, runs):
    table, latest_arrivals = dataset.stored["payments"], {}
    for run in runs:
        known_hashes = frozenset(row["md5_hash"] for row in table.values())
        revalidated = [
            replace(r, known_hashes=known_hashes)
            for r in dataset.of("payments")
            if r.response_id in run
        ]
        records = [
            record
            for response in revalidated
            if response.accepted
            for record in response.records
        ]
        for record in records:
            latest_arrivals[record.key] = max(
                record.position[:2],
                latest_arrivals.get(record.key, record.position[:2]),
            )
        table = apply_upserts(
            table,
            [
                r
                for r in records
                if r.position[:2] == latest_arrivals[r.key]
                and r.hash not in known_hashes
            ],
        )
        yield table


def load_in_several_runs(dataset):
    ids = sorted(response.response_id for response in dataset.responses)
    runs = [
        {ids[index] for index in range(len(ids)) if 3 * index // len(ids) == run}
        for run in range(3)
    ]
    for name in FIELDS:
        landed = (
            [r for r in dataset.accepted(name) if r.position[1] in seen]
            for seen in accumulate(runs, set.union)
        )
        run_snapshots = (
            _simulate_payment_runs(dataset, runs)
            if name == "payments"
            else (apply_upserts(dataset.stored[name], r) for r in landed)
        )
        snapshots = [dataset.stored[name], *run_snapshots]
        for key, row in snapshots[-1].items():
            hashes = [
                snapshot[key]["md5_hash"] if key in snapshot else ABSENT
                for snapshot in snapshots
            ]
            output_values = map(
                row.get,
                (
                    "order_id",
                    "product_id",
                    "customer_id",
                    "md5_hash",
                    "dv_load_timestamp",
                ),
            )
            yield name, *key, *output_values, sum(
                old != new for old, new in pairwise(hashes)
            )


def create_staging_tables(dataset):
    types = {
        "text": "string",
        "int": "int",
        "count": "int",
        "decimal": "decimal(38,18)",
        "amount": "decimal(38,18)",
    }
    for name, fields in FIELDS.items():
        timestamp_field = (
            {"dv_load_timestamp": "time"}
            if name in ("orders", "order_items", "feedback")
            else {}
        )
        for ordinal, (column, rule) in enumerate(
            {**fields, "md5_hash": "text", **timestamp_field}.items(), start=1
        ):
            non_null_count = sum(
                row[column] is not None for row in dataset.stored[name].values()
            )
            yield name, column, ordinal, types.get(
                rule, "timestamp_ntz"
            ), column in KEYS[name], non_null_count


def load_order_items_with_quarantine(dataset):
    return table_rows(
        apply_upserts(dataset.stored["order_items"], dataset.valid("order_items"))
    )


def load_orders_changed_only(dataset):
    hashes = {key: row["md5_hash"] for key, row in dataset.stored["orders"].items()}
    applied = []
    for record in dataset.accepted("orders"):
        if hashes.get(record.key) != record.hash:
            hashes[record.key] = record.hash
            applied.append(record)
    counts = Counter(record.key for record in applied)
    return [
        (*row.values(), counts[key])
        for key, row in apply_upserts(dataset.stored["orders"], applied).items()
    ]


def rollback_orders(dataset):
    before_cutoff = [
        record
        for record in dataset.accepted("orders")
        if record.time < datetime(2025, 7, 8)
    ]
    return table_rows(apply_upserts(dataset.stored["orders"], before_cutoff))


def backfill_order_items_by_day(dataset):
    table = dataset.stored["order_items"]
    for day, responses in group_by(
        dataset.of("order_items"), lambda r: r.fetched_at.date()
    ).items():
        records = [
            record
            for response in responses
            if response.accepted
            for record in response.records
        ]
        before, table = table, apply_upserts(table, records)
        incoming_keys = {record.key for record in records}
        inserted = sum(key not in before for key in incoming_keys)
        unchanged = sum(
            key in before and before[key]["md5_hash"] == table[key]["md5_hash"]
            for key in incoming_keys
        )
        input_counts = len(responses), sum(r.accepted for r in responses), len(records)
        yield day, *input_counts, inserted, len(
            incoming_keys
        ) - inserted - unchanged, unchanged, len(table)


def refresh_seller_totals(dataset):
    before, after = (
        group_by(table.values(), lambda row: row["seller_id"])
        for table in (dataset.stored["order_items"], dataset.loaded("order_items"))
    )
    for seller in {*before, *after} - {None}:
        yield seller, len(before[seller]), _revenue(before[seller]), len(
            after[seller]
        ), _revenue(after[seller])


def replay_payment_runs(dataset):
    hashes = {key: row["md5_hash"] for key, row in dataset.stored["payments"].items()}
    for response in dataset.of("payments"):
        known_hashes = set(hashes.values())
        delta = [
            record for record in response.records if record.hash not in known_hashes
        ]
        if response.failure or response.outcome == "invalid_record":
            outcome = "refused"
        else:
            outcome = (
                "duplicate_key"
                if has_duplicate_key_in_page(delta)
                else "loaded" if delta else "nothing_new"
            )
        written = delta if outcome == "loaded" else []
        hashes.update((record.key, record.hash) for record in written)
        yield response.response_id, outcome, len(written), len(hashes)


def product_history(dataset):
    history = defaultdict(
        list, {key: [(row, None)] for key, row in dataset.stored["products"].items()}
    )
    for record in dataset.accepted("products"):
        if (
            not history[record.key]
            or history[record.key][-1][0]["md5_hash"] != record.hash
        ):
            history[record.key].append((record.row, record.time))
    for versions in history.values():
        end_times = [valid_from for _, valid_from in versions[1:]] + [None]
        for version, ((row, valid_from), valid_to) in enumerate(
            zip(versions, end_times), start=1
        ):
            product_id, *attributes = row.values()
            yield product_id, version, *attributes, valid_from, valid_to, version == len(
                versions
            )


def order_item_change_feed(dataset):
    table = dict(dataset.stored["order_items"])
    for record in dataset.accepted("order_items"):
        old, table[record.key] = table.get(record.key), record.values
        changed_columns = ",".join(
            column
            for column, value in record.values.items()
            if old and old[column] != value
        )
        if changed_columns or not old:
            change_type = "update" if old else "insert"
            prices = old and old["price"], record.values["price"]
            yield *record.position[
                1:
            ], *record.key, change_type, changed_columns, record.time, *prices


def failed_responses(dataset):
    for r in dataset.responses:
        if r.failure:
            body_prefix, body_length = (
                (None, None) if r.body is None else (r.body[:200], len(r.body))
            )
            yield r.response_id, r.endpoint, r.fetched_at, r.status_code, r.failure, body_prefix, body_length


def load_run_log(dataset):
    for r in dataset.responses:
        counts = (
            len(r.records),
            len(r.records) - len(r.valid),
            len(r.fresh) if r.outcome == "loaded" else 0,
        )
        yield r.response_id, r.endpoint, r.fetched_at, r.outcome, *counts


def land_records(dataset):
    for name in FIELDS:
        for r in dataset.readable(name):
            yield *r.position[1:], name, r.time.date(), not r.bad, *(
                (None, None) if r.bad else r.key
            ), r.hash


def payments_delta(dataset):
    for record in dataset.accepted("payments"):
        if record.hash not in dataset.known_hashes:
            yield *record.position[
                1:
            ], *record.row.values(), record.key not in dataset.stored["payments"]


def upsert_preview(dataset):
    for name in FIELDS:
        incoming = group_by(dataset.accepted(name), lambda record: record.key)
        stored = dataset.stored[name]
        for key in {*incoming, *stored}:
            old = stored[key]["md5_hash"] if key in stored else None
            new = incoming[key][-1].hash if incoming[key] else None
            action = (
                "insert"
                if key not in stored
                else "keep" if not new else "same" if old == new else "update"
            )
            yield name, *key, action, len(incoming[key]), old, new


def unrecovered_records(dataset):
    for name in FIELDS:
        table = apply_upserts(dataset.stored[name], dataset.accepted(name))
        latest = {
            record.key: (record, response)
            for response in dataset.of(name)
            for record in response.valid
        }
        for key, (record, response) in latest.items():
            if (
                not response.accepted
                and table.get(key, {}).get("md5_hash") != record.hash
            ):
                yield name, *key, *record.position, response.outcome, (
                    "stale_row" if key in table else "missing_row"
                )


def invalid_values(dataset):
    for name, rules in FIELDS.items():
        for record in dataset.readable(name):
            for column in record.bad:
                raw_value = record.sent[column]
                reason = "bad_value"
                if isinstance(raw_value, (list, dict)):
                    reason = "nested"
                elif raw_value is None or raw_value is ABSENT:
                    reason = (
                        "null_number"
                        if rules[column] in ("count", "amount")
                        else "null_key"
                    )
                text = str(raw_value) if reason == "bad_value" else None
                yield *record.position[1:], sent_name(column), name, reason, text


def _classify_conversion(rule, sent, value):
    if rule in ("count", "amount") and sent is ABSENT:
        return "defaulted"
    if rule in ("int", "count") and isinstance(sent, float) and not sent.is_integer():
        return "fraction_lost"
    if rule == "tolerant" and isinstance(sent, str) and sent and value is None:
        return "date_dropped"
    return "made_text" if rule == "text" and isinstance(sent, (int, float)) else None


def silent_conversions(dataset):
    for name, rules in FIELDS.items():
        for record in dataset.valid(name):
            for column, raw_value in record.sent.items():
                conversion = _classify_conversion(
                    rules[column], raw_value, record.values[column]
                )
                if conversion:
                    text = None if raw_value is ABSENT else str(raw_value)
                    yield *record.position[1:], sent_name(
                        column
                    ), name, conversion, text


def page_duplicate_keys(dataset):
    for response in dataset.responses:
        if response.outcome == "duplicate_key":
            by_page_key = group_by(
                enumerate(response.fresh), lambda pair: (pair[0] // 100, *pair[1].key)
            )
            for page_key, indexed_records in by_page_key.items():
                indices = [record.position[2] for _, record in indexed_records]
                if len(indices) > 1:
                    yield response.response_id, *page_key, response.endpoint, len(
                        indices
                    ), indices[0], indices[-1]


def incoming_key_check(dataset):
    for name in FIELDS:
        records = dataset.readable(name)
        groups = [
            group
            for key, group in group_by(records, lambda record: record.key).items()
            if None not in key
        ]
        sizes = [len(group) for group in groups]
        conflicts = sum(
            len({record.hash for record in group} - {None}) > 1 for group in groups
        )
        if records:
            duplicates = sum(size > 1 for size in sizes)
            yield name, len(records), len(records) - sum(sizes), len(
                groups
            ), duplicates, conflicts, max(sizes, default=0)


def _classify_date(sent):
    if sent is ABSENT or sent is None or sent == "":
        return "missing", None
    date_format, timestamp = (
        detect_date_format(sent) if isinstance(sent, str) else ("not_text", None)
    )
    return date_format or "unreadable", timestamp


def date_format_profile(dataset):
    for name, rules in FIELDS.items():
        dates = [
            _classify_date(r.sent[c])
            for r in dataset.readable(name)
            for c in rules
            if rules[c] in DATE_RULES
        ]
        for date_format, members in group_by(dates, lambda pair: pair[0]).items():
            timestamps = [timestamp for _, timestamp in members if timestamp]
            yield name, date_format, len(members), min(timestamps, default=None), max(
                timestamps, default=None
            )


def payload_schema_drift(dataset):
    for name, rules in FIELDS.items():
        expected = dict.fromkeys(map(sent_name, rules), ABSENT)
        seen = defaultdict(list)
        for record in dataset.readable(name):
            for field, value in (expected | record.raw).items():
                seen[field, get_json_type(value)].append(record.time)
        for (field, json_type), times in seen.items():
            yield name, field, json_type, field in expected, len(times), min(
                times
            ), max(times)


def fingerprint_collisions(dataset):
    for name, rules in FIELDS.items():
        tagged_rows = [(r.row, True) for r in dataset.valid(name)] + [
            (row, False) for row in dataset.stored[name].values()
        ]
        for row_hash, members in group_by(
            tagged_rows, lambda member: member[0]["md5_hash"]
        ).items():
            distinct_rows = {
                tuple(row[column] for column in rules) for row, _ in members
            }
            keys = {get_key(name, row) for row, _ in members}
            incoming_count = sum(is_incoming for _, is_incoming in members)
            if row_hash is not None and len(distinct_rows) > 1:
                yield name, row_hash, len(distinct_rows), len(
                    keys
                ), incoming_count, len(members) - incoming_count


def ignored_updates(dataset):
    for name, columns in INSERT_ONLY.items():
        final_table = dataset.loaded(name)
        for record in dataset.accepted(name):
            for column in columns:
                if final_table[record.key][column] != record.values[column]:
                    values = final_table[record.key][column], record.values[column]
                    yield *record.position[1:], column, name, record.key[0], *values


def endpoint_outages(dataset):
    for name, responses in group_by(
        dataset.responses, lambda response: response.endpoint
    ).items():
        streaks = [
            list(streak)
            for _, streak in groupby(
                responses, key=lambda response: bool(response.failure)
            )
        ]
        for streak, next_streak in zip(streaks, streaks[1:] + [None]):
            if streak[0].failure:
                start = streak[0].fetched_at
                end = next_streak and next_streak[0].fetched_at
                is_transient = len(streak) == 1 and end is not None
                yield streak[0].response_id, name, start, len(streak), end, end and (
                    end - start
                ) // SECOND, is_transient


def repeated_payloads(dataset):
    non_empty = [response for response in dataset.responses if response.records]
    for original, *duplicates in group_by(
        non_empty, lambda response: (response.endpoint, response.body)
    ).values():
        for ordinal, duplicate in enumerate(duplicates, start=1):
            delay = (duplicate.fetched_at - original.fetched_at) // SECOND
            yield duplicate.response_id, duplicate.endpoint, original.response_id, ordinal, delay, len(
                duplicate.records
            )


def late_arriving_orders(dataset):
    arrivals = {
        record.key[0]: record.time for record in reversed(dataset.accepted("orders"))
    }
    children = [
        record
        for name in ("order_items", "payments", "feedback")
        for record in dataset.accepted(name)
    ]
    for order_id, order_children in group_by(
        children, lambda record: record.values["order_id"]
    ).items():
        arrival = arrivals.get(order_id)
        early_times = [
            record.time
            for record in order_children
            if arrival is None or record.time < arrival
        ]
        if (
            early_times
            and order_id is not None
            and (order_id, 0) not in dataset.stored["orders"]
        ):
            yield order_id, min(early_times), arrival, len(early_times), arrival and (
                arrival - min(early_times)
            ) // SECOND


def api_topic_reconciliation(dataset):
    for name in TOPICS:
        api_hashes, topic_hashes = (
            {r.key: r.hash for r in records}
            for records in (dataset.valid(name), dataset.streamed(name))
        )
        for key in {*api_hashes, *topic_hashes}:
            api = api_hashes.get(key)
            topic = topic_hashes.get(key)
            status = (
                "api_only"
                if not topic
                else "topic_only" if not api else "same" if api == topic else "differs"
            )
            yield name, *key, api, topic, status


def read_order_item_topic(dataset):
    for m in dataset.messages:
        if m.topic == "order_items":
            values = [None] * 7 if m.failure else m.record.values.values()
            yield m.partition_no, m.msg_offset, m.msg_time, not m.failure, *values


def stream_upsert_orders(dataset):
    return table_rows(
        apply_upserts(dataset.stored["orders"], dataset.streamed("orders"))
    )


def stream_topics_to_staging(dataset):
    for name in TOPICS:
        last_times = {record.key: record.time for record in dataset.streamed(name)}
        for key, row in apply_upserts(
            dataset.stored[name], dataset.streamed(name)
        ).items():
            yield name, *key, row["order_id"], row["md5_hash"], last_times.get(key)


def stream_new_payments(dataset):
    return {
        tuple(r.row.values())
        for r in dataset.streamed("payments")
        if r.hash not in dataset.known_hashes
    }


def stream_dead_letters(dataset):
    for m in dataset.messages:
        if m.failure:
            yield m.topic, m.partition_no, m.msg_offset, m.msg_time, m.failure, m.record and sent_name(
                m.record.bad[0]
            )


def stream_order_payment_match(dataset):
    payments = group_by(dataset.streamed("payments"), lambda record: record.key[0])
    for order in dataset.streamed("orders"):
        for payment in payments[order.key[0]]:
            if (
                timedelta(minutes=-10)
                <= payment.time - order.time
                <= timedelta(hours=24)
            ):
                details = (
                    order.key[0],
                    order.time,
                    payment.time,
                    payment.key[1],
                    payment.values["payment_value"],
                )
                yield *order.position[1:], *payment.position[1:], *details


def stream_seller_sales(dataset):
    for seller, rows in group_by(
        apply_upserts({}, dataset.streamed("order_items")).values(),
        lambda r: r["seller_id"],
    ).items():
        if seller is not None:
            state = dataset.stored["sellers"].get((seller, 0), {}).get("seller_state")
            yield seller, state, len(rows), _revenue(rows), max(
                row["dv_load_timestamp"] for row in rows
            )


def linked_user_accounts(dataset):
    def get_match_keys(row):
        normalized = {
            (column, (row[column] or "").strip(" ").lower())
            for column in ("user_name", "email")
        }
        return {key for key in normalized if key[1]} - {("email", "none@example.com")}

    unvisited = {
        row["user_name"]: get_match_keys(row)
        for row in dataset.stored["users"].values()
    }
    users_by_key = group_by(
        [(key, name) for name, keys in unvisited.items() for key in keys],
        lambda pair: pair[0],
    )
    while unvisited:
        component, frontier = [], [next(iter(unvisited))]
        while frontier:
            name = frontier.pop()
            if name in unvisited:
                component.append(name)
                frontier += [
                    neighbor
                    for key in unvisited.pop(name)
                    for _, neighbor in users_by_key.pop(key, [])
                ]
        component_id = min(component)
        yield from ((name, component_id, len(component)) for name in component)
