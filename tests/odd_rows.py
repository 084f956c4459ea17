"""Generate a small, skewed lab dataset of edge cases, where one value of each key accounts for a third of the rows.

All data is synthetic, including the deliberately malformed timestamps, numbers and JSON.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

NAMES = [
    *(None, "", " ", "Ada", " ada ", "ADA", "line\nbreak", "x" * 120),
    *('O\'Neil, "Bo"', "Zoë", "李", "\U0001d538", "～"),
]
TEST_NAMES = [
    None,
    "",
    "Glucose",
    " glucose ",
    "Hemoglobin A1c",
    "VLDL",
    "HDL",
    "Rapid Flu",
    "Urine Protein",
    "Other",
]
NUMBERS = [
    *(None, "", "nan", "inf", "3d", "4,7", "<5", "Negative"),
    *(" 7\t", "+.5", "1.", "-2.5e1", "0.125", "1.005", "1e9", "99"),
]
# Includes New York's DST transitions: 02:30 on 9 March 2025 does not exist in that time zone.
TIMES = [
    *(
        None,
        "",
        "soon",
        "2025-02-30",
        "2025-01-01T24:00",
        "2025-1-1",
        "2025-01-01Z",
        "2025-06-30",
        "2025-07-01",
    ),
    *(
        "2025-03-09T01:30",
        "2025-03-09 02:30:00",
        "2025-11-02T01:30:00.5",
        "\xa02026-06-30T00:00:00.000001\n",
    ),
    *(
        "2026-01-01T01:00:00+05:30",
        "2025-12-31T23:00-05:00",
        "2026-06-01T12:00Z",
        "2026-06-24",
        "2026-07-09",
    ),
    *("2026-02-15", "2026-04-02T08:00"),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '"ok"',
    "<html>",
    '[{"id": 1}',
    '{"id": 1} trailing',
    '[{"id": 1}]]',
    "{'id': 1}",
]


class EdgeCaseGenerator:
    """Generates random rows for every listing, reproducible from a seed."""

    def __init__(self, seed, size=150):
        self._random = random.Random(seed)
        self._size = size

    def listings(self):
        unique_key_factories = {
            "lab_users": self._user,
            "archived_results": self._archived,
            "students": self._student,
        }
        duplicate_key_factories = {
            "patients": self._patient,
            "care_assignments": self._assignment,
            "lab_orders": self._order,
            "lab_results": self._result,
            "invoices": self._invoice,
        }
        retry_factories = {
            "order_requests": self._request,
            "record_patches": self._patch,
            "api_payloads": self._payload,
        }
        tables = {
            name: [factory(row_id) for row_id in range(1, 36)]
            for name, factory in unique_key_factories.items()
        }
        tables["test_types"] = [self._test_type(row_id) for row_id in range(1, 9)]
        tables |= {
            name: [factory() for _ in range(self._size)]
            for name, factory in duplicate_key_factories.items()
        }
        for name, factory in retry_factories.items():
            rows = [factory(row_id) for row_id in range(1, self._size)]
            tables[name] = rows + rows[::7] + rows[:1] * (self._size // 2)
            self._random.shuffle(tables[name])
        return tables

    def _any(self, *options):
        return self._random.choice(options)

    def _id(self, max_id=40):
        return self._any(
            None, 1, 1, *(self._random.randint(2, max_id) for _ in range(3))
        )

    def _code(self, *codes):
        code = self._any(*codes)
        return self._any(
            None, "", code, code, code, code.upper(), f" {code}", f"{code}\xa0"
        )

    def _ids(self, *columns):
        return {column: self._id() for column in columns}

    def _each(self, options, *columns):
        return {column: self._any(*options) for column in columns}

    def _moment(self):
        return datetime(2025, 3, 9) + timedelta(minutes=30 * self._random.randrange(12))

    def _user(self, user_id):
        username = self._any(
            None,
            "doc1",
            "doc2",
            "Doc3",
            "nurse1",
            "nurse2",
            " nurse",
            "patient1",
            "patient2",
            "x",
        )
        account = {
            "user_id": user_id,
            "username": username,
            "role": self._code("doctor", "nurse", "patient"),
        }
        text_fields = self._each(NAMES, "first_name", "last_name", "status")
        return account | text_fields | self._each(TIMES, "created_at", "updated_at")

    def _patient(self):
        profile = {
            "patient_id": self._any(None, self._random.randint(1, 300)),
            "user_id": self._id(300),
            "email": self._any(
                None, "none", self._code(*(f"{i}@lab.example" for i in range(20)))
            ),
            "current_status": self._code("inpatient", "outpatient"),
            "date_of_birth": self._any(
                *TIMES, "1950-07-01", "1990-01-01", "1990-01-01T08:00", "2031-01-01"
            ),
        }
        text_fields = self._each(
            NAMES, "first_name", "last_name", "gender", "allergies"
        )
        return (
            profile
            | text_fields
            | self._each(TIMES, "admission_date", "discharge_date")
        )

    def _assignment(self):
        return self._ids("doctor_user_id", "patient_user_id") | {
            "active": self._any(None, True, False)
        }

    def _test_type(self, test_type_id):
        test_type = {
            "test_type_id": test_type_id,
            "name": self._any(*TEST_NAMES),
            "result_type": self._code("numeric", "text"),
        }
        return test_type | self._each(
            NUMBERS, "unit", "normal_min", "normal_max", "critical_min", "critical_max"
        )

    def _order(self):
        order = {
            "ordered_at": self._any(*TIMES),
            "priority": self._code("routine", "urgent"),
            "status": self._code("draft", "in_progress", "published", "cancelled"),
            "notes": self._any(*NAMES),
        }
        return order | self._ids("order_id", "patient_user_id", "ordered_by_doctor_id")

    def _result(self):
        result = {
            "result_id": self._id(200),
            "test_type_id": self._id(10),
            "value": self._any(*NUMBERS),
            "flag": self._code("normal", "abnormal", "high", "critical"),
            "publish_status": self._code("draft", "published"),
            "test_name": self._any(*TEST_NAMES),
            "result_type": self._code("numeric", "numeric", "text"),
            "order_status": self._code("draft", "published"),
        }
        return (
            result
            | self._ids(
                "order_id", "performed_by", "doctor_reviewed_by", "patient_user_id"
            )
            | self._each(
                TIMES,
                "performed_at",
                "doctor_reviewed_at",
                "published_at",
                "ordered_at",
            )
            | self._each([None, float("nan"), 0.5, 7.0], "critical_min", "critical_max")
            | self._each(
                NAMES, "unit", "performed_by_name", "reviewed_by_name", "doctor_name"
            )
        )

    def _invoice(self):
        invoice = {
            "run_no": self._any(1, 2, 5),
            "total": self._any(*NUMBERS),
            "status": self._code("paid", "unpaid", "partially_paid", "written-off"),
        }
        ids = self._ids("invoice_id", "order_id", "patient_user_id", "patient_id")
        return invoice | ids | self._each(TIMES, "created_at", "updated_at", "paid_at")

    def _request(self, request_id):
        return {
            "request_id": request_id,
            "sent_at": self._moment(),
            "patient_user_id": self._id(),
            "test_type_ids": self._any(
                None, [], *([self._id(10) for _ in range(size)] for size in (1, 3, 5))
            ),
            "order_id": self._any(None, self._id()),
        } | self._each(NAMES, "priority", "notes")

    def _patch(self, patch_id):
        patch = {
            "patch_id": patch_id,
            "sent_at": self._moment(),
            "entity": self._any("order", "order", "result", "user", "Order"),
            "status": self._code("draft", "published", "cancelled"),
        }
        ids = self._ids("order_id", "result_id", "user_id", "performed_by")
        return (
            patch
            | ids
            | self._each(
                [None, None, "", " x", "y"], "role", "value", "flag", "publish_status"
            )
        )

    def _payload(self, payload_id):
        dataset = self._any("orders", "invoices", "results", "ward_feed", "a/b c_feed")
        run_no = self._any(1, 2, 3, 7)
        factory = (
            self._measurement
            if dataset.endswith("_feed")
            else lambda: self._record(run_no)
        )
        invalid_items = [None, 5, [factory()], json.dumps(factory())]
        items = [
            self._any(factory(), factory(), factory(), *invalid_items)
            for _ in range(self._any(0, 2, 5))
        ]
        envelopes = [items, items, factory(), {"data": items}]
        envelopes += [
            {"results": items, "data": [factory()]},
            {"results": 5, "data": items},
        ]
        body = json.dumps(self._any(*envelopes), indent=self._any(None, 1))
        return {
            "payload_id": payload_id,
            "run_no": run_no,
            "dataset": dataset,
            "fetched_at": self._moment(),
            "http_status": self._any(None, 500, *[200] * 10),
            "body": self._any(self._any(*MALFORMED_BODIES), *[body] * 6),
        }

    def _record(self, run_no):
        key_fields = {
            1: ["id", "order_id"],
            2: ["uuid", "result_id"],
            3: ["ref"],
            7: ["_id"],
        }[run_no]
        record = self._each(
            [None, " ", "nan", "None", "NULL", 1, 1.0, " 1 ", "1.0", 2.5, 3, 4, 5],
            *key_fields,
            "patient_id",
        )
        record["amount"] = self._any(
            None, 12.0, " 0.0000000005 ", 1e-7, "1e3", "unknown" if run_no == 2 else 3
        )
        record |= self._each(
            [None, True, [1, "é"], {"a": None}, " Paid\t"], "status", "critical_flag"
        )
        record["created_at"] = self._any(*TIMES)
        return {
            self._any(name, name.upper(), f" {name}\xa0"): value
            for name, value in record.items()
        }

    def _measurement(self):
        box = {"row": {"slot": 3}, "tags": ["a", {"b": 1}]}
        sample = self._any(None, {}, {"drawTime": self._any(*TIMES), "box": box})
        fields = {
            "sample": sample,
            "updated": self._any(*TIMES),
            "reading": self._any(*NUMBERS, 1.5, 2, False),
            "fluid": 4,
            "Analyte": self._any(*TEST_NAMES, 12.0),
            "note": '{"looks": "nested"}',
        }
        return dict(self._random.sample(list(fields.items()), self._any(0, 4, 6, 6)))

    def _archived(self, result_id):
        return {
            "result_id": result_id,
            "order_id": self._id() or 1,
            "test_name": self._any(*TEST_NAMES[1:-1], "Retired"),
            "value": self._any(None, Decimal("7.00"), Decimal("0.13"), Decimal("1.01")),
            "performed_at": self._moment(),
        } | self._each(NAMES, "unit", "flag")

    def _student(self, row_number):
        return {
            "id": row_number * 3,
            "name": self._any(*NAMES, "James", "James"),
            "lastname": self._any(*NAMES, "Smith", "smith"),
            "age": self._any(None, 17, 18, 19, 22),
            "grade": self._any(None, "A", "a", "B", "incomplete work"),
            "major": self._any(*NAMES, *["Statistics"] * 5),
        }
