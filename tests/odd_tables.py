"""Generate a full set of small raw tables in which nearly every value is an edge case.

All names, addresses and phone numbers are synthetic, and the malformed values are intentional.
"""

from __future__ import annotations

import datetime
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scrubline.sources.dictionaries import DEFAULT_ALIASES
from scrubline.sources.tables import (
    ALL_TABLES,
    FOREIGN_KEYS,
    MOVEMENTS,
    ROW_NUMBER_COL,
    Table,
)
from tests.support import write_tables

BLANKS = [None, "", " ", "\t\u00a0\n", "\u3000"]

NUMBERS = [
    "0",
    "-0",
    "1",
    "2",
    "3",
    "5",
    "7",
    "18",
    "30",
    "31",
    "65",
    "65.5",
    "17.9",
    "100",
    "1990",
    "2015.9",
    "-1",
    "-25",
    "0.5",
    "1.5",
    "2.5",
    "-0.3",
    "-2.5",
    "0.1",
    "0.2",
    "3.1",
    "3.2",
    "2.675",
    "1.005",
    "12.5",
    "99999.5",
    "100000",
    "2850",
    "+4",
    ".5",
    "5.",
    "007",
    "1.20000E+02",
    "25e-1",
    " 12\u00a0",
    "10000001",
    "100000001",
    "1e15",
    "1e400",
    "1,250",
    "1,5",
    "1.2.3",
    "12d",
    "10%",
    "NaN",
    "Infinity",
    "0x10",
    "1_000",
    "١٢",
    "-",
    ".",
    "e5",
    "1 2",
    "#REF!",
]

DATES = [
    "2024-01-31",
    "2024-02-01",
    "2024-02-10",
    "2024-02-29",
    "2024-03-05",
    "2024-08-15",
    "2023-12-31",
    "2025-01-01",
    "05/03/2024",
    "5/3/2024",
    "05-03-2024",
    "17/02-2024",
    "02/22/2024",
    "2/22/2024",
    "13/13/2024",
    "31/04/2024",
    "04/31/2024",
    "2023-02-29",
    "2024-2-3",
    "2024/02/03",
    "16/03/24",
    "16-03-24",
    "1/3/50",
    "01/03/51",
    "02/22/24",
    "29/02/00",
    "00/01/2024",
    "1677-12-31",
    "1678-01-01",
    "31/12/2261",
    "01/01/2262",
    "1985-06-01",
    " 2024-02-20\n",
    "2024-03-08 00:00:00",
    "45213",
    "chưa rõ",
]

ADDRESSES = [
    '{"street": "1 A", "district": "Q1", "city": "Huế"}',
    '{"street": "2 B", "district": "Q2", "city": "Huế"',
    ' {"city": " x ", "street": ""}\n',
    '{"street": null, "City": "y"}',
    '{"street": "a", "street": "b"}',
    "{}",
    "{",
    '{"street": 12, "district": true, "city": {"a": [1, "b"]}}',
    '{"street": "\\u1ea1 \\"x\\""}',
    '{"a": {"b": 1}',
    '{"street": "a",}',
    '{"street": "a",',
    "{'street': 'a'}",
    '{"street": "a"} x',
    '{"street": "a"}{"city": "b"}',
    '{"street": "a"},{"city": "b"}',
    '{"street": "a"}]',
    '[{"street": "a"}]',
    '{"street": NaN}',
    '{"street": "a',
    "12",
    "null",
    '"text"',
    '{"street": "line\nbreak"}',
]

CATEGORIES = ["Bao bì", "bao bì", "Cơ khí", "Zinc"]
PERSON_NAMES = [
    "nguyễn  văn\u00a0an",
    " ĐẶNG THỊ Ý ",
    "Lê Anh",
    "anne-marie o'neil",
    "an nguyen",
    " AN NGUYEN",
    "an  nguyen",
]
TEXT_VALUES_BY_FIELD = {
    "full_name": PERSON_NAMES,
    "salesperson": PERSON_NAMES,
    "region": ["HN", " hà nội\t", "Hà Nội", "Ha  Noi", " Huế "],
    "gender": ["M", "NỮ", "Nam", " khác"],
    "education": ["thpt", "ĐẠI HỌC", "Trung cấp"],
    "membership_tier": ["GOLD", "Silver", " diamond "],
    "status": [
        "returned",
        "Returned",
        " returned",
        "COMPLETED",
        "cancelled",
        " Cancelled",
        "pending",
        "active",
    ],
    "currency": ["VND", "VND", "vnd ", "USD", " usd", "EUR"],
    "email": [
        "an@post.example",
        "Ân@Post.example",
        " đạt@a@b ",
        "@post.example",
        "bìnhbigpost.example",
        "BÌNHPOST.EXAMPLE",
        "bigpost.example",
        "post.example",
        "post.examplepost.example",
        "nobody",
        "😀épost.example.x",
        "xpost-example",
    ],
    "phone": [
        "0900000001",
        "+84 900.000-001",
        "84900000002",
        "900000003",
        "849000000",
        "100000000",
        "0100000000",
        "+8490000",
        "(090) 0000004",
        "+84abcdefghi",
        "-.",
    ],
    "supplier_name": [
        "cty tnhh gốm sứ hoa sen",
        "CÔNG TY CP GỐM SỨ HOA SEN",
        "Gom Su Hoa Senn",
        "Gom Su Hoa Sennnn",
        "ncc  xd-abc abc",
        "Nhà Phân Phối Nhanh",
        "Cty TNHH",
        "cty cty",
        "Thép Sao Mai.",
        "Thép Sao Mao",
        "!!!",
    ],
    "payment_terms": [
        "Net 30",
        "60 hoặc 30",
        "net60",
        "CASH",
        "Trả Ngay",
        " theo hợp đồng ",
        "NET30",
    ],
    "is_active": ["TRUE", " 1", "1.0", "HOẠT ĐỘNG", "Hoạt động", "false", "0", "có"],
    "movement_type": [
        "IN",
        " nhập kho",
        "Out",
        "XUẤT",
        "out",
        "trả hàng",
        "adj",
        "ADJUSTMENT",
        "chuyển",
    ],
    "shipping_address": ADDRESSES,
    "category": CATEGORIES,
    "notes": [
        'say "hi", twice',
        "a\r\nb",
        "a\rb",
        " padded ",
        "back\\slash\\",
        "#first",
        "dài " * 2000,
    ],
}
DEFAULT_TEXT_VALUES = ["A", "a", "Ả ", "B"]

# Close to the largest parseable number, so that multiplying two values overflows a bigint.
LARGE_NUMBER = "999999999999999"


def write_edge_case_tables(output_dir: Path, seed: int = 0, num_rows: int = 150) -> str:
    rng = random.Random(seed)
    row_counts = {
        table: 4 * num_rows if table == MOVEMENTS else num_rows for table in ALL_TABLES
    }
    write_tables(
        output_dir,
        {table: _records(rng, table, count) for table, count in row_counts.items()},
    )
    aliases = {**DEFAULT_ALIASES, "salesperson": {"An Nguyễn": ("an nguyen",)}}
    order_date = datetime.datetime(2024, 1, 10)
    extra_tables = {
        "value_aliases": [
            {"field_name": field, "spelling": spelling, "canonical": canonical}
            for field, values in aliases.items()
            for canonical, spellings in values.items()
            for spelling in spellings
        ],
        "mail_domains": [
            {"try_order": 7, "mail_domain": "post.example"},
            {"try_order": 2, "mail_domain": "bigpost.example"},
        ],
        "part": [{"p_partkey": key} for key in range(5)],
        "customer": [
            {"c_custkey": n, "c_acctbal": value}
            for n, value in enumerate([-1.0, 0.0, None, float("nan")])
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([0, 1, 9, None]),
                "o_orderstatus": rng.choice(["O", "F", "o", None]),
                "o_totalprice": rng.choice([1.0, 0.0, None, float("nan")]),
                "o_orderdate": rng.choice([order_date, order_date, None]),
            }
            for key in range(30)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(35),
                "l_partkey": rng.choice([0, 1, 9, None]),
                "l_linenumber": rng.choice([1, 2, 3, None]),
                "l_shipdate": rng.choice(
                    [order_date, order_date - datetime.timedelta(seconds=1), None]
                ),
            }
            for _ in range(120)
        ],
    }
    for name, records in extra_tables.items():
        pq.write_table(pa.Table.from_pylist(records), output_dir / f"{name}.parquet")
    return str(output_dir)


def _records(rng: random.Random, table: Table, num_rows: int) -> list[dict]:
    """Generate records in random order, with exact duplicates, near-duplicates and gaps in the row numbers."""
    candidates = {
        field: _get_candidate_values(table, field, num_rows) for field in table.fields
    }
    records: list[dict] = []
    for index in range(num_rows):
        record = {
            name: rng.choice(BLANKS if rng.random() < 0.1 else values)
            for name, values in candidates.items()
        }
        if records and rng.random() < 0.2:
            changed_col = rng.choice([ROW_NUMBER_COL, *table.fields[1:3]])
            record = {**rng.choice(records), changed_col: record.get(changed_col)}
        records.append({**record, ROW_NUMBER_COL: 7 * index + rng.randrange(7)})
    rng.shuffle(records)
    return records


def _get_candidate_values(table: Table, field: str, num_rows: int) -> list[str]:
    if field == table.id:
        return [f"K{n}" for n in range(num_rows // 2)]
    if any(fk.child == table and fk.column == field for fk in FOREIGN_KEYS):
        return ["K1"] * 10 + [f"K{n}" for n in range(15)] + ["k2", " K3", "missing"]
    if field in table.numbers:
        return NUMBERS if table == MOVEMENTS else [*NUMBERS, LARGE_NUMBER, LARGE_NUMBER]
    if field in table.dates:
        return DATES
    texts = TEXT_VALUES_BY_FIELD.get(field, DEFAULT_TEXT_VALUES)
    return texts * 4 + [unicodedata.normalize("NFD", text) for text in texts]
