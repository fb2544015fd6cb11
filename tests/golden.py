"""A hand-sized hierarchy and ledger, made up for the test, whose results were worked out by hand.

Hierarchy rows 5 and 6 name the same pair on one line (counted twice); row 8
has no saved entry; row 9 is outside the reported group; row 10 has no label.
Ledger entry 1 has an unknown cost centre and entry 3 is from another year
(both still count), entry 6 has no amount, entry 7 is an orphan, entry 8 has
no key; entries 9 and 10 are staged.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

HIERARCHY_SCHEMA = (
    "source_pos bigint, hierarchy_key bigint, account_code string, cost_center string, "
    "statement_group string, level int, line_order bigint, line_label string"
)
HIERARCHY_ROWS = [
    (1, 1, "3101", "CC1", "DRG", 1, 10, "Receita Líquida"),
    (2, 1, "3101", "CC1", "DRG", 2, 11, "Vendas"),
    (3, 2, "3201", "CC1", "DRG", 1, 10, "Receita Líquida"),
    (4, 2, "3201", "CC1", "DRG", 2, 12, "Deduções"),
    (5, 3, "4101", "CC2", "DRG", 1, 20, "Despesas"),
    (6, 3, "4101", "CC3", "DRG", 1, 20, "Despesas"),
    (7, 3, "4101", "CC2", "DRG", 3, 21, "Pessoal"),
    (8, 4, "4101", "CC2", "DRG", 4, 22, "Bônus"),
    (9, 5, "1101", "CC1", "BAL", 1, 30, "Caixa"),
    (10, 6, "4201", "CC2", "DRG", 1, 40, None),
    (11, 7, "4301", "CC3", "DRG", 2, 23, "Viagens"),
]

LEDGER_SCHEMA = (
    "entry_id bigint, status string, entry_date date, hierarchy_key bigint, account_code string, "
    "account_desc string, cost_center string, amount decimal(18,2), created_at timestamp"
)


def _entry(i, status, day, key, account, desc, cc, amount):
    return (i, status, dt.date.fromisoformat(day), key, account, desc, cc,
            None if amount is None else D(amount), dt.datetime(2025, 1, 1) + dt.timedelta(hours=i))


LEDGER_ROWS = [
    _entry(0, "committed", "2025-01-10", 1, "3101", "Receita Líquida", "CC1", "1000000.00"),
    _entry(1, "committed", "2025-02-10", 1, "3101", "Receita Líquida", "CC9", "234567.89"),
    _entry(2, "committed", "2025-01-15", 2, "3201", "Receita Líquida", "CC1", "-1234.50"),
    _entry(3, "committed", "2024-12-31", 3, "4101", "Despesas", "CC2", "-500.00"),
    _entry(4, "committed", "2025-01-20", 5, "1101", "Caixa", "CC1", "70.00"),
    _entry(5, "committed", "2025-01-21", 6, "4201", None, "CC2", "-10.00"),
    _entry(6, "committed", "2025-01-22", 7, "4301", "Viagens", "CC3", None),
    _entry(7, "committed", "2025-01-23", 99, "9999", None, "CC1", "42.00"),
    _entry(8, "committed", "2025-01-24", None, "3101", None, "CC1", "5.00"),
    _entry(9, "pending", "2025-03-01", 1, "3101", "Receita Líquida", "CC1", "100.00"),
    _entry(10, "pending", "2025-03-02", 4, "4101", "Bônus", "CC2", "-200.00"),
]

EXPECTED_BALANCES = {
    ("1101", 5): D("70.00"),
    ("3101", 1): D("1234567.89"),
    ("3201", 2): D("-1234.50"),
    ("4101", 3): D("-500.00"),
    ("4201", 6): D("-10.00"),
    ("4301", 7): D("0.00"),
    ("9999", 99): D("42.00"),
}

# (label, order, level, total, formatted), in display order, depth 4.
EXPECTED_STATEMENT = [
    ("Receita Líquida", 10, 1, D("1233333.39"), "R$ 1.233.333,39"),
    ("Vendas", 11, 2, D("1234567.89"), "R$ 1.234.567,89"),
    ("Deduções", 12, 2, D("-1234.50"), "R$ -1.234,50"),
    ("Despesas", 20, 1, D("-1000.00"), "R$ -1.000,00"),
    ("Pessoal", 21, 3, D("-500.00"), "R$ -500,00"),
    ("Bônus", 22, 4, D("0.00"), "R$ 0,00"),
    ("Viagens", 23, 2, D("0.00"), "R$ 0,00"),
]

REQUEST_SCHEMA = (
    "request_id bigint, session_id string, form string, submitted_at timestamp, received_at timestamp, "
    "entry_date date, cost_center string, account_code string, hierarchy_key bigint, amount double"
)


def hierarchy(spark):
    return spark.createDataFrame(HIERARCHY_ROWS, HIERARCHY_SCHEMA)


def ledger(spark):
    return spark.createDataFrame(LEDGER_ROWS, LEDGER_SCHEMA)


def ledger_as_requests(spark):
    """The ledger rows re-read as entry-form requests (request_id = entry_id)."""
    rows = [
        (r[0], "s", "editor", r[8], r[8], r[2], r[6], r[3 + 1], r[3], None if r[7] is None else float(r[7]))
        for r in LEDGER_ROWS
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def request(spark, request_id, cost_center, account, key, amount, minute=0, form="editor"):
    at = dt.datetime(2025, 4, 1, 9, minute)
    return spark.createDataFrame(
        [(request_id, "s", form, at, at, dt.date(2025, 4, 1), cost_center, account, key, amount)], REQUEST_SCHEMA
    )
