"""Synthetic network inventory data, small enough to reconcile by hand."""

from datetime import date

SNAPSHOT_DATE = date(2025, 2, 10)

REGISTER = [
    ("A1", "0", "Модуль VQRA", "B1", "NS01", SNAPSHOT_DATE),
    ("A2", "0", "модуль vqra", "B2", "NS01", SNAPSHOT_DATE),
    ("A2", "1", "Модуль VQRA", "B2", "NS01", SNAPSHOT_DATE),
    ("A3", "0", "Модем DVK2 B", "B3", "NS02", SNAPSHOT_DATE),
    ("A4", "0", "Модуль VQRA", "B4", "ns03", SNAPSHOT_DATE),
    (None, "0", "Модуль VQRA", "B5", "NS04", SNAPSHOT_DATE),
    ("A5", "0", None, "B6", "NS01", SNAPSHOT_DATE),
    ("A6", "0", "Модуль VQRA", "B7", "KZ01", SNAPSHOT_DATE),
    ("A7", "0", "Модуль VQRA", "B7", "KZ01", SNAPSHOT_DATE),
    ("A8", "0000", "Модуль VQRA", "B7", "NS01", SNAPSHOT_DATE),
    (None, None, None, None, None, SNAPSHOT_DATE),
]
TRANSPORT_HW = [
    ("NS01", "OKR", "VQRA"),
    ("NS02", "DVK2", None),
    ("NS02", "OKR", "DVK2 B"),
    ("XX09", None, "VQRA"),
    (None, None, "VQRA"),
    (None, None, None),
]
MATCH_RULES = [
    (0, "radio", "VQRA", "МОДУЛЬ"),
    (1, "modem", "DVK[0-9]", "DVK2"),
    (2, "chassis", "OKR", "OKR"),
    (3, "spare", "ZZZ", "VQRA"),
]
CATALOG = [(0, "DVK2"), (1, "DVK2 B"), (2, "VQRA"), (3, None), (4, "")]
RADIO_HW = [
    ("NS", "NS01", "VQRA a", SNAPSHOT_DATE),
    ("NS", "NS01", "VQRA a", SNAPSHOT_DATE),
    ("NS", "NS01", "VQRA b", SNAPSHOT_DATE),
    ("NS", "NS01", "FAN", SNAPSHOT_DATE),
    ("NS", "NS01", None, SNAPSHOT_DATE),
    ("XX", "XX09", "VQRA a", SNAPSHOT_DATE),
]
STOCK = [
    ("KZ01", "Модуль VQRA", "B7", "2", "P1", SNAPSHOT_DATE),
    ("KZ01", "Батарея", "B9", "3.0", None, SNAPSHOT_DATE),
    ("KZ01", "Кабель", "B8", "2.5", "P2", SNAPSHOT_DATE),
    ("KZ01", "Болт", "B0", "0", "P2", SNAPSHOT_DATE),
    ("K046", "Батарея", "B9", "1", "P3", SNAPSHOT_DATE),
]


def with_snapshot_date(rows, snapshot_date):
    """Return a copy of the rows with the snapshot date replaced."""
    return [(*row[:-1], snapshot_date) for row in rows]
