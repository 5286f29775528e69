"""Helpers for building movement request test data."""

import json
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)


def install(asset_id, site, **data):
    return {
        "id": "i",
        "type": "montage",
        "destination": site,
        "data": {"sap": asset_id, **data},
    }


def make_removal_item(asset_id, site, **data):
    return {
        "id": "r",
        "type": "demontage",
        "destination": "KZ01",
        "data": {"sap": asset_id, "baseStation": site, **data},
    }


def body(*items):
    return json.dumps({"items": items})


def timestamp_at(**offset):
    return START_TIME + timedelta(**offset)


def make_request_row(request_id, *items, base_file=None, **offset):
    """Build a ``movement_requests`` row posted at the given offset from ``START_TIME``."""
    return request_id, timestamp_at(**offset), base_file, body(*items)
