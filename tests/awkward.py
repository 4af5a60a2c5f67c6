"""A small synthetic dataset that exercises edge cases.

Columns have low cardinality, so ties and duplicates are common. One hot key accounts for a third of
each table, every nullable column contains nulls, and some text is deliberately malformed.
"""

import csv
import io
from datetime import UTC, date, datetime
from random import Random

import pyarrow.parquet as pq

GATEWAY_MSISDN = "9990000000001"
MSISDNS = [f"55501{i:02d}" for i in range(14)]
PAIRS = [
    "QORZAR",
    "VELQOR",
    "QORVEL",
    "VELBQL",
    "BQLCQL",
    "ZARDQL",
    "DQLVEL",
    "XQLYQL",
    "qorzar",
]
MONTH_END = datetime(2024, 3, 1, tzinfo=UTC)
