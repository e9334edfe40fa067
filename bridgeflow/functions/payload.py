"""Column expressions over the transfer payload (``bridgeData`` JSON).

The payload is parsed once per row with ``from_json`` into a struct of text
fields; every derived column comes from that struct. JSON numbers and booleans
arrive as their literal text, so large integers keep all their digits until
they are cast. A NULL, truncated or non-object payload yields NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bridgeflow.constants import ZERO_ADDRESS

# Payload keys extracted by staging, read as text.
PAYLOAD_KEYS = (
    "transactionId",
    "bridge",
    "integrator",
    "referrer",
    "sendingAssetId",
    "receiver",
    "minAmount",
    "destinationChainId",
    "hasSourceSwaps",
    "hasDestinationCall",
)

PAYLOAD_DDL = ", ".join(f"`{k}` string" for k in PAYLOAD_KEYS)


def parse_payload(col: str | Column = "bridgeData") -> Column:
    """Struct of the payload keys as text; all NULL when the JSON is unusable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, PAYLOAD_DDL, {"allowSingleQuotes": "false"})


def payload_field(key: str, col: str | Column = "bridgeData") -> Column:
    """One payload key as text, for jobs that need a single key."""
    return parse_payload(col).getField(key)


def is_json_object(col: str | Column = "bridgeData") -> Column:
    """True when the text parses as a JSON object (false for NULL or broken text)."""
    c = F.col(col) if isinstance(col, str) else col
    # json_object_keys also takes single quotes, which the payload parser refuses.
    parsed = F.from_json(c, "map<string,string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(c).isNotNull() & parsed.isNotNull(), F.lit(False))


def to_double(text: Column) -> Column:
    """Decimal number, else NULL; words and suffixes that a cast accepts (``NaN``, ``Infinity``, ``1d``) are no numbers."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """Integer within 32 bits, else NULL."""
    return text.try_cast("int")


def to_boolean(text: Column) -> Column:
    return text.try_cast("boolean")


def is_zero_address(address: Column, zero_address: str = ZERO_ADDRESS) -> Column:
    """Never NULL: a NULL address is not the native-coin sentinel."""
    return address.eqNullSafe(F.lit(zero_address))
