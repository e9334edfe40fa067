"""Fixed values the models rely on.

These are business constants of the workload, not tuning knobs: operators take
them as default arguments so callers can override them.
"""

import datetime as _dt

# The sentinel asset address that marks a chain's native coin: "0x" and 40 zeros.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Source chains accepted by the staging check, in their declared order.
ACCEPTED_CHAINS = (
    "arbitrum",
    "gnosis",
    "mantle",
    "megaeth",
    "apechain",
    "bob",
    "sophon",
    "kaia",
    "stable",
)

# Labels of the fear-and-greed index accepted by the staging check.
SENTIMENT_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")

# Decimals assumed for a token missing from the decimals lookup.
DEFAULT_DECIMALS = 18

# Constant USD-per-EUR rate and the calendar it covers (both ends inclusive),
# used only when the FX feed yields no usable observation.
FALLBACK_EUR_USD_RATE = 1.082
FALLBACK_FX_START = _dt.date(2026, 1, 25)
FALLBACK_FX_END = _dt.date(2026, 2, 15)
