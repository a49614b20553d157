"""Shared constants and default parameters of the swap jobs.

Values below must match the on-chain world they describe (event topics,
protocol names, directions) or are the jobs' documented defaults.
"""

from __future__ import annotations

# Swap event topic0 values (Keccak-256 of the event signatures), lower-case.
# V2 layout: Swap(address indexed sender, uint amount0In, uint amount1In,
#                 uint amount0Out, uint amount1Out, address indexed to)
V2_SWAP_TOPIC = "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822"
# V3 layout: Swap(address indexed sender, address indexed recipient, int256 amount0,
#                 int256 amount1, uint160 sqrtPriceX96, uint128 liquidity, int24 tick)
V3_SWAP_TOPIC = "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"

# Supported protocols and the log layout ("family") each one emits.
PROTOCOL_FAMILY = {
    "uniswap_v2": "v2",
    "uniswap_v3": "v3",
    "camelot_v3": "v3",
    "aerodrome_slipstream": "v3",
    "pharaoh_v3": "v3",
}
SUPPORTED_PROTOCOLS = tuple(PROTOCOL_FAMILY)
FAMILY_TOPIC = {"v2": V2_SWAP_TOPIC, "v3": V3_SWAP_TOPIC}
# Amount words per Swap log: four uint256 for V2; five words for V3
# (amount0, amount1, sqrtPriceX96, liquidity, tick).
FAMILY_WORDS = {"v2": 4, "v3": 5}

# Trade directions.
DIR_0_TO_1 = "0_to_1"
DIR_1_TO_0 = "1_to_0"
DIR_UNKNOWN = "unknown"
KNOWN_DIRECTIONS = (DIR_0_TO_1, DIR_1_TO_0)

# Labelling thresholds.
DUST_USDC = 1.0
DUST_TOKEN = 1e-6
DUST_SWEEP_THRESHOLDS = (0.1, 0.5, 1.0, 5.0, 10.0)

# Ingest defaults.
LOOKBACK_BLOCKS = 1000
CHUNK_SIZE = 10
DEFAULT_CONFIRMATIONS = 12

# Inference defaults.
WILSON_Z = 1.96
BOOTSTRAP_REPLICATES = 800
BOOTSTRAP_SEED = 42
TOP_BUILDERS = 4

# Classifier defaults.
NOISE_SEED = 42
ORDERFLOW_SEED = 7
TEST_SHARE = 0.25
LOW_F1 = 0.7
