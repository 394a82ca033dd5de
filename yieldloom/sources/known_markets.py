"""Stablecoin and market seed data for a new deployment.

These are public contract addresses and launch blocks on chain ID 42161. Case matters, because some
views match addresses exactly. Jobs never read these lists directly, only the tables they seed.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from yieldloom.sources.schemas import ASSETS, MARKETS

# Token address, symbol, decimals.
STABLECOINS = (
    ("0xaf88d065e77c8cC2239327C5EDb3A432268e5831", "USDC", 6),
    ("0xFd086bC7CD5C481DCC9C85ebE478A1C0b69FCbb9", "USDT", 6),
    ("0xFF970A61A04b1cA14834A43f5dE4533eBDDB5CC8", "USDC.e", 6),
    ("0xDA10009cBd5D07dd0CeCc66161FC93D7c9000da1", "DAI", 18),
    ("0x7dfF72693f6A4149b17e7C6314655f6A9F7c8B33", "GHO", 18),
)

AAVE_POOL = "0x794a61358d6845594f94dc1db02a252b5b4814ad"

# Symbol -> (aToken address, variable debt token address, launch block).
AAVE_RESERVES = {
    "DAI": (
        "0x82E64f49Ed5EC1bC6e43DAD4FC8Af9bb3A2312EE",
        "0x8619d80FB0141ba7F184CbF22fd724116D9f7ffC",
        10,
    ),
    "USDC": (
        "0x724dc807b04555b71ed48a6896b6F41593b8C637",
        "0xf611aEb5013fD2c0511c9CD55c7dc5C1140741A6",
        10,
    ),
    "USDC.e": (
        "0x625E7708f30cA75bfd92586e17077590C60eb4cD",
        "0xFCCf3cAbbe80101232d343252614b6A3eE81C989",
        10,
    ),
    "USDT": (
        "0x6ab707Aca953eDAeFBc4fD23bA73294241490620",
        "0xfb00AC187a8Eb5AFAE4eACE434F493Eb62672df7",
        10,
    ),
    "GHO": (
        "0xeBe517846d0F36eCEd99C735cbF6131e1fEB775D",
        "0x18248226C16BF76c032817854E7C83a2113B4f06",
        228027379,
    ),
}

COMPOUND_REWARD_PRICE_FEED = "0xe7C53FFd03Eb6ceF7d208bC4C13446c76d1E5884"

# Symbol -> (market contract address, launch block).
COMPOUND_MARKETS = {
    "USDC": ("0x9c4ec768c28520B50860ea7a15bd7213a9fF58bf", 122080500),
    "USDC.e": ("0xA5EDBDD9646f8dFF606d7448e414884C7d905dCA", 87335214),
    "USDT": ("0xd98Be00b5D27fc98112BdE293e487f8D4cA57d07", 223796350),
}

DOLOMITE_CONTRACT = "0x6Bd780E7fDf01D77e4d475c821f1e7AE05409072"
DOLOMITE_MARKET_NUMBERS = {"USDT": 5, "USDC": 17, "USDC.e": 2, "USDe": 54, "DAI": 1}

FLUID_LENDING_CONTRACT = "0xdF4d3272FfAE8036d9a2E1626Df2Db5863b4b302"
FLUID_VAULT_CONTRACT = "0xD6373b375665DE09533478E8859BeCF12427Bb5e"

SILO_LENS = "0xBDb843c7a7e48Dc543424474d7Aa63b61B5D9536"
SILO_LENT_COIN = "USDC.e"

SILO_LIST_SCHEMA = (
    "silo_address string, silo_name string, asset_symbol string, block_live bigint"
)

_ADDRESS_BY_SYMBOL = {symbol: address for address, symbol, _ in STABLECOINS}
_DECIMALS_BY_SYMBOL = {symbol: decimals for _, symbol, decimals in STABLECOINS}


def known_assets(spark: SparkSession) -> DataFrame:
    """Return the seed rows for the ``assets`` table."""
    return spark.createDataFrame(STABLECOINS, ASSETS.ddl)


def known_markets(spark: SparkSession, silos: DataFrame | None = None) -> DataFrame:
    """Return the seed rows for ``markets``, plus any ``silos`` (schema ``SILO_LIST_SCHEMA``)."""
    markets = spark.createDataFrame(list(_market_rows()), MARKETS.ddl)
    if silos is None:
        return markets
    silo_markets = silos.selectExpr(
        "silo_address AS market",
        "'silo' AS protocol",
        "silo_name AS market_name",
        f"'{SILO_LENS}' AS contract",
        f"'{_ADDRESS_BY_SYMBOL[SILO_LENT_COIN]}' AS underlying",
        "block_live",
        "asset_symbol",
    )
    return markets.unionByName(silo_markets, allowMissingColumns=True)


def _market_rows() -> Iterator[dict]:
    for symbol, (deposit_token, debt_token, launch_block) in AAVE_RESERVES.items():
        yield {
            "market": symbol.lower(),
            "protocol": "aave",
            "market_name": symbol.lower(),
            "contract": AAVE_POOL,
            "underlying": _ADDRESS_BY_SYMBOL[symbol],
            "decimals": _DECIMALS_BY_SYMBOL[symbol],
            "block_live": launch_block,
            "a_token": deposit_token,
            "v_token": debt_token,
        }
    for symbol, (contract, launch_block) in COMPOUND_MARKETS.items():
        yield {
            "market": contract,
            "protocol": "compound",
            "market_name": symbol,
            "contract": contract,
            "underlying": _ADDRESS_BY_SYMBOL[symbol],
            "block_live": launch_block,
            "price_feed": COMPOUND_REWARD_PRICE_FEED,
        }
    for symbol, market_id in DOLOMITE_MARKET_NUMBERS.items():
        yield {
            "market": str(market_id),
            "protocol": "dolomite",
            "market_name": symbol,
            "contract": DOLOMITE_CONTRACT,
        }
    yield {
        "market": "fluid",
        "protocol": "fluid",
        "contract": FLUID_LENDING_CONTRACT,
        "vault_contract": FLUID_VAULT_CONTRACT,
    }
