"""Build API requests from the collector configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.names import split_comma_list, encode_query_value
from skytally.operators.joins import LookupTable

DEFAULT_CITY = "Tan Orvel City"
DEFAULT_INTERVAL_SEC = 300

_PROVIDER_BUCKETS = 4


def explode_city_lists(runs: DataFrame, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Explode each run's city list into rows numbered from 1. A null list falls back to the default city."""
    cities = split_comma_list(F.coalesce("city_list", F.lit(default_city)))
    return runs.select("run_id", F.posexplode(cities).alias("position", "city")).select(
        "run_id", (F.col("position") + 1).alias("entry_no"), "city"
    )


def cross_join_providers(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Cross join `df` with `providers`.

    Providers are a small configuration table that does not grow with data volume. Its size is still
    checked, and it is broadcast only if it is small enough.
    """
    bucketed_providers = providers.withColumn(
        "lot", F.pmod(F.hash(*providers.columns), F.lit(_PROVIDER_BUCKETS))
    )
    replicated_rows = df.withColumn(
        "lot", F.explode(F.lit(list(range(_PROVIDER_BUCKETS))))
    )
    return (
        LookupTable(bucketed_providers, ["lot"])
        .attach(replicated_rows, how="inner")
        .drop("lot")
    )


def build_requests(
    runs: DataFrame, providers: DataFrame, default_city: str = DEFAULT_CITY
) -> DataFrame:
    """Build one request per city list entry and provider. The URLs contain no credentials."""
    url = F.concat_ws("", "url_prefix", encode_query_value(F.col("city")), "url_suffix")
    requests = cross_join_providers(explode_city_lists(runs, default_city), providers)
    return requests.select("run_id", "entry_no", "source", "city", url.alias("url"))
