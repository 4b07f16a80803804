"""City list parsing, URL encoding and object storage keys for cities and observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.times import format_compact_timestamp

LAKE_FOLDER = "weather"
SNAPSHOT_FOLDER = "weather_data"

_MAX_NAME_BYTES = 240
_UNSAFE_NAME_CHARS = r"%/\\\x00-\x1f"


def split_comma_list(text: Column) -> Column:
    """Split a comma-separated list and trim whitespace, dropping blank entries but keeping duplicates."""
    stripped = F.transform(
        F.split(text, ","), lambda entry: F.regexp_replace(entry, r"(?U)^\s+|\s+\z", "")
    )
    return F.array_remove(stripped, "")


def encode_query_value(text: Column) -> Column:
    """Percent-encode the text as UTF-8 for use in a URL query string."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def city_slug(city: Column | str) -> Column:
    """Lowercase the city name and replace spaces with underscores, without trimming or removing accents."""
    return F.lower(F.replace(city, F.lit(" "), F.lit("_")))


def to_path_segment(name: Column) -> Column:
    """Convert a name to a single path segment, escaping unsafe characters and hashing overlong names."""

    def escape_token(token: Column) -> Column:
        return F.when(
            token.rlike(f"^[{_UNSAFE_NAME_CHARS}]"), F.concat(F.lit("%"), F.hex(token))
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        name, F.lit(f"[^{_UNSAFE_NAME_CHARS}]+|[{_UNSAFE_NAME_CHARS}]"), 0
    )
    segment = F.array_join(F.transform(tokens, escape_token), "")
    hashed = F.concat(F.lit("%%"), F.sha2(name, 256))
    return F.when(F.octet_length(segment) > _MAX_NAME_BYTES, hashed).otherwise(segment)


def snapshot_key(slug: Column | str) -> Column:
    """Build the object key for a city's snapshot."""
    return F.concat(F.lit(f"{SNAPSHOT_FOLDER}/"), slug, F.lit(".json"))


def lake_folder() -> Column:
    """Build the data lake partition path from a row's `source`, `dt` and `hour`."""
    return F.concat(
        F.lit(f"{LAKE_FOLDER}/source="),
        "source",
        F.lit("/dt="),
        "dt",
        F.lit("/hour="),
        "hour",
    )


def lake_object_prefix(batch_time: Column | str) -> Column:
    """Build the key prefix for objects written to a row's partition by the batch started at `batch_time`."""
    return F.concat(
        lake_folder(), F.lit("/batch_"), format_compact_timestamp(batch_time)
    )
