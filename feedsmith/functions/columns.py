"""Column expressions of the standardized listing table.

All of them are built-in Spark expressions, so a whole mapping compiles into
one whole-stage-codegen projection with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.schemas import NAME_LOCALES, nested

DEFAULT_ID_PREFIX = "GEN-"
DEFAULT_CURRENCY = "USD"

CITY_PATH = ("description", "trader", "address", "city")
TRADER_COUNTRY_PATH = ("description", "trader", "address", "country")
LOCATION_COUNTRY_PATH = ("location", "country")
STARS_PATH = ("rating", "stars")


def prefixed_id(key: Column | str, prefix: str = DEFAULT_ID_PREFIX) -> Column:
    """Published id: the prefix followed by the key as text, unchanged."""
    return F.concat(F.lit(prefix), _col(key).cast("string"))


def provider_id(key: Column | str) -> Column:
    """The source key carried as text, with no trimming or case change."""
    return _col(key).cast("string")


def locale_name(locales: Sequence[str] = NAME_LOCALES, name_col: str = "name") -> Column:
    """First non-null name among ``locales``; an empty string counts as present."""
    return F.coalesce(*[nested((name_col, loc)) for loc in locales])


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(col, F.lit(" "))


def compose_name(name: Column, city: Column) -> Column:
    """Join trimmed name and city with one space; a null part gives the other.

    ``concat_ws`` skips nulls, which gives the one-part cases for free; it
    returns ``""`` when both parts are null, hence the guard.
    """
    n, c = trim_spaces(name), trim_spaces(city)
    return F.when(n.isNull() & c.isNull(), F.lit(None).cast("string")).otherwise(F.concat_ws(" ", n, c))


def property_name(locales: Sequence[str] = NAME_LOCALES) -> Column:
    """Property name of a listing record: chosen locale name plus trader city."""
    return compose_name(locale_name(locales), nested(CITY_PATH))


def slugify(name: Column) -> Column:
    """Lower-case, dash-separated slug without transliteration.

    ``lower`` applies the full Unicode mapping, every run outside ``a-z0-9``
    becomes one dash and outer dashes go.  A null name stays null.
    """
    return F.btrim(F.regexp_replace(F.lower(name), r"[^a-z0-9]+", "-"), F.lit("-"))


def country_code() -> Column:
    """Upper-cased location country, else trader country; ``""`` blocks the fallback."""
    return F.upper(F.coalesce(nested(LOCATION_COUNTRY_PATH), nested(TRADER_COUNTRY_PATH)))


def default_currency(col: Column | str = "currency", default: str = DEFAULT_CURRENCY) -> Column:
    """Given currency unchanged, or the default when it is null."""
    return F.coalesce(_col(col), F.lit(default))


def star_rating() -> Column:
    """``rating.stars`` as a double, 0.0 when it or its parent is null."""
    return F.coalesce(nested(STARS_PATH).try_cast("double"), F.lit(0.0))


def usd_price(price: Column | None = None) -> Column:
    """Price column of the output: 0.0, or the feed price when one is given."""
    if price is None:
        return F.lit(0.0)
    return F.coalesce(price.try_cast("double"), F.lit(0.0))


def published() -> Column:
    return F.lit(True)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
