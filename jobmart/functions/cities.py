"""City display names: strip decorations, map alias groups, else capitalise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .levels import contains_any

# Alias groups in match order: fragments of the lower-cased text -> display name.
CITY_ALIASES = [
    ("Hà Nội", ["hà nội", "ha noi", "hanoi"]),
    ("Hồ Chí Minh", ["hồ chí minh", "ho chi minh", "hcm", "saigon"]),
    ("Đà Nẵng", ["đà nẵng", "da nang"]),
    ("Bắc Ninh", ["bắc ninh", "bac ninh"]),
    ("Hải Phòng", ["hải phòng", "hai phong"]),
    ("Cần Thơ", ["cần thơ", "can tho"]),
]
# Trailing "(mới)" marker and leading "tp." prefix, both case-insensitive.
NEW_SUFFIX = r"(?i)\s*\(mới\)$"
CITY_PREFIX = r"(?i)^tp\.?\s*"

# Leading and trailing white space of any kind.
TRIM_SPACE = r"(?U)^\s+|\s+$"

# Board B address rule: the first city named in the address, else the address.
ADDRESS_CITIES = ["Ho Chi Minh", "Ha Noi", "Da Nang"]


def clean_city(raw: Column) -> Column:
    n = F.regexp_replace(F.lower(raw), TRIM_SPACE, "")
    n = F.regexp_replace(F.regexp_replace(n, NEW_SUFFIX, ""), CITY_PREFIX, "")
    expr = None
    for name, fragments in CITY_ALIASES:
        cond = contains_any(n, fragments)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    capitalised = F.concat(F.upper(F.substring(n, 1, 1)), F.substring(n, 2, 1 << 30))
    return expr.otherwise(capitalised)


def city_from_address(address: Column) -> Column:
    expr = None
    for city in ADDRESS_CITIES:
        cond = address.contains(city)
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    return expr.otherwise(address)
