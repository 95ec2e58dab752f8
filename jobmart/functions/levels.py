"""Job-level normalisation as ordered keyword rules compiled to one CASE expression.

A rule fires when any of its fragments occurs anywhere in the (lower-cased) text;
the first firing rule gives the label. Fragments are plain substrings, matched
with ``contains`` so no regular-expression escaping is involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-class rules, first version: level text rules, then title text rules.
V1_LEVEL_RULES = [
    ("Fresher", ["fresher", "intern", "thực tập", "mới", "graduate", "entry"]),
    ("Junior", ["junior", "jr", "nhân viên", "staff", "associate", "developer", "lập trình viên"]),
    ("Middle", ["middle", "mid", "senior staff", "trung cấp", "experienced"]),
    ("Senior", ["senior", "sr", "expert", "principal", "chuyên viên", "cao cấp"]),
    ("Leader", ["lead", "leader", "tech lead", "team lead", "trưởng", "quản lý", "manager",
                "head", "chief", "director", "vp", "cto", "phó phòng"]),
]
V1_TITLE_RULES = [
    ("Fresher", ["intern", "fresher", "thực tập"]),
    ("Junior", ["junior", "jr", "nhân viên", "developer", "lập trình viên"]),
    ("Middle", ["middle", "mid", "trung cấp"]),
    ("Senior", ["senior", "sr", "principal", "chuyên viên cao cấp"]),
    ("Leader", ["lead", "leader", "manager", "head", "director", "trưởng", "quản lý", "phó phòng"]),
]

# Five-class rules, second version: level rules, title rules, then years of experience.
V2_LEVEL_RULES = [
    ("Fresher", ["fresher", "intern", "thực tập", "mới", "graduate", "entry"]),
    ("Junior", ["junior", "jr", "nhân viên", "staff", "associate"]),
    ("Middle", ["middle", "mid", "senior staff", "trung cấp", "experienced"]),
    ("Senior", ["senior", "sr", "expert", "principal", "chuyên viên", "cao cấp"]),
    ("Leader", ["lead", "leader", "tech lead", "team lead", "trưởng", "quản lý", "manager",
                "head", "chief", "director", "vp", "cto"]),
]
V2_TITLE_RULES = [
    ("Fresher", ["intern", "fresher", "thực tập"]),
    ("Junior", ["junior", "jr"]),
    ("Senior", ["senior", "sr", "principal"]),
    ("Leader", ["lead", "leader", "manager", "head", "director"]),
]
# Upper bounds (exclusive) on years of experience, then the label beyond the last.
V2_YEAR_BANDS = [(1, "Fresher"), (2, "Junior"), (5, "Middle"), (8, "Senior")]
V2_YEAR_TOP = "Leader"

# Seven-class rules: each rule has level fragments and title fragments; either fires it.
V3_RULES = [
    ("Intern", ["intern", "thực tập"], ["intern", "thực tập"]),
    ("Fresher", ["fresher", "mới", "graduate", "entry"], ["fresher", "mới", "graduate", "entry"]),
    ("Lead", ["lead", "leader", "tech lead", "team lead", "trưởng", "quản lý", "product owner",
              "delivery lead"],
     ["lead", "leader", "trưởng nhóm", "delivery lead", "product owner"]),
    ("Manager", ["manager", "head", "chief", "director", "vp", "cto", "phó phòng", "giám đốc"],
     ["manager", "head", "chief", "director", "vp", "cto", "phó phòng", "giám đốc", "manage",
      "trưởng phòng"]),
    ("Senior", ["senior", "sr", "expert", "principal", "chuyên viên", "cao cấp", "architect"],
     ["senior", "sr", "expert", "principal", "cao cấp", "architect"]),
    ("Middle", ["middle", "mid", "senior staff", "trung cấp", "experienced"],
     ["middle", "mid", "trung cấp"]),
    ("Junior", ["junior", "jr", "nhân viên", "staff", "associate", "developer", "lập trình viên"],
     ["junior", "jr", "nhân viên", "staff", "associate", "developer", "lập trình viên", "kỹ sư",
      "engineer", "chuyên viên"]),
]
V3_DEFAULT = "Junior"
NOT_SPECIFIED = "Not Specified"


def contains_any(text: Column, fragments: list[str]) -> Column:
    return reduce(lambda acc, f: acc | text.contains(f), fragments[1:], text.contains(fragments[0]))


def _chain(rules: list[tuple[str, Column]], default: Column) -> Column:
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default) if expr is not None else default


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_label_v1(level: Column | str, title: Column | str) -> Column:
    lvl = F.lower(F.coalesce(_as_col(level), F.lit("")))
    ttl = F.lower(F.coalesce(_as_col(title), F.lit("")))
    rules = [(lab, contains_any(lvl, frs)) for lab, frs in V1_LEVEL_RULES]
    rules += [(lab, contains_any(ttl, frs)) for lab, frs in V1_TITLE_RULES]
    return _chain(rules, F.lit(NOT_SPECIFIED))


def level_label_v2(level: Column | str, title: Column | str,
                   years: Column | str | None = None) -> Column:
    raw = _as_col(level)
    lvl = F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("unknown")).otherwise(F.lower(raw))
    ttl = F.lower(F.coalesce(_as_col(title), F.lit("")))
    rules = [(lab, contains_any(lvl, frs)) for lab, frs in V2_LEVEL_RULES]
    rules += [(lab, contains_any(ttl, frs)) for lab, frs in V2_TITLE_RULES]
    if years is not None:
        y = _as_col(years)
        rules += [(lab, y < bound) for bound, lab in V2_YEAR_BANDS]
        rules += [(V2_YEAR_TOP, y.isNotNull())]
    return _chain(rules, F.lit(NOT_SPECIFIED))


def level_label_v3(level: Column | str, title: Column | str) -> Column:
    lvl = F.lower(F.coalesce(_as_col(level), F.lit("")))
    ttl = F.lower(_as_col(title))  # a null title matches nothing
    rules = [(lab, contains_any(lvl, lf) | contains_any(ttl, tf)) for lab, lf, tf in V3_RULES]
    return _chain(rules, F.lit(V3_DEFAULT))


LEVEL_RULE_SETS = {"v1": level_label_v1, "v3": level_label_v3}
