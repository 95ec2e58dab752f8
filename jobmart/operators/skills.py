"""Skill overlap between a CV and a posting, as higher-order array expressions.

A posting skill matches when some CV skill contains it or is contained in it
(after trimming and lower-casing); arrays are short, so the quadratic test per
pair stays cheap and runs inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIM = r"(?U)^\s+|\s+$"
# What TRIM takes off, for btrim: it looks at a text's ends only, the pattern at every character.
SPACES = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def clean(s: Column) -> Column:
    return F.lower(F.regexp_replace(s, TRIM, ""))


def posting_skills(text: Column) -> Column:
    """Comma-separated skills text -> trimmed lower-case pieces, empties dropped."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), ","), clean), lambda s: s != "")


def cv_skills(arr: Column) -> Column:
    cleaned = F.transform(F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda s: s.isNotNull()), clean)
    return F.filter(cleaned, lambda s: s != "")


def skill_match(listed: Column, posting: Column) -> Column:
    """struct(match_pct, matched_skills, missing_skills) of posting skills against a CV's list.

    A CV without a list is not compared: nothing is matched and nothing missing. One whose
    list holds only blanks misses every posting skill.
    """
    cv = cv_skills(listed)

    def hit(j):
        return F.exists(cv, lambda r: r.contains(j) | j.contains(r))
    matched = F.filter(posting, hit)
    missing = F.filter(posting, lambda j: ~hit(j))
    empty = listed.isNull() | (F.size(listed) == 0) | (F.size(posting) == 0)
    no_list = F.array().cast("array<string>")
    return F.struct(
        F.when(empty, F.lit(0.0)).otherwise(F.size(matched) * 100.0 / F.size(posting)).alias("match_pct"),
        F.when(empty, no_list).otherwise(matched).alias("matched_skills"),
        F.when(empty, no_list).otherwise(missing).alias("missing_skills"))
