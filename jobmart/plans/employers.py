"""Which company names and company pages of both boards belong to the same employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.words import composed
from ..operators.components import connected_components
from ..operators.skills import TRIM
from ..sources.tables import read_table


def company_identity(postings: DataFrame) -> DataFrame:
    """(company_name, company_url, employer, postings, employer_postings) per distinct pair of name and url.

    Pairs with the same url, or with names that differ only in case, white space or Unicode
    form, are one employer, as are pairs linked through others. Null and blank values link
    nothing, and pairs of two such values are left out. ``employer`` is the spelling with the
    most postings, of equals the first by code point; null if no pair has a name.
    """
    pairs = postings.groupBy("company_name", "company_url").agg(F.count(F.lit(1)).alias("postings"))
    name = F.lower(F.regexp_replace(F.regexp_replace(composed("company_name"), TRIM, ""), r"(?U)\s+", " "))
    blank_url = F.regexp_replace("company_url", TRIM, "") == ""
    pairs = pairs.withColumns({
        "by_name": F.when(name != "", F.concat(F.lit("name "), name)),
        "by_url": F.when(~blank_url, F.concat(F.lit("url "), F.col("company_url")))})
    pairs = pairs.withColumn("node", F.coalesce("by_name", "by_url")).where(F.col("node").isNotNull())
    found = connected_components(pairs.where("by_name is not null and by_url is not null").select(
        F.col("by_name").alias("a"), F.col("by_url").alias("b")))
    pairs = pairs.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spellings = pairs.groupBy("component", F.when(F.col("by_name").isNotNull(), F.col("company_name")).alias("spelling")).agg(
        F.sum("postings").alias("n"))
    order = F.when(F.col("spelling").isNotNull(), F.struct((-F.col("n")).alias("fewest"), "spelling"))
    employers = spellings.groupBy("component").agg(F.min(order)["spelling"].alias("employer"), F.sum("n").alias("employer_postings"))
    return pairs.join(employers, "component").select("company_name", "company_url", "employer", "postings", "employer_postings")


def employers_of_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employers over all staged postings."""
    return company_identity(read_table(spark, base_dir, "staged_jobs", ["company_name", "company_url"]))
