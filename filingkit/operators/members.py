"""Archive members: instance choice, kinds and audits as column expressions
over the central-directory listing (no member is inflated here)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingkit.sources.archives import (EXCLUDED_MEMBER_SUFFIXES, NO_INSTANCE, archive_members,
                                        latest_per_filing)


def candidate(name: Column, require_xml: bool = False) -> Column:
    excluded = None
    for suffix in EXCLUDED_MEMBER_SUFFIXES:
        hit = name.endswith(suffix)
        excluded = hit if excluded is None else (excluded | hit)
    cond = ~excluded
    return cond & name.endswith(".xml") if require_xml else cond


def _pick(members: Column, require_xml: bool) -> Column:
    return F.get(F.filter(members, lambda m: candidate(m["member_name"], require_xml)), 0)


def latest_listings(archives: DataFrame) -> DataFrame:
    return latest_per_filing(archive_members(archives, with_content=False))


def select_instance(archives: DataFrame, require_xml: bool = False) -> DataFrame:
    """Each archive's instance: the first member that is neither the schema nor
    a linkbase (an .htm or image listed first is picked; ``require_xml`` also
    demands .xml)."""
    listed = latest_listings(archives).withColumn("pick", _pick(F.col("members"), require_xml))
    return listed.select(
        "filing_id",
        F.col("pick.member_pos").alias("member_pos"),
        F.col("pick.member_name").alias("member_name"),
        F.coalesce(F.col("error"), F.when(F.col("pick").isNull(), F.lit(NO_INSTANCE))).alias("error"),
    )


def instance_selection_audit(archives: DataFrame) -> DataFrame:
    listed = latest_listings(archives).where(F.col("error").isNull()).select(
        "filing_id", _pick(F.col("members"), False).alias("d"), _pick(F.col("members"), True).alias("x"))
    return listed.where(F.col("d").isNotNull() & ~F.col("d.member_name").endswith(".xml")).select(
        "filing_id", F.col("d.member_name").alias("selected_member"), F.col("x.member_name").alias("xml_member"))


def member_kind(name: Column) -> Column:
    """Kind of an archive member by its name (case-sensitive, first match)."""
    return (F.when(name.endswith("xsd"), "schema")
            .when(name.endswith("_cal.xml"), "calculation")
            .when(name.endswith("_def.xml"), "definition")
            .when(name.endswith("_lab.xml"), "label")
            .when(name.endswith("_pre.xml"), "presentation")
            .when(name.endswith(".xml"), "instance")
            .when(name.endswith(".htm") | name.endswith(".html"), "inline")
            .otherwise("other"))


def archive_member_inventory(archives: DataFrame) -> DataFrame:
    listed = latest_listings(archives).where(F.col("error").isNull())
    m = listed.select("filing_id", F.explode("members").alias("m")).select(
        "filing_id", member_kind(F.col("m.member_name")).alias("kind"), F.col("m.size").alias("size"))
    return m.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_members"), F.countDistinct("filing_id").alias("n_archives"),
        F.sum("size").cast("bigint").alias("total_size"))
