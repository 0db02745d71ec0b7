"""Investor registry assembly: stack the investor lists by file-name tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# File-name tags of the two investor lists and the registry they feed:
# '-国有-' marks state-owned lists, '-非国有-' non-state ones.  The hyphens
# keep the tags disjoint ('-非国有-' does not contain '-国有-').
REGISTRY_TAGS = {"-国有-": "state", "-非国有-": "non_state"}


def tag_by_filename(df: DataFrame, file_col: str = "source_file",
                    tags: dict[str, str] = REGISTRY_TAGS,
                    out: str = "registry") -> DataFrame:
    """Label each row by the tag its file name contains; drop untagged
    rows.  Rows are otherwise copied unchanged (duplicates stay)."""
    label = None
    for tag, name in tags.items():
        cond = F.col(file_col).contains(tag)
        label = F.when(cond, F.lit(name)) if label is None \
            else label.when(cond, F.lit(name))
    return df.withColumn(out, label).filter(F.col(out).isNotNull())


def build_registry(lists: DataFrame) -> DataFrame:
    return tag_by_filename(lists).select(
        "row_ord", "holder", "investor_type", "nature", "registry")


# Reference SQL (DuckDB) for the stacked registry.
BUILD_INVESTOR_REGISTRY_SQL = """
SELECT row_ord, holder, investor_type, nature,
       CASE WHEN contains(source_file, '-国有-') THEN 'state'
            WHEN contains(source_file, '-非国有-') THEN 'non_state' END
         AS registry
FROM investor_registry
WHERE contains(source_file, '-国有-') OR contains(source_file, '-非国有-')
"""
