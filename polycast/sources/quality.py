"""The water-quality panel: campaign dating and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUALITY_MEASURES = ["temperature_c", "conductivity_us_cm", "ph", "turbidity_ntu", "dissolved_oxygen_mg_l"]

# Portuguese month names in calendar order, lower case
MONTHS_PT = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro",
             "novembro", "dezembro"]


def _month_number() -> F.Column:
    return F.create_map(*[x for i, m in enumerate(MONTHS_PT) for x in (F.lit(m), F.lit(i + 1))])


def campaign_parts(campaign) -> tuple[F.Column, F.Column]:
    """(month, year) of a '<month name>-<year>' campaign; NULL where it does not parse."""
    text = F.lower(F.regexp_replace(campaign, r"^\s+|\s+$", ""))
    m = F.regexp_extract(text, r"^(\S+)\s*-\s*(\d{4})$", 1)
    y = F.regexp_extract(text, r"^(\S+)\s*-\s*(\d{4})$", 2)
    month = F.try_element_at(_month_number(), m)
    year = F.when(y != "", y.cast("int"))
    return month, year


def campaign_year(campaign) -> F.Column:
    """Year written after the last '-' of the campaign text."""
    y = F.regexp_extract(campaign, r"-\s*(\d{4})\s*$", 1)
    return F.when(y != "", y.cast("int"))


def dated(samples: DataFrame) -> DataFrame:
    month, year = campaign_parts(F.col("campaign"))
    return samples.withColumn("campaign_month", F.when(month.isNotNull() & year.isNotNull(),
                                                         F.make_date(year, month, F.lit(1))))


def complete_samples(samples: DataFrame) -> DataFrame:
    """Samples with a parseable campaign and all five measures present."""
    d = dated(samples)
    ok = F.col("campaign_month").isNotNull()
    for c in QUALITY_MEASURES:
        ok = ok & F.col(c).isNotNull()
    return d.where(ok).select("sample_id", "station_id", "point", "campaign_month", *QUALITY_MEASURES)


def unparsed_campaigns(samples: DataFrame) -> DataFrame:
    """Quarantine of samples whose campaign text is not a month name and a year."""
    return dated(samples).where(F.col("campaign_month").isNull()).select("sample_id", "station_id", "point", "campaign")


def station_summary(samples: DataFrame) -> DataFrame:
    """Yearly means per station and sampling point with sample and empty-sample counts."""
    empty = F.lit(True)
    for c in QUALITY_MEASURES:
        empty = empty & F.col(c).isNull()
    return samples.groupBy("station_id", "point", campaign_year(F.col("campaign")).alias("year")).agg(
        F.count("*").alias("n_samples"),
        F.count_if(empty).alias("n_empty"),
        F.avg("temperature_c").alias("temperature_mean"),
        F.avg("ph").alias("ph_mean"),
        F.avg("dissolved_oxygen_mg_l").alias("oxygen_mean"),
    )
