"""Web traffic: hits on realm 2 dealers' pages dated two to three months back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.dimension import DealerRealms
from dealerlens.functions import dates

WEB_COLUMNS = ["hit_id", "dealer_id", "hit_date", "create_date", "date", "page_url"]


def web_hits_60_90(omniture: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Hits with ``T3 < hit_date < T2`` on pages of realm 2 dealers, ordered by ``date``.

    The date filter runs before the join so that it reaches the Parquet scan, and only the
    realm 2 dealers are joined, as an inner join.
    """
    band = dates.strictly_between(
        F.col("hit_date"), dates.long_cutoff(as_of), dates.short_cutoff(as_of)
    )
    hits = omniture.select(*WEB_COLUMNS).where(F.col("dealer_id").isNotNull() & band)
    kept = realms.of_realms([config.WEB_REALM]).attach(hits.sparkSession, hits, "inner")
    return kept.select(*WEB_COLUMNS, "realm_id").orderBy(
        F.col("date").asc_nulls_last(), F.col("hit_id").asc()
    )
