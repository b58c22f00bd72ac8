"""Listing quality: each dealer's mean photos per recent ad, repeated on its qualifying ads.

An ad qualifies for its realm's feature when it was created after the long cutoff (T3),
with no upper bound, and, for the RV and truck realms, has more than five photos.  The
mean divides the photo sum (NULLs skipped) by the number of qualifying ads (NULL photo
counts included).  Only qualifying ads carry the value; every other ad gets 0.

The per-dealer means are a grouped aggregate, so map-side partial aggregation keeps a
dealer with a large share of the ads from landing in one task.  Realm and means of each known
dealer stand in one table, to which the ads are joined once.  Only ads created after T3
can qualify, so where the realm isn't asked for only they are joined; older ads take 0 directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlens import config
from dealerlens.features.dimension import DealerRealms
from dealerlens.functions import dates
from dealerlens.functions.labels import realm_label
from dealerlens.operators.joins import join_per_key, split_rows

AD_COLUMNS = ["dealer_id", "ad_id", "realm_id", "photo_count", "create_date"]


def _counts(five_photos: bool) -> Column:
    """Whether a recent ad counts for a feature, whatever its dealer's realm; NULL photos are not more than five."""
    return F.coalesce(F.col("photo_count") > config.MIN_PHOTOS_EXCLUSIVE, F.lit(False)) if five_photos else F.lit(True)


def photo_mean(counts: Column, photos: Column) -> Column:
    """Aggregate: photo sum over the counting rows (0 if all NULL) over those rows."""
    total = F.coalesce(F.sum(F.when(counts, photos)), F.lit(0)).cast("double")
    return F.try_divide(total, F.count_if(counts).cast("double"))


def _scored(ads: DataFrame, realms: DealerRealms, as_of: dt.date, with_realm: bool) -> DataFrame:
    source = ads.select("ad_id", "dealer_id", "photo_count", "create_date")
    # Every feature needs a known dealer and a date after T3; that test alone is a plain
    # predicate, so it reaches the Parquet scan.
    recent_test = F.col("dealer_id").isNotNull() & dates.after(
        F.col("create_date"), dates.long_cutoff(as_of)
    )
    recent, older = split_rows(source, recent_test)
    means = recent.groupBy("dealer_id").agg(
        *[photo_mean(_counts(five), F.col("photo_count")).alias(f"_{name}") for name, _, five in config.AD_FEATURES]
    )
    dealers = realms.df.join(means, "dealer_id", "left")
    joined = join_per_key(source if with_realm else recent, dealers, "dealer_id", realms.max_rows)
    scored = joined.select(
        *AD_COLUMNS,
        *[
            F.when(recent_test & (F.col("realm_id") == realm) & _counts(five), F.col(f"_{name}"))
            .otherwise(F.lit(0.0)).alias(name)
            for name, realm, five in config.AD_FEATURES
        ],
    )
    if with_realm:
        return scored
    rest = older.withColumn("realm_id", F.lit(None).cast("int")).select(
        *AD_COLUMNS, *[F.lit(0.0).alias(name) for name, _, _ in config.AD_FEATURES]
    )
    return scored.unionByName(rest)


def ads_photo_means(ads: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per ad: ``ad_id``, ``dealer_id`` and the three photo means (0 where not qualifying)."""
    names = [name for name, _, _ in config.AD_FEATURES]
    return _scored(ads, realms, as_of, with_realm=False).select("ad_id", "dealer_id", *names)


def ads_photo_features(ads: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """Per ad: source columns, ``realm_id``, the three photo means and the realm's ad label."""
    scored = _scored(ads, realms, as_of, with_realm=True)
    return scored.withColumn("parameter_name", realm_label(F.col("realm_id"), "ad_label"))


def ads_features(ads: DataFrame, realms: DealerRealms, as_of: dt.date) -> DataFrame:
    """The ads frame as delivered downstream: NULL photo counts shown as 0."""
    out = ads_photo_features(ads, realms, as_of)
    return out.withColumn("photo_count", F.coalesce(F.col("photo_count"), F.lit(0)))


def ads_parameter_name(ads: DataFrame, realms: DealerRealms) -> DataFrame:
    """Per ad: ``ad_id``, ``dealer_id``, ``realm_id`` and the realm's ad label."""
    rows = realms.attach(ads.sparkSession, ads.select("ad_id", "dealer_id"))
    return rows.select(
        "ad_id", "dealer_id", "realm_id",
        realm_label(F.col("realm_id"), "ad_label").alias("parameter_name"),
    )
