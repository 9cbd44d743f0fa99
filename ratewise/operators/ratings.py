"""Recency-weighted, reviewer-debiased business ratings.

A business's rating is a recency-weighted mean of its reviews' residuals,
where a residual is the review's stars minus its reviewer's own
recency-weighted mean. Weights are `max(0, H - age) / H`, with `age` the
number of whole calendar years between a review's day and the latest day of
the same key (user or business).

Plan shape at scale: raw reviews are reduced once to `(user, business, day)`
totals. Windows then run only over per-key *day* totals, so a key's window
holds at most one row per calendar day, however many reviews the key has. A
business holding a third of all reviews therefore never sends its raw rows to
one task; every other step is a partial (map-side) aggregation or a join that
AQE can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import cut_lineage, join_key_totals

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def review_day(date: Column) -> Column:
    """Calendar day of a review: the first ten characters, when they form a real YYYY-MM-DD day."""
    head = F.substring(date, 1, 10)
    return F.when(head.rlike(DAY_PATTERN + "$"), F.try_to_date(head, "yyyy-MM-dd"))


def invalid_reason(stars: Column, date: Column) -> Column:
    """Why a review row fails validation, or null when it is valid."""
    return (
        F.when(stars.isNull() | F.isnan(stars), F.lit("null_stars"))
        .when((stars < 1) | (stars > 5), F.lit("stars_out_of_range"))
        .when(date.isNull(), F.lit("null_date"))
        .when(review_day(date).isNull(), F.lit("bad_date"))
    )


def with_validation(reviews: DataFrame) -> DataFrame:
    """Add `review_date` and `reason` (null for valid rows) to raw reviews."""
    return reviews.withColumn("reason", invalid_reason(F.col("stars"), F.col("date"))).withColumn(
        "review_date", review_day(F.col("date"))
    )


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """Rows failing validation, with the reason."""
    return with_validation(reviews).filter(F.col("reason").isNotNull()).drop("review_date")


def validated_rows(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Rows passing validation, copies still present (for paths that de-duplicate later)."""
    return with_validation(reviews).filter(F.col("reason").isNull()).select(*columns)


def valid_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id that passes validation (copies of a review are identical).

    `columns` narrows the projection before the de-duplication shuffle, so the
    ratings path never moves review text.
    """
    cols = columns or ["review_id", "business_id", "user_id", "stars", "review_date",
                       "useful", "funny", "cool", "text"]
    v = with_validation(reviews).filter(F.col("reason").isNull())
    return v.select(*cols).dropDuplicates(["review_id"])


def age_years(day: Column, latest: Column) -> Column:
    """Whole calendar years from `day` to `latest` (a year completes on its anniversary)."""
    return F.floor(F.months_between(latest, day) / F.lit(12)).cast("int")


def recency_weight(day: Column, latest: Column, horizon: int = 10) -> Column:
    return F.greatest(F.lit(0), F.lit(horizon) - age_years(day, latest)).cast("double") / F.lit(float(horizon))


def review_day_totals(valid: DataFrame) -> DataFrame:
    """(user_id, business_id, review_date) -> n, stars_sum from validated rows.

    One shuffle on the triple performs both the de-duplication by review_id
    (copies share user, business and day) and the aggregation; the triple is
    nearly unique, so no key is hot.
    """
    narrow = valid.select("review_id", "user_id", "business_id", "review_date", "stars")
    once = narrow.repartition("user_id", "business_id", "review_date").groupBy(
        "user_id", "business_id", "review_date", "review_id"
    ).agg(F.first("stars").alias("stars"))
    return once.groupBy("user_id", "business_id", "review_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum")
    )


def known_review_totals(stored: DataFrame) -> DataFrame:
    """`review_day_totals` of stored reviews, whose ids are unique already, so the rows stay where they are.

    Each review makes a row of its own, without its id. Only rows that have no id can be
    copies; a merge stores one of them at most.
    """
    keys = ["user_id", "business_id", "review_date"]
    with_id = F.col("review_id").isNotNull()
    others = stored.filter(~with_id).select(*keys, "stars").dropDuplicates(keys)
    return stored.filter(with_id).select(*keys, "stars").unionByName(others).select(
        *keys, F.lit(1).cast("long").alias("n"), F.col("stars").alias("stars_sum")
    )


def weighted_key_mean(day_totals: DataFrame, key: str | list[str], value_sum: str, count: str, horizon: int = 10) -> DataFrame:
    """Recency-weighted mean per key (a column or several) from per-(key, day) sums.

    `day_totals` has one row per (key, review_date) with `value_sum` (sum of
    values that day) and `count`. Returns key, mean, reviews, latest_date.
    """
    w = Window.partitionBy(key)
    dated = day_totals.withColumn("latest_date", F.max("review_date").over(w)).withColumn(
        "weight", recency_weight(F.col("review_date"), F.col("latest_date"), horizon)
    )
    return dated.groupBy(key).agg(
        (F.sum(F.col("weight") * F.col(value_sum)) / F.sum(F.col("weight") * F.col(count))).alias("mean"),
        F.sum(count).alias("reviews"),
        F.max("latest_date").alias("latest_date"),
    )


def user_means_from_totals(totals: DataFrame, horizon: int = 10) -> DataFrame:
    per_day = totals.groupBy("user_id", "review_date").agg(
        F.sum("n").alias("n"), F.sum("stars_sum").alias("stars_sum")
    )
    return weighted_key_mean(per_day, "user_id", "stars_sum", "n", horizon)


def ratings_from_totals(totals: DataFrame, user_means: DataFrame, horizon: int = 10) -> DataFrame:
    """Business ratings: weighted mean of residuals stars - user mean, per business."""
    centered = totals.join(user_means.select("user_id", F.col("mean").alias("user_mean")), "user_id").select(
        "business_id", "review_date", "n", (F.col("stars_sum") - F.col("n") * F.col("user_mean")).alias("resid_sum")
    )
    per_day = centered.groupBy("business_id", "review_date").agg(
        F.sum("n").alias("n"), F.sum("resid_sum").alias("resid_sum")
    )
    means = weighted_key_mean(per_day, "business_id", "resid_sum", "n", horizon)
    return means.select("business_id", F.col("mean").alias("rating"))


def normalized_ratings(reviews: DataFrame, horizon: int = 10) -> DataFrame:
    """One rating per business with at least one valid review (raw review rows in)."""
    rows = validated_rows(reviews, ["review_id", "user_id", "business_id", "review_date", "stars"])
    totals = review_day_totals(rows)
    return ratings_from_totals(totals, user_means_from_totals(totals, horizon), horizon)


def yearly_ratings(reviews: DataFrame, horizon: int = 10) -> DataFrame:
    """business_id, year, rating and reviews, for every year in which a business has a valid review.

    A year's ratings come from reviews up to its end alone: the totals of a day
    count for its own year and each later one. Rows are repeated for these years only
    within a task. Between tasks, a day's values for all years travel in one row.
    """
    rows = validated_rows(reviews, ["review_id", "user_id", "business_id", "review_date", "stars"])
    # Wrapped in a struct, missing ids are equal to each other.
    totals = cut_lineage(review_day_totals(rows).select(
        F.struct("user_id").alias("user"), F.struct("business_id").alias("business"), "review_date", "n", "stars_sum"
    ))
    years = sorted(r[0] for r in totals.select(F.year("review_date")).distinct().collect())
    own = F.year("review_date")
    all_years = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    later = F.filter(all_years, lambda y: y >= own)
    user_days = totals.groupBy("user", "review_date").agg(F.sum("n").alias("n"), F.sum("stars_sum").alias("stars_sum"))
    user_years = weighted_key_mean(
        user_days.repartition("user").withColumn("year", F.explode(later)), ["user", "year"], "stars_sum", "n", horizon
    )
    in_order = F.array_sort(F.collect_list(F.struct("year", "mean")))
    means = user_years.groupBy("user").agg(F.transform(in_order, lambda x: x["mean"]).alias("means"))
    # A user's means go up to the last year, so those that count for a review are the last ones.
    known = F.slice("means", -F.size(later), F.size(later))
    residuals = F.transform(known, lambda mean: F.col("stars_sum") - F.col("n") * mean)
    centered = totals.join(means, "user").select("business", "review_date", "n", residuals.alias("residuals"))
    placed = centered.repartition("business", "review_date").select(
        "business", "review_date", "n", F.size("residuals").alias("years"), F.posexplode("residuals").alias("place", "residual")
    ).withColumn("year", F.element_at(all_years, F.col("place") - F.col("years")))
    per_year = placed.groupBy("business", "review_date", "year").agg(F.sum("n").alias("n"), F.sum("residual").alias("residual"))
    per_day = per_year.groupBy("business", "review_date").agg(F.max("n").alias("n"), F.collect_list(F.struct("year", "residual")).alias("sums"))
    business_days = per_day.repartition("business").select("business", "review_date", "n", F.inline("sums"))
    ratings = weighted_key_mean(business_days, ["business", "year"], "residual", "n", horizon)
    return ratings.filter(F.year("latest_date") == F.col("year")).select(
        "business.business_id", "year", F.col("mean").alias("rating"), "reviews"
    )


def user_recency_mean(reviews: DataFrame, horizon: int = 10) -> DataFrame:
    """user_id, mean_stars, reviews, latest_date over valid reviews."""
    rows = validated_rows(reviews, ["review_id", "user_id", "business_id", "review_date", "stars"])
    means = user_means_from_totals(review_day_totals(rows), horizon)
    return means.select("user_id", F.col("mean").alias("mean_stars"), "reviews", "latest_date")


def recency_weights(reviews: DataFrame, horizon: int = 10) -> DataFrame:
    """Per valid review: ages and weights against its user's and its business's latest day.

    The latest days come from partial aggregations joined back, never from a
    window over a key's raw reviews.
    """
    valid = cut_lineage(valid_reviews(reviews, ["review_id", "user_id", "business_id", "review_date"]))
    user_latest = valid.groupBy("user_id").agg(F.max("review_date").alias("user_latest"))
    biz_latest = valid.groupBy("business_id").agg(F.max("review_date").alias("biz_latest"), F.count(F.lit(1)).alias("n"))
    j = join_key_totals(valid, biz_latest, "business_id", "n").join(user_latest, "user_id")
    return j.select(
        "review_id", "user_id", "business_id", "review_date",
        age_years(F.col("review_date"), F.col("user_latest")).alias("user_age"),
        age_years(F.col("review_date"), F.col("biz_latest")).alias("business_age"),
        recency_weight(F.col("review_date"), F.col("user_latest"), horizon).alias("user_weight"),
        recency_weight(F.col("review_date"), F.col("biz_latest"), horizon).alias("business_weight"),
    )


def user_centered_reviews(reviews: DataFrame, horizon: int = 10) -> DataFrame:
    """Each valid review with its user's weighted mean and the residual."""
    valid = valid_reviews(reviews, ["review_id", "user_id", "business_id", "review_date", "stars"])
    means = user_means_from_totals(review_day_totals(valid), horizon).select(
        "user_id", F.col("mean").alias("user_mean")
    )
    return valid.join(means, "user_id").select(
        "review_id", "business_id", "user_id", "review_date", "stars", "user_mean",
        (F.col("stars") - F.col("user_mean")).alias("residual"),
    )
