"""Filter out documents whose statistics are outliers for their language and source.

Executors run only built-in functions. Texts are scanned once; fitting uses only their statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickmart.llm.covariance import RobustCovariance, chi_square_quantile
from clickmart.llm.text_statistics import text_statistics
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import TempTables, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Feature expression -> minimum standard deviation, allowing for the variation in ordinary prose.
# The arcsine square root transform approximately stabilizes the variance of a proportion.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_marks / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}


def judge_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    tail_probability: float = 1e-9,
    min_stratum_size: int = 50,
) -> DataFrame:
    """Return the `carry` columns, `text_statistics` and quality results for each row of `docs`.

    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` of the words in
      repeated trigrams;
    - `distance`: for all other texts, the Mahalanobis distance of their `FEATURES` from the
      minimum covariance determinant estimate for their `lang` and `source`;
    - `kept`: not `base_failed`, and within the distance threshold that normally distributed data
      exceeds with `tail_probability`.

    Feature vectors are deduplicated before fitting, so duplicates cannot dominate an estimate. A
    source with fewer than `min_stratum_size` distinct vectors falls back to its language, and then
    to the whole corpus. If that is also too small, `distance` is null and only the base rules apply.

    Null and empty texts have no words, so they fail. A null language or source is treated as a
    regular value. Ids are not used and may be null or duplicated; identical rows get identical
    results. Columns outside `carry` are dropped. Empty input returns an empty result.
    """
    estimator = RobustCovariance(list(FEATURES.values()))
    passthrough = struct(*(f"`{name}`" for name in carry)).alias("carried")
    stats_df = materialize(
        docs.select(passthrough, "lang", "source", text_statistics().alias("counts"))
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    feature_cols = {
        name: when(~base_failed, expr(feature))
        for name, feature in zip(estimator.coordinates, FEATURES)
    }
    features_df = stats_df.select("*", "counts.*").withColumns(
        {"base_failed": base_failed, **feature_cols}
    )

    estimates_df = _fit_stratum_estimates(
        features_df.filter("NOT base_failed"), estimator, min_stratum_size
    )
    joined_df = lookup_join(
        features_df, estimates_df, ["lang", "source"], "left", store=False
    )
    is_scorable = ~col("base_failed") & col("center").isNotNull()
    distance = when(is_scorable, sqrt(estimator.squared_distance()))
    threshold = chi_square_quantile(len(FEATURES), 1 - tail_probability) ** 0.5
    is_kept = ~col("base_failed") & (coalesce("distance", lit(0.0)) <= threshold)
    quality_cols = [
        *stats_df.select("counts.*").columns,
        "base_failed",
        "distance",
        "kept",
    ]
    passthrough_cols = [
        f"carried.`{name}`" for name in carry if name.lower() not in quality_cols
    ]
    scored_df = joined_df.withColumn("distance", distance).withColumn("kept", is_kept)
    return scored_df.select(*passthrough_cols, *quality_cols)


def _strata() -> Column:
    """Return a row's stratum keys, from most to least specific."""
    key_sets = (["lang", "source"], ["lang"], [])
    return array(
        *(xxhash64(to_json(struct(lit(len(keys)), *keys))) for keys in key_sets)
    )


def _fit_stratum_estimates(
    df: DataFrame, estimator: RobustCovariance, min_stratum_size: int
) -> DataFrame:
    """Fit an estimate per `lang` and `source`, using the most specific stratum with enough rows."""
    with TempTables(df.sparkSession) as temp_tables:

        def join_on_stratum(left_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
            return lookup_join(
                left_df, temp_tables.store(lookup_df), ["stratum"], store=False
            )

        distinct_df = temp_tables.store(
            df.select("lang", "source", *estimator.coordinates).distinct()
        )
        exploded_df = distinct_df.select(
            "*", posexplode(_strata()).alias("width", "stratum")
        )
        eligible_df = (
            exploded_df.groupBy("stratum")
            .count()
            .filter(col("count") >= min_stratum_size)
        )
        finest_stratum = min_by("stratum", "width").alias("stratum")
        selected_df = temp_tables.store(
            join_on_stratum(exploded_df, eligible_df)
            .groupBy("lang", "source")
            .agg(finest_stratum)
        )
        training_df = join_on_stratum(
            exploded_df, selected_df.select("stratum").distinct()
        )
        estimates_df = estimator.fit(
            temp_tables.store(training_df.select("stratum", *estimator.coordinates))
        )
        return materialize(
            lookup_join(selected_df, estimates_df, ["stratum"], store=False)
        )
