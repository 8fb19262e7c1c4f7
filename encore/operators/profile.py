"""Profiling of the raw tables: structure, completeness, candidate keys,
value distributions, numeric summaries, validity, temporal coverage,
cross-source overlap, spelling variants and classifier coverage.

Exact distinct counts scan one column each, all at the same time; other
statistics of all columns share a scan.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X
from encore.functions.fold import fold_lower_array

AWARD_CONTRACT = P.AWARDS_COLUMNS


def _r2(x: F.Column) -> F.Column:
    return F.round(x, 2)


def _pct(part: F.Column, whole: F.Column) -> F.Column:
    return _r2(F.try_divide(F.lit(100.0) * part, whole))


def _as_text(df: DataFrame, cols: list[str]) -> F.Column:
    """Array of (column_name, value as text) structs for unpivoting."""
    return F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])


def _distinct_counts(df: DataFrame, approximate: bool) -> DataFrame:
    """Column number, rows, filled rows and distinct values of every column."""
    if approximate:
        columns = [F.struct(F.lit(i).alias("i"), F.count(F.lit(1)).alias("_rows"), F.count(c).alias("non_null"),
                            F.approx_count_distinct(c, 0.01).alias("distinct_values")) for i, c in enumerate(df.columns)]
        return df.agg(F.array(*columns).alias("s")).select(F.inline("s"))
    counts = [df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(i).alias("i"), F.coalesce(F.sum("n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("v").alias("distinct_values")) for i, c in enumerate(df.columns)]
    return reduce(DataFrame.unionAll, counts)


def column_structure(df: DataFrame, table_name: str, contract: tuple[str, ...], approximate: bool = False) -> DataFrame:
    """Type, filled and null counts, distinct count, null share, contract membership.

    The exact count reads each column by itself and groups its values, so no row is copied per column.
    """
    types = df.sparkSession.createDataFrame(
        [(i, c, t, c in contract) for i, (c, t) in enumerate(df.dtypes)],
        "i int, column_name string, data_type string, in_contract boolean",
    )
    joined = _distinct_counts(df, approximate).join(F.broadcast(types), "i")
    return joined.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        _pct(F.col("_rows") - F.col("non_null"), F.col("_rows")).alias("null_pct"),
        "in_contract",
    )


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls, blank texts, their sum and share per column."""
    text_cols = {c for c, t in df.dtypes if t == "string"}
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[(F.count_if(F.col(c).isNotNull() & (X.ws_trim(F.col(c)) == "")) if c in text_cols else F.lit(0))
          .alias(f"b_{i}") for i, c in enumerate(cols)],
    )
    rows = stats.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"),
                                     F.col(f"b_{i}").cast("bigint").alias("blanks")) for i, c in enumerate(cols)]))
        .alias("s"),
    ).select("_rows", "s.*")
    return rows.select(
        F.lit(table_name).alias("table_name"), "column_name", "nulls", "blanks",
        (F.col("nulls") + F.col("blanks")).alias("missing"),
        _pct(F.col("nulls") + F.col("blanks"), F.col("_rows")).alias("missing_pct"),
    )


def candidate_key(df: DataFrame, table_name: str, key_columns: list[str], label: str | None = None) -> DataFrame:
    """Rows, null-safe distinct combinations and surplus rows of one candidate key."""
    groups = df.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_keys"))
    return agg.select(
        F.lit(table_name).alias("table_name"), F.lit(label or ",".join(key_columns)).alias("key_columns"),
        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"),
    )


def categorical(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Distinct values, mode, rarest value and group sizes per categorical column."""
    values = df.select(F.explode(_as_text(df, cols)).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("_mode"),
        F.min(F.struct(F.col("n").alias("k"), F.col("value").alias("v"))).alias("_least"),
        F.min("n").alias("min_group"), F.max("n").alias("max_group"), F.avg("n").alias("_mean"),
    )
    return per_col.select(
        F.lit(table_name).alias("table_name"), "column_name", "distinct_values",
        F.col("_mode.v").alias("mode_value"), (-F.col("_mode.k")).alias("mode_count"),
        F.col("_least.v").alias("least_value"), F.col("_least.k").alias("least_count"),
        "min_group", "max_group", _r2(F.col("_mean")).alias("mean_group"),
    )


#: Rank error of the sketch that brackets a median, as a share of the rows: one in so many.
SKETCH_ACCURACY = 20_000


def numeric(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Count, extremes, mean, exact median and sample standard deviation per column; nulls are ignored.

    The median is selected in two scans.  The first one brackets it between two quantiles of a sketch, whose rank error
    is bounded.  The second one counts the values below the bracket and those of each value inside, which hold about one
    in 5,000 rows; the middle ranks are read off these.
    """
    value = {c: F.col(c).cast("double") for c in cols}
    around = F.array(*(F.lit(0.5 + side * 2 / SKETCH_ACCURACY) for side in (-1, 1)))
    stats = df.agg(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.percentile_approx(v, around, SKETCH_ACCURACY).alias("bracket"),
    ) for c, v in value.items())).alias("s")).select(F.inline("s")).collect()
    inside, below = [], []
    for row in stats:
        if row["count"]:
            v, (low, high) = value[row["column_name"]], row["bracket"]
            name = F.lit(row["column_name"]).alias("column_name")
            inside.append(F.when(v.between(low, high), F.struct(name, v.alias("value"))))
            below.append(F.struct(name, F.count_if(v < low).alias("below")))
    moments = df.sparkSession.createDataFrame(
        [(r["column_name"], r["count"], r["min"], r["max"], r["mean"], r["stddev"]) for r in stats],
        "column_name string, count bigint, min double, max double, mean double, stddev double")
    columns = (F.lit(table_name).alias("table_name"), "column_name", "count", "min", "max", "mean", "median", "stddev")
    if not inside:
        return moments.withColumn("median", F.lit(None).cast("double")).select(*columns)
    counts = df.select(F.explode(F.array_compact(F.array(*inside))).alias("s")).groupBy("s.column_name", "s.value").agg(
        F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("column_name").orderBy("value")) + F.col("below")
    ranked = counts.join(df.agg(F.array(*below).alias("s")).select(F.inline("s")), "column_name").join(
        moments.select("column_name", "count"), "column_name").withColumn("upto", upto)

    def at(rank: F.Column) -> F.Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    middle = ranked.groupBy("column_name").agg(
        ((at(F.floor((F.col("count") + 1) / 2)) + at(F.ceil((F.col("count") + 1) / 2))) / 2).alias("median"))
    return moments.join(middle, "column_name", "left").select(*columns)


def validity(df: DataFrame, table_name: str, predicates: dict[str, F.Column]) -> DataFrame:
    """Rows failing each named predicate (a null input never fails)."""
    names = list(predicates)
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.coalesce(predicates[n], F.lit(False))).alias(f"p_{i}") for i, n in enumerate(names)])
    rows = stats.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("predicate"), F.col(f"p_{i}").alias("failing_rows")) for i, n in enumerate(names)
    ])).alias("s")).select("_rows", "s.*")
    return rows.select(F.lit(table_name).alias("table_name"), "predicate", "failing_rows",
                       _pct(F.col("failing_rows"), F.col("_rows")).alias("failing_pct"))


def catalogue_validity_predicates() -> dict[str, F.Column]:
    c = F.col
    return {
        "popularity_out_of_range": ~c("popularity").between(0, 100),
        "duration_zero": c("duration_ms") == 0,
        "duration_over_10_min": c("duration_ms") > 600000,
        "loudness_positive": c("loudness") > 0,
        "tempo_not_positive": c("tempo") <= 0,
        "audio_out_of_range": F.coalesce(~c("danceability").between(0, 1), F.lit(False))
        | F.coalesce(~c("energy").between(0, 1), F.lit(False))
        | F.coalesce(~c("valence").between(0, 1), F.lit(False)),
        "key_unknown": c("key") == -1,
    }


def award_validity_predicates(max_year: int | None = None) -> dict[str, F.Column]:
    max_year = max_year or date.today().year
    return {
        "year_out_of_range": ~F.col("year").between(1958, max_year),
        "category_blank": X.is_blank(F.col("category")),
        "artist_missing": X.is_blank(F.col("artist")),
    }


ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})$"


def parses_as_iso(text: F.Column) -> F.Column:
    t = X.ws_trim(text)
    shaped = t.rlike(ISO_DATETIME)
    valid = F.try_to_timestamp(F.substring(t, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    return F.coalesce(shaped & valid, F.lit(False))


def temporal_coverage(awards: DataFrame) -> DataFrame:
    """Award rows per year over the whole year range, and parseable timestamps."""
    per_year = awards.filter(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parses_as_iso(F.col("published_at"))).alias("parseable_published"),
        F.count_if(parses_as_iso(F.col("updated_at"))).alias("parseable_updated"),
    )
    span = per_year.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).filter(F.col("lo").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    joined = years.join(per_year, "year", "left")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("rows", "parseable_published", "parseable_updated")],
    )


def cross_source_overlap(exploded: DataFrame, awards: DataFrame) -> DataFrame:
    """Before any cascade: awards whose display key already is a catalogue key."""
    cat = exploded.select("artist_key").filter(F.col("artist_key").isNotNull()).distinct() \
        .withColumn("_in_cat", F.lit(True))
    keyed = awards.select(X.display_key(F.col("artist")).alias("artist_key"),
                          X.is_placeholder(F.col("artist")).alias("_ph"))
    joined = keyed.join(cat, "artist_key", "left")
    found = F.coalesce(F.col("_in_cat"), F.lit(False))
    has_key = F.col("artist_key").isNotNull()
    agg = joined.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(has_key).alias("credited_awards"),
        F.count_if(has_key & found).alias("matched_awards"),
        F.count_if(~has_key).alias("miss_no_credit"),
        F.count_if(has_key & ~found & F.col("_ph")).alias("miss_placeholder"),
        F.count_if(has_key & ~found & ~F.col("_ph")).alias("miss_not_found"),
    )
    shared = keyed.select("artist_key").filter(has_key).distinct().join(cat, "artist_key") \
        .agg(F.count(F.lit(1)).alias("shared_keys"))
    return agg.crossJoin(shared).select(
        "shared_keys", "credited_awards", "matched_awards",
        _pct(F.col("matched_awards"), F.col("credited_awards")).alias("match_rate_credited_pct"),
        _pct(F.col("matched_awards"), F.col("_all")).alias("match_rate_all_pct"),
        "miss_no_credit", "miss_placeholder", "miss_not_found",
    )


def spelling_variants(listings: DataFrame) -> DataFrame:
    """Raw spellings behind each display key that has more than one.

    ``n_lines`` counts lines holding the key.  Repeats are removed inside each line's own array, where the first
    spelling of a key stands for the line, so lines are never regrouped.
    """
    credit = F.col("artists")
    lines = listings.filter(~X.is_blank(credit)).select(
        credit, F.transform(F.split(credit, ";", -1), lambda p: X.ws_trim(p)).alias("_parts")
    ).withColumn("_folded", fold_lower_array(F.col("_parts"), credit))
    named = F.transform("_parts", lambda p, i: F.struct(
        X.display_key_of_folded(p, F.try_element_at(F.col("_folded"), i + 1)).alias("artist_key"), p.alias("spelling")))
    pairs = lines.select(F.array_distinct(F.filter(named, lambda s: s["artist_key"].isNotNull())).alias("_pairs"))
    keyed = pairs.select(F.transform("_pairs", lambda s: s["artist_key"]).alias("_keys"),
                         F.posexplode("_pairs").alias("_pos", "_pair"))
    first = F.array_position("_keys", F.col("_pair.artist_key")) == F.col("_pos") + 1
    spellings = keyed.groupBy("_pair.artist_key", "_pair.spelling").agg(F.count_if(first).alias("n_lines"))
    return spellings.groupBy("artist_key").agg(
        F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("spelling")).alias("variants"),
        F.sum("n_lines").alias("n_lines"),
    ).filter(F.col("n_variants") >= 2)


def mapping_coverage(awards: DataFrame, listings: DataFrame) -> DataFrame:
    """Share of labels the category and genre classifiers cover, zero-popularity share."""
    labels = awards.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    cats = labels.withColumn("_clean", X.category_clean(F.col("category"))).withColumn("fam", X.category_family(F.col("_clean")))
    categories = cats.agg(
        F.count("category").alias("distinct_categories"),
        F.count_if(F.col("category").isNotNull() & (F.col("fam") != "Other")).alias("_classified"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("_award_rows"),
        F.coalesce(F.sum(F.when(F.col("fam") == "Other", F.col("rows"))), F.lit(0)).alias("_other"),
    )
    genres = listings.select("track_genre").filter(F.col("track_genre").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("distinct_genres"),
        F.count_if(X.genre_family(F.col("track_genre")) != "Other").alias("_mapped"),
    )
    pop = listings.agg(F.count_if(F.col("popularity") == 0).alias("_zero"),
                       F.count(F.col("popularity")).alias("_with_pop"))
    zero = F.lit(0.0)
    return categories.crossJoin(genres).crossJoin(pop).select(
        "distinct_categories",
        F.coalesce(_pct(F.col("_classified"), F.col("distinct_categories")), zero).alias("categories_classified_pct"),
        F.coalesce(_pct(F.col("_other"), F.col("_award_rows")), zero).alias("award_rows_other_pct"),
        "distinct_genres",
        F.coalesce(_pct(F.col("_mapped"), F.col("distinct_genres")), zero).alias("genres_mapped_pct"),
        F.coalesce(_pct(F.col("_zero"), F.col("_with_pop")), zero).alias("zero_popularity_pct"),
    )
