"""Entity resolution of award credits to catalogue artists.

The cascade is expressed as joins: every text an award could be matched on
(the whole credit, its parts, the workers credit and its parts, the nominee and
its parts) becomes one probe row; all probes are equi-joined to the name index
on their match key in one shuffle; hits are folded back per award in credit
order; a ``when`` chain then applies the first-hit-wins rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X
from encore.session import by_shuffle


def _null_str() -> F.Column:
    return F.lit(None).cast("string")


def _empty_keys() -> F.Column:
    return F.array().cast("array<string>")


def name_index(exploded: DataFrame, placeholders=P.PLACEHOLDER_KEYS) -> DataFrame:
    """Match key -> smallest catalogue artist key having it, and how many share it."""
    if "artist_match_key" in exploded.columns:
        keyed = exploded.select("artist_key", F.col("artist_match_key").alias("match_key")) \
            .filter(F.col("artist_key").isNotNull()).distinct()
    else:
        keys = exploded.select("artist_key").filter(F.col("artist_key").isNotNull()).distinct()
        keyed = keys.withColumn("match_key", X.match_key(F.col("artist_key")))
    return (
        keyed.filter(F.col("match_key").isNotNull() & ~X.is_placeholder_key(F.col("match_key"), placeholders))
        .groupBy("match_key")
        .agg(F.min("artist_key").alias("artist_key"), F.count(F.lit(1)).alias("n_keys"))
    )


def award_texts(awards: DataFrame) -> DataFrame:
    """Per award: blank / placeholder tests, workers credit, parts of each text."""
    credit, workers, nominee = F.col("artist"), F.col("workers"), F.col("nominee")
    paren = X.workers_parenthetical(workers)
    return awards.select(
        "source_row_number", "category", "artist", "workers", "nominee",
        X.is_blank(credit).alias("_credit_blank"),
        X.is_placeholder(credit).alias("_credit_ph"),
        X.is_placeholder(paren).alias("_paren_ph"),
        X.is_blank(workers).alias("_workers_blank"),
        X.is_blank(nominee).alias("_nominee_blank"),
        X.is_placeholder(nominee).alias("_nominee_ph"),
        X.workers_credit(workers).alias("workers_credit"),
        X.split_credit(credit).alias("_credit_parts"),
        X.is_nominee_category(F.col("category")).alias("_person_category"),
    ).withColumns({
        "_workers_parts": X.split_credit(F.col("workers_credit")),
        "_nominee_parts": X.split_credit(F.col("nominee")),
    })


def _probes(texts: DataFrame) -> DataFrame:
    """One row per (award, text kind, position): position 0 is the whole text.

    Workers texts are probed only for awards without a credit, nominees only
    for person-type categories, so the join sees no probe the cascade ignores.
    """
    def kind(name: str, whole: F.Column, parts: str, needed: F.Column) -> F.Column:
        items = F.concat(F.array(whole), F.col(parts))
        probes = F.transform(items, lambda t, i: F.struct(F.lit(name).alias("kind"), i.alias("pos"), t.alias("text")))
        return F.when(needed, probes).otherwise(F.slice(probes, 1, 0))

    blank = F.col("_credit_blank")
    all_probes = F.concat(
        kind("credit", F.col("artist"), "_credit_parts", ~blank),
        kind("workers", F.col("workers_credit"), "_workers_parts", blank),
        kind("nominee", F.col("nominee"), "_nominee_parts", F.col("_person_category") & ~F.col("_nominee_blank")),
    )
    return (
        texts.select("source_row_number", F.explode(all_probes).alias("p"))
        .select("source_row_number", "p.kind", "p.pos", "p.text")
        .filter(F.col("text").isNotNull())
        .withColumn("match_key", X.match_key(F.col("text")))
        .filter(F.col("match_key").isNotNull())
    )


def probe_hits(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Per award: whole-text hit and ordered distinct part hits of each text kind."""
    hits = _probes(texts).join(by_shuffle(index.select("match_key", "artist_key")), "match_key", "inner")
    aggs = []
    for kind in ("credit", "workers", "nominee"):
        is_kind = F.col("kind") == kind
        aggs.append(F.max(F.when(is_kind & (F.col("pos") == 0), F.col("artist_key"))).alias(f"{kind}_whole_hit"))
        aggs.append(
            F.collect_list(F.when(is_kind & (F.col("pos") > 0), F.struct("pos", "artist_key"))).alias(f"_{kind}_hits")
        )
    grouped = hits.groupBy("source_row_number").agg(*aggs)
    for kind in ("credit", "workers", "nominee"):
        grouped = grouped.withColumn(
            f"{kind}_part_hits",
            F.array_distinct(F.transform(F.array_sort(F.col(f"_{kind}_hits")), lambda s: s["artist_key"])),
        ).drop(f"_{kind}_hits")
    return grouped


def match_cascade(awards: DataFrame, index: DataFrame, enable_fuzzy: bool = False,
                  fuzzy_threshold: float = 95.0, texts: DataFrame | None = None) -> DataFrame:
    """First-hit-wins cascade: placeholder block, exact, split, workers, nominee, fuzzy.

    Returns one row per award with ``artist_key``, ``matched_keys``,
    ``match_method``, ``artist_source``, ``credit_artist_count``,
    ``is_aggregate_credit``, ``is_matched_spotify`` and ``is_matched_strict``,
    plus the workers credit and the candidate for later steps.  ``texts`` may
    pass a stored ``award_texts(awards)`` so the parsing runs once.
    """
    texts = award_texts(awards) if texts is None else texts
    hits = probe_hits(texts, index)
    t = texts.join(hits, "source_row_number", "left")
    for kind in ("credit", "workers", "nominee"):
        t = t.withColumn(f"{kind}_part_hits", F.coalesce(F.col(f"{kind}_part_hits"), _empty_keys()))

    credit_present = ~F.col("_credit_blank")
    is_agg = (credit_present & F.col("_credit_ph")) | (
        F.col("_credit_blank") & (F.col("_paren_ph") | (~F.col("_nominee_blank") & F.col("_nominee_ph")))
    )
    agg_source = (
        F.when(credit_present, F.lit("credit")).when(~F.col("_workers_blank"), F.lit("workers")).otherwise(F.lit("nominee"))
    )
    n_credit = F.size("_credit_parts")
    n_workers = F.size("_workers_parts")
    has_workers = F.col("_credit_blank") & F.col("workers_credit").isNotNull()

    # Steps 2 and 3: a credit or a workers credit, hit or candidate.
    s_matched = (
        F.when(credit_present & F.col("credit_whole_hit").isNotNull(), F.array(F.col("credit_whole_hit")))
        .when(credit_present, F.col("credit_part_hits"))
        .when(has_workers & F.col("workers_whole_hit").isNotNull(), F.array(F.col("workers_whole_hit")))
        .when(has_workers, F.col("workers_part_hits"))
        .otherwise(_empty_keys())
    )
    s_method = (
        F.when(credit_present & F.col("credit_whole_hit").isNotNull(), F.lit("exact"))
        .when(credit_present & (F.size("credit_part_hits") > 0), F.lit("split"))
        .when(has_workers & (F.size(s_matched) > 0), F.lit("workers"))
        .otherwise(F.lit("none"))
    )
    s_count = (
        F.when(s_method == "exact", F.lit(1))
        .when(s_method == "split", n_credit)
        .when(s_method == "workers", F.size(s_matched))
        .when(credit_present, n_credit)
        .when(has_workers, F.greatest(n_workers, F.lit(1)))
        .otherwise(F.lit(0))
    )
    s_source = F.when(credit_present, F.lit("credit")).when(has_workers, F.lit("workers")).otherwise(F.lit("none"))
    s_candidate = (
        F.when(s_method != "none", _null_str())
        .when(credit_present, X.display_key(F.col("artist")))
        .when(has_workers, X.display_key(F.col("workers_credit")))
        .otherwise(_null_str())
    )
    t = t.withColumns({
        "_is_agg": is_agg, "_agg_source": agg_source, "_s_matched": s_matched, "_s_method": s_method,
        "_s_count": s_count, "_s_source": s_source, "_s_candidate": s_candidate,
    })

    # Step 4: the nominee, for person-type categories with no candidate yet.
    reach_nominee = (
        ~F.col("_is_agg") & (F.col("_s_method") == "none") & F.col("_s_candidate").isNull()
        & F.col("_person_category") & ~F.col("_nominee_blank")
    )
    n_matched = (
        F.when(F.col("nominee_whole_hit").isNotNull(), F.array(F.col("nominee_whole_hit")))
        .otherwise(F.col("nominee_part_hits"))
    )
    t = t.withColumns({
        "_reach_nominee": reach_nominee,
        "_n_matched": F.when(reach_nominee, n_matched).otherwise(_empty_keys()),
    })
    nominee_hit = F.col("_reach_nominee") & (F.size("_n_matched") > 0)
    nominee_miss = F.col("_reach_nominee") & (F.size("_n_matched") == 0)

    matched = (
        F.when(F.col("_is_agg"), _empty_keys())
        .when(F.col("_s_method") != "none", F.col("_s_matched"))
        .when(nominee_hit, F.col("_n_matched"))
        .otherwise(_empty_keys())
    )
    method = (
        F.when(F.col("_is_agg"), F.lit("none"))
        .when(F.col("_s_method") != "none", F.col("_s_method"))
        .when(nominee_hit, F.lit("nominee"))
        .otherwise(F.lit("none"))
    )
    candidate = (
        F.when(F.col("_is_agg") | (F.col("_s_method") != "none") | nominee_hit, _null_str())
        .when(nominee_miss, X.display_key(F.col("nominee")))
        .otherwise(F.col("_s_candidate"))
    )
    source = (
        F.when(F.col("_is_agg"), F.col("_agg_source"))
        .when(F.col("_s_method") != "none", F.col("_s_source"))
        .when(F.col("_reach_nominee"), F.lit("nominee"))
        .otherwise(F.col("_s_source"))
    )
    count = (
        F.when(F.col("_is_agg"), F.lit(0))
        .when(F.col("_s_method") != "none", F.col("_s_count"))
        .when(nominee_hit, F.lit(1))
        .when(nominee_miss, F.lit(1))
        .otherwise(F.col("_s_count"))
    )
    t = t.withColumns({
        "matched_keys": matched, "match_method": method, "_candidate": candidate,
        "artist_source": source, "_count": count,
    })
    # Step 5: no candidate at all.
    t = t.withColumn(
        "credit_artist_count",
        F.when((F.col("match_method") == "none") & F.col("_candidate").isNull(), F.lit(0)).otherwise(F.col("_count")),
    ).withColumn("artist_key", F.coalesce(F.try_element_at(F.col("matched_keys"), F.lit(1)), F.col("_candidate")))

    result = t.select(
        "source_row_number", "artist_key", "matched_keys", "match_method", "artist_source",
        F.col("credit_artist_count").cast("int").alias("credit_artist_count"),
        F.when(F.col("_is_agg"), F.lit(1)).otherwise(F.lit(0)).alias("is_aggregate_credit"),
        F.when(F.size("matched_keys") > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_matched_spotify"),
        F.when(F.col("match_method") == "exact", F.lit(1)).otherwise(F.lit(0)).alias("is_matched_strict"),
        "workers_credit",
        F.col("_candidate").alias("candidate_key"),
    )
    if enable_fuzzy:
        from encore.operators.fuzzy import apply_fuzzy

        result = apply_fuzzy(result, index, fuzzy_threshold)
    return result


def exact_matches(awards: DataFrame, index: DataFrame) -> DataFrame:
    """Whole-credit lookup for awards with a non-blank, non-placeholder credit."""
    eligible = awards.filter(~X.is_blank(F.col("artist")) & ~X.is_placeholder(F.col("artist")))
    keyed = eligible.select("source_row_number", X.match_key(F.col("artist")).alias("match_key"))
    return keyed.join(index.select("match_key", "artist_key"), "match_key", "left").select(
        "source_row_number", "artist_key"
    )


def credit_parts(awards: DataFrame) -> DataFrame:
    """One row per surviving part of each non-blank credit, in credit order."""
    parts = awards.filter(~X.is_blank(F.col("artist"))).select(
        "source_row_number", F.posexplode(X.split_credit(F.col("artist"))).alias("pos", "part")
    )
    return parts.select("source_row_number", (F.col("pos") + 1).cast("int").alias("part_position"), "part")


def _ordered_part_hits(parts: DataFrame, index: DataFrame, id_col: str = "source_row_number") -> DataFrame:
    """Distinct index hits of the parts, in order of first appearance."""
    keyed = parts.withColumn("match_key", X.match_key(F.col("part")))
    hits = keyed.join(index.select("match_key", "artist_key"), "match_key", "inner")
    return hits.groupBy(id_col).agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("part_position", "artist_key"))),
                                     lambda s: s["artist_key"])).alias("matched_keys")
    )


def split_matches(awards: DataFrame, index: DataFrame) -> DataFrame:
    """For credits that missed as a whole: distinct part hits and the part count."""
    missed = exact_matches(awards, index).filter(F.col("artist_key").isNull()).select("source_row_number")
    base = awards.join(missed, "source_row_number", "left_semi")
    parts = credit_parts(base)
    n_parts = base.select("source_row_number", F.size(X.split_credit(F.col("artist"))).cast("int").alias("n_parts"))
    hits = _ordered_part_hits(parts, index)
    return n_parts.join(hits, "source_row_number", "left").select(
        "source_row_number", F.coalesce(F.col("matched_keys"), _empty_keys()).alias("matched_keys"), "n_parts"
    )


def bridge(cascade: DataFrame) -> DataFrame:
    """One row per matched key of every matched award, position among matched keys."""
    return cascade.filter(F.size("matched_keys") > 0).select(
        "source_row_number", "award_bk", "match_method", "recognition_tier",
        F.posexplode("matched_keys").alias("_pos", "artist_key"),
    ).select(
        "source_row_number", "artist_key", "award_bk",
        (F.col("_pos") + 1).cast("int").alias("artist_position"), "match_method", "recognition_tier",
    )


def song_confirmation(cascade: DataFrame, awards: DataFrame, tracks: DataFrame) -> DataFrame:
    """``is_song_confirmed``: the nominee is a title of the first matched artist.

    The award side (one probe per matched award) is joined into the catalogue
    rows with an inner join, so adaptive execution can broadcast it and the
    catalogue is scanned, never shuffled; only the few confirmations are
    deduplicated.
    """
    title_key = F.col("title_key") if "title_key" in tracks.columns else X.match_key(F.col("track_name"))
    probe = (
        cascade.select("source_row_number", F.try_element_at(F.col("matched_keys"), F.lit(1)).alias("_first"))
        .filter(F.col("_first").isNotNull())
        .join(awards.select("source_row_number", X.match_key(F.col("nominee")).alias("_nominee_key")),
              "source_row_number")
        .filter(F.col("_nominee_key").isNotNull())
    )
    titles = tracks.select("artist_key", title_key.alias("title_key"))
    confirmed = (
        titles.join(probe, (titles["artist_key"] == probe["_first"]) & (titles["title_key"] == probe["_nominee_key"]))
        .select("source_row_number").distinct().withColumn("_confirmed", F.lit(1))
    )
    return cascade.select("source_row_number").join(confirmed, "source_row_number", "left").select(
        "source_row_number", F.coalesce(F.col("_confirmed"), F.lit(0)).alias("is_song_confirmed")
    )


def recognition_by_artist(bridge_rows: DataFrame) -> DataFrame:
    """Per artist key: distinct tier A/B awards and whether any link is tier A."""
    ab = F.col("recognition_tier").isin("A", "B")
    return bridge_rows.groupBy("artist_key").agg(
        F.count_distinct(F.when(ab, F.col("award_bk"))).alias("artist_grammy_awards"),
        F.max(F.when(F.col("recognition_tier") == "A", F.lit(1)).otherwise(F.lit(0))).alias("is_grammy_artist_strict"),
    ).withColumn("is_grammy_artist", F.when(F.col("artist_grammy_awards") > 0, F.lit(1)).otherwise(F.lit(0)))


def recognition_flags(exploded: DataFrame, bridge_rows: DataFrame, keys: DataFrame | None = None,
                      artists: DataFrame | None = None) -> DataFrame:
    """Attach the three recognition columns to catalogue rows; 0 without links.

    With ``keys``, the rows' ``row_id`` and ``artist_key``, artists are looked up there and whole rows join by number.
    The further columns of ``artists``, one row per ``artist_key``, are attached on the same way.
    """
    flags = recognition_by_artist(bridge_rows)
    if artists is not None:
        flags = artists.join(by_shuffle(flags), "artist_key", "left")
    if keys is None:
        joined = exploded.join(flags, "artist_key", "left")
    else:
        found = keys.join(by_shuffle(flags), "artist_key").drop("artist_key")
        joined = exploded.join(by_shuffle(found), "row_id", "left")
    return joined.withColumns({
        "artist_grammy_awards": F.coalesce(F.col("artist_grammy_awards"), F.lit(0)).cast("bigint"),
        "is_grammy_artist": F.coalesce(F.col("is_grammy_artist"), F.lit(0)),
        "is_grammy_artist_strict": F.coalesce(F.col("is_grammy_artist_strict"), F.lit(0)),
    })


def catalogue_presence(awards_keys: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct (track_id, track_genre) listings of each award's artist key; 0 if none.

    With ``names_again`` in ``tracks``, whose listings are then unique, first
    mentions are counted per artist and no listing is compared.  Else catalogue
    rows are first cut to the artist keys the awards name.
    """
    wanted = awards_keys.select("artist_key").filter(F.col("artist_key").isNotNull()).distinct()
    if "names_again" in tracks.columns:
        counts = tracks.groupBy("artist_key").agg(F.count_if(F.col("names_again") == 0).alias("spotify_track_count"))
        per_artist = counts.join(wanted, "artist_key", "left_semi")
    else:
        relevant = tracks.select("artist_key", "track_id", "track_genre").join(wanted, "artist_key", "left_semi")
        per_artist = relevant.groupBy("artist_key").agg(
            F.count_distinct(F.struct("track_id", "track_genre")).alias("spotify_track_count")
        )
    return awards_keys.join(per_artist, "artist_key", "left").select(
        "source_row_number", "artist_key",
        F.coalesce(F.col("spotify_track_count"), F.lit(0)).cast("bigint").alias("spotify_track_count"),
    )


def recognition_change(bridge_rows: DataFrame, new_links: DataFrame, tracks: DataFrame) -> DataFrame:
    """Artists whose award count grows when ``new_links`` join the links of ``bridge_rows``.

    Returns count and flags before (``_off``) and after (``_on``) and the artist's rows in ``tracks``.  Only artists with
    a new tier A or B link are looked up, so the work grows with the new links and not with the catalogue.
    """
    columns = ("artist_key", "award_bk", "recognition_tier")
    gained = new_links.filter(F.col("recognition_tier").isin("A", "B")).select(*columns)
    artists = gained.select("artist_key").distinct()
    before = bridge_rows.select(*columns).join(artists, "artist_key", "left_semi")
    names = {"artist_grammy_awards": "awards", "is_grammy_artist": "recognised", "is_grammy_artist_strict": "strict"}
    off, on = (recognition_by_artist(links).select("artist_key", *(F.col(c).alias(f"{n}_{state}") for c, n in names.items()))
               for links, state in ((before, "off"), (before.unionByName(gained), "on")))
    rows = tracks.join(artists, "artist_key", "left_semi").groupBy("artist_key").agg(F.count(F.lit(1)).alias("track_rows"))
    changed = on.join(off, "artist_key", "left").fillna(0).join(rows, "artist_key").filter("awards_on > awards_off")
    return changed.select("artist_key", *(f"{n}_{state}" for n in names.values() for state in ("off", "on")), "track_rows")
