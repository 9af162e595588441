"""Reports that follow recipients, districts and outlets over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfnet.functions.classify import to_mbps
from shelfnet.functions.parse import upper_trim
from shelfnet.operators.joins import null_safe_join
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import CATEGORY1, CATEGORY2, MATCH_KEY, MERGED_MATCHES_SQL, library_estimates, library_estimates_sql, merged_matches
from shelfnet.plans.connections import classified_connections
from shelfnet.plans.survey import OUTLET_KEY, latest_outlets
from shelfnet.session import written
from shelfnet.sources.tables import read_table


def district_number(label: str | Column) -> Column:
    """Number in a district label; 0 for a district at large, null for a null or blank label."""
    text = F.trim(F.col(label) if isinstance(label, str) else label)
    digits = F.regexp_extract(text, r"\d+", 0)
    return F.when(text != "", F.when(digits != "", digits.cast("long")).otherwise(F.lit(0)))


def commitments_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Library commitments per state, congressional district and funding year, with the district's share of its state.

    Recipients without a district in a year form a group of their own, so the
    districts of a year add up to all library commitments.
    """
    place = ["ros_entity_number", "funding_year"]
    districts = read_table(spark, folder, "recipient_districts").groupBy(*place).agg(
        F.max(district_number("ros_congressional_district")).alias("district")
    )
    rows = library_estimates(read_table(spark, folder, "commitments")).join(districts, place, "left")

    def total(category: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("chosen_category_of_service") == category, F.col("estimate"))), F.lit(0.0))

    sums = rows.groupBy(upper_trim("ros_physical_state").alias("state"), "district", "funding_year").agg(
        total("Category1").alias("category1"), total("Category2").alias("category2"),
        F.count_distinct("ros_entity_number").alias("recipients"),
    ).withColumn("total", F.col("category1") + F.col("category2"))
    in_state = F.sum("total").over(Window.partitionBy("state", "funding_year"))
    return sums.select(
        "state", "district", "funding_year", "category1", "category2", "total", "recipients",
        F.try_divide("total", in_state).alias("share"),
    )


def retention(taking_part: DataFrame) -> DataFrame:
    """Cohorts of recipients by their first year, followed through every later year.

    ``taking_part`` has ros_entity_number and funding_year. ``lapsed`` took
    part in the year before but not in this one; ``returned`` take part again
    after at least one year without.
    """
    years = sorted(r[0] for r in taking_part.select("funding_year").distinct().collect())
    own = taking_part.groupBy("ros_entity_number").agg(F.array_sort(F.collect_set("funding_year")).alias("own"))
    year = F.explode(F.array(*map(F.lit, years)) if years else F.array().cast("array<int>")).alias("funding_year")
    each = own.select(F.col("own")[0].alias("cohort_year"), "own", year).filter("funding_year >= cohort_year")
    active, before = (F.array_contains("own", F.col("funding_year") - back) for back in (0, 1))
    counts = each.groupBy("cohort_year", "funding_year").agg(
        F.count("*").alias("cohort"), F.count_if(active).alias("active"), F.count_if(before & ~active).alias("lapsed"),
        F.count_if(active & ~before & (F.col("funding_year") > F.col("cohort_year"))).alias("returned"),
    )
    share = (F.col("active") / F.col("cohort")).alias("share")
    return counts.select("cohort_year", "funding_year", "cohort", "active", share, "lapsed", "returned")


def participation_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the library recipients that joined in a year still take part later, drop out or come back."""
    return retention(library_estimates(read_table(spark, folder, "commitments")).select("ros_entity_number", "funding_year"))


HISTORY_COLUMNS = ["LIBNAME", "ADDRESS", "CITY", "ZIP", "C_OUT_TY", "closed"]


def outlet_runs(outlets: DataFrame) -> DataFrame:
    """One row per outlet and unbroken run of survey years without a change of name, place, type or status."""
    tidy = [F.upper(F.trim(F.regexp_replace(c, r"\s+", " "))).alias(c) for c in HISTORY_COLUMNS[:-1]]
    closed = F.coalesce(F.col("STATSTRU") == 3, F.lit(False)).alias("closed")
    rows = outlets.select(*OUTLET_KEY, "PLS_YEAR", *tidy, closed).dropDuplicates([*OUTLET_KEY, "PLS_YEAR"])
    by_year = Window.partitionBy(*OUTLET_KEY).orderBy("PLS_YEAR")
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_year)), F.lit(c)) for c in HISTORY_COLUMNS]
    last = F.lag("PLS_YEAR").over(by_year)
    reason = F.when(last.isNull(), "new").when(last < F.col("PLS_YEAR") - 1, "returned").when(F.size("_changed") > 0, "changed")
    marked = rows.withColumn("_changed", F.array_compact(F.array(*differs))).withColumn("reason", reason)
    numbered = marked.withColumn("_run", F.count("reason").over(by_year))
    first = {c: F.min_by(c, "PLS_YEAR").alias(c) for c in ("reason", "_changed", *HISTORY_COLUMNS)}
    runs = numbered.groupBy(*OUTLET_KEY, "_run").agg(
        F.min("PLS_YEAR").alias("valid_from"), F.max("PLS_YEAR").alias("valid_to"), *first.values()
    )
    newest = outlets.agg(F.max("PLS_YEAR")).first()[0]
    changed = F.when(F.col("reason") == "new", F.array().cast("array<string>")).otherwise(F.col("_changed"))
    return runs.select(
        *OUTLET_KEY, "valid_from", "valid_to", (F.col("valid_to") == F.lit(newest)).alias("is_current"), "reason",
        changed.alias("changed"), *HISTORY_COLUMNS,
    )


def outlet_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of each survey outlet: when it opened, moved, was renamed, closed or came back."""
    return written(spark, outlet_runs(read_table(spark, folder, "pls_outlets")), "outlet-history")


DIRECTORY_TEXT = ["LIBNAME", "ADDRESS", "CITY", "STABR", "ZIP", "PHONE"]


def directory(entities: DataFrame, outlets: DataFrame) -> DataFrame:
    """Entities and outlets of every survey year in one list, in which each entity stands once a year.

    An outlet stands for its entity if it is the central outlet at the
    entity's own ZIP code; for a single-outlet entity also its bookmobile, or
    its central outlet anywhere. Entities that no outlet stands for are rows
    of their own.
    """
    year = ["FSCSKEY", "PLS_YEAR"]
    entities = entities.dropDuplicates(year)
    outlets = outlets.dropDuplicates([*year, "FSCS_SEQ"])
    admin = entities.select(*year, "C_ADMIN", "POPU_LSA", F.col("ZIP").alias("_zip"))
    single = F.col("C_ADMIN") == "SO"
    rank = (
        F.when((F.col("C_ADMIN") != "MA") & (F.col("C_OUT_TY") == "CE") & (F.col("ZIP") == F.col("_zip")), 1)
        .when(single & (F.col("C_OUT_TY") == "BS"), 2)
        .when(single & (F.col("C_OUT_TY") == "CE"), 3)
    )
    ranked = outlets.join(admin, year, "left").withColumn("_rank", F.when(rank.isNotNull(), F.struct(rank.alias("rank"), "FSCS_SEQ")))
    best = F.min("_rank").over(Window.partitionBy(*year))
    listed = ranked.withColumn("is_entity", F.coalesce(F.col("_rank") == best, F.lit(False)))
    shown = [*year, "FSCS_SEQ", "is_entity", *DIRECTORY_TEXT, "C_OUT_TY", "LOCALE", "LATITUDE", "LONGITUD", "C_ADMIN", "POPU_LSA"]
    alone = entities.join(listed.filter("is_entity").select(*year), year, "left_anti").select(
        *year, F.when(F.col("C_ADMIN") == "MA", 999).alias("FSCS_SEQ"), F.lit(True).alias("is_entity"), *DIRECTORY_TEXT,
        F.lit(None).cast("string").alias("C_OUT_TY"), F.lit(None).cast("int").alias("LOCALE"),
        *[F.lit(None).cast("double").alias(c) for c in ("LATITUDE", "LONGITUD")], "C_ADMIN", "POPU_LSA",
    )
    both = listed.select(F.lit("outlet").alias("kind"), *shown).unionByName(alone.select(F.lit("entity").alias("kind"), *shown))
    return both.select("kind", "FSCSKEY", "FSCS_SEQ", "PLS_YEAR", *shown[3:])


def survey_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Directory of all surveyed libraries by year, with names, addresses, locale and population."""
    entities, outlets = (read_table(spark, folder, t) for t in ("pls_entities", "pls_outlets"))
    return written(spark, directory(entities, outlets), "survey-directory")


def locale_group(code: str) -> Column:
    """City, Suburban, Town or Rural for a locale code, else null."""
    names = {1: "City", 2: "Suburban", 3: "Town", 4: "Rural"}
    return F.coalesce(*[F.when(F.col(code).between(10 * n + 1, 10 * n + 3), name) for n, name in names.items()])


def benchmark_by_library_group(spark: SparkSession, folder: str, year: int = 2022) -> DataFrame:
    """How many libraries meet the speed benchmark by size of community, by locale and by type of connection."""
    locale = latest_outlets(read_table(spark, folder, "pls_outlets")).select(*OUTLET_KEY, locale_group("LOCALE").alias("_locale"))
    people = F.col("POPU_LSA")
    population = (
        F.when(people.isNull(), "unknown").when(people == -3, "closedAE").when(people == -9, "suppressed")
        .when(people < 50_000, "under50").otherwise("over50")
    )
    groups = {"population": population, "locale": F.col("_locale"), "function": F.col("form_471_function_name")}
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), g.alias("group")) for d, g in groups.items()])).alias("g")
    best = classified_connections(spark, folder, year).join(locale, list(OUTLET_KEY), "left").select("benchmark", pairs)
    counts = best.groupBy("g.dimension", "g.group", "benchmark").agg(F.count("*").alias("libraries"))
    return counts.withColumn("share", F.col("libraries") / F.sum("libraries").over(Window.partitionBy("dimension", "group")))


def funding_panel(outlets: DataFrame, estimates: DataFrame, matches: DataFrame) -> DataFrame:
    """Every open outlet and survey year with its funding; columns as in ``outlet_funding_panel``.

    ``matches`` has one outlet at most for a recipient and state, so no
    funding row counts twice.
    """
    surveyed = latest_rows(outlets, [*OUTLET_KEY, "PLS_YEAR"], []).filter(~F.col("STATSTRU").eqNullSafe(F.lit(3)))
    rows = null_safe_join(estimates, matches.select(*MATCH_KEY, *OUTLET_KEY), MATCH_KEY)
    category = F.col("chosen_category_of_service")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(category == name, F.col("estimate"))), F.lit(0.0))

    download = to_mbps("download_speed", "form_471_download_speed_unit_name")
    funded = written(rows.sparkSession, rows.groupBy(*OUTLET_KEY, "funding_year").agg(
        F.count_distinct("ros_entity_number").alias("recipients"), total(CATEGORY1).alias("category1"), total(CATEGORY2).alias("category2"),
        F.max(F.when(category == CATEGORY1, download)).alias("best_download_mbps"),
    ), "outlet-funding")
    # An outlet has few funding years: they travel as one array, so that years without a survey need no rows of their own.
    years = funded.groupBy(*OUTLET_KEY).agg(F.collect_set("funding_year").alias("_years"))
    panel = surveyed.join(funded.withColumnRenamed("funding_year", "PLS_YEAR"), [*OUTLET_KEY, "PLS_YEAR"], "left").join(years, list(OUTLET_KEY), "left")
    return panel.select(
        *OUTLET_KEY, "PLS_YEAR", "STABR", "C_OUT_TY", "LOCALE",
        F.coalesce("recipients", F.lit(0)).alias("recipients"),
        F.coalesce("category1", F.lit(0.0)).alias("category1"), F.coalesce("category2", F.lit(0.0)).alias("category2"),
        "best_download_mbps", F.array_max(F.filter("_years", lambda y: y <= F.col("PLS_YEAR"))).alias("last_funded_year"),
    )


def outlet_funding_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every open survey outlet in every survey year with its funding, best speed and last funded year.

    The base table for participation studies: outlets without funding are in
    it, and the last funded year also counts years in which the outlet was not
    surveyed.
    """
    commitments, hand, prior, outlets = (read_table(spark, folder, n) for n in ("commitments", "hand_matches", "prior_matches", "pls_outlets"))
    estimates = library_estimates(commitments, ["download_speed", "form_471_download_speed_unit_name"])
    return funding_panel(outlets, estimates, merged_matches(hand, prior))


OUTLET_FUNDING_PANEL_SQL = f"""
WITH f AS (
  SELECT m.FSCSKEY, m.FSCS_SEQ, e.*,
         CASE form_471_download_speed_unit_name WHEN 'Gbps' THEN download_speed * 1000 WHEN 'Mbps' THEN download_speed END AS mbps
  FROM {library_estimates_sql(["download_speed", "form_471_download_speed_unit_name"])} AS e
  JOIN {MERGED_MATCHES_SQL} AS m
    ON m.ros_entity_number = e.ros_entity_number AND m.ros_physical_state IS NOT DISTINCT FROM e.ros_physical_state)
SELECT o.FSCSKEY, o.FSCS_SEQ, PLS_YEAR, STABR, C_OUT_TY, LOCALE,
       count(DISTINCT ros_entity_number) FILTER (funding_year = PLS_YEAR) AS recipients,
       coalesce(sum(estimate) FILTER (funding_year = PLS_YEAR AND chosen_category_of_service = '{CATEGORY1}'), 0) AS category1,
       coalesce(sum(estimate) FILTER (funding_year = PLS_YEAR AND chosen_category_of_service = '{CATEGORY2}'), 0) AS category2,
       max(mbps) FILTER (funding_year = PLS_YEAR AND chosen_category_of_service = '{CATEGORY1}') AS best_download_mbps,
       max(funding_year) FILTER (funding_year <= PLS_YEAR) AS last_funded_year
FROM (SELECT DISTINCT * FROM pls_outlets WHERE STATSTRU IS DISTINCT FROM 3) AS o
LEFT JOIN f ON f.FSCSKEY = o.FSCSKEY AND f.FSCS_SEQ = o.FSCS_SEQ
GROUP BY ALL"""
