"""Feature-table assembly and profile-cleaning jobs over a folder of tables.

Long features: renamed (version V2), pivoted per sample, filled per feature
group. Profiles: valid samples' devices looked up, packed cells decoded by
the cleaning dictionary. Both meet in a full outer join on the sample key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from woeflow.functions.columns import parse_number
from woeflow.operators import assemble as A
from woeflow.operators import clean as C
from woeflow.session import work_path
from woeflow.sources.tables import Workspace

# Features pivoted into the wide table, and the app feature groups with their
# indicator features.
PIVOT_FEATURES = ["ds_a_ind", "apa_000", "apa_001", "ds_b_ind", "apb_000", "ds_c_ind",
                  "apc_000", "cr_q01"]
GROUP_INDICATORS = {"app_0M_1M": "ds_a_ind", "app_1M_2M": "ds_b_ind", "app_2M_3M": "ds_c_ind"}
CLIENT = "lark_credit"
PROFILE_PREFIX = "a_"


def map_feature_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long feature rows renamed to V2 outside names, duplicates removed."""
    ws = Workspace(spark, folder)
    return A.map_feature_names(ws.factor_values, ws.factor_names, "V2")


def count_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples in the long feature table."""
    return A.count_samples(Workspace(spark, folder).factor_values)


def approx_count_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct samples; estimates stay within 2% of the exact count
    (the standard error is 0.4%)."""
    return A.approx_count_samples(Workspace(spark, folder).factor_values, 0.004)


def feature_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feature names with their feature group."""
    return A.feature_dictionary(Workspace(spark, folder).factor_values)


def pivot_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide numeric table, first-loaded value per cell."""
    return A.pivot_first(Workspace(spark, folder).factor_values, PIVOT_FEATURES)


def pivot_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide numeric table from cells that occur exactly once."""
    return A.pivot_unique(Workspace(spark, folder).factor_values, PIVOT_FEATURES)


def drop_invalid_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of entities whose device ids are all plausible."""
    return A.drop_invalid_keys(Workspace(spark, folder).samples)


def _profiles(ws: Workspace) -> DataFrame:
    return A.lookup_profiles(A.drop_invalid_keys(ws.samples), ws.device_profiles, PROFILE_PREFIX)


def lookup_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid samples with their device profile cells."""
    return _profiles(Workspace(spark, folder))


def merge_feature_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile side and long-feature side fully outer-joined per sample."""
    ws = Workspace(spark, folder)
    return A.merge_feature_sources(_profiles(ws), A.pivot_first(ws.factor_values, PIVOT_FEATURES))


def _feature_groups(ws: Workspace, features: list[str]) -> dict[str, str]:
    rows = (A.feature_dictionary(ws.factor_values.where(F.col("feature").isin(features)))
            .orderBy("feature", "type").collect())
    out: dict[str, str] = {}
    for r in rows:
        if r["type"] in GROUP_INDICATORS:
            out.setdefault(r["feature"], r["type"])
    return out


def fill_when_observed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 0-1 month app group: missing features become 0 where the group
    indicator is present and NULL where it is absent."""
    wide = A.pivot_first(Workspace(spark, folder).factor_values, PIVOT_FEATURES)
    return wide.select("input_key", "recall_date", "ds_a_ind",
                       *A.fill_when_observed(wide, "ds_a_ind", ["apa_000", "apa_001"]))


def fill_by_feature_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observed-group fill for every app feature group."""
    ws = Workspace(spark, folder)
    wide = A.pivot_first(ws.factor_values, PIVOT_FEATURES)
    return A.fill_by_feature_group(wide, GROUP_INDICATORS, _feature_groups(ws, PIVOT_FEATURES))


APPLICATION_SCALED = ["amount", "income", "age", "balance", "max_cpd", "nocall_day", "ontime_pay",
                      "app_count", "inquiries_3m"]
APPLICATION_PASS = ["util_ratio", "debt_income_pct"]


def cap_and_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applicant numeric features capped at mean + 4 sd and scaled by the
    cap; ratio and percent columns pass through."""
    apps = Workspace(spark, folder).applications
    columns = ["app_id", *APPLICATION_SCALED, *APPLICATION_PASS, "target"]
    scaled = [c for c in APPLICATION_SCALED if "pct" not in c and "ratio" not in c]
    return C.cap_and_scale(apps.select(*columns), scaled, ["app_id", *APPLICATION_PASS, "target"])


WEIGHTED_TAGS = ("a_gbm_bhm_purb_purw", ["deals", "mall", "guide", "luxury", "digital"])
NONZERO_TAGS = ("a_gbm_bhm_purb_pref", ["outdoor", "mother", "books", "beauty", "sports", "pets"])


def expand_weighted_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-tag weights per listed tag, plus the entry count."""
    profiles = Workspace(spark, folder).device_profiles
    col, tags = WEIGHTED_TAGS
    weights = C.tag_weights(col, tags)
    return profiles.select("imei", *[w.alias(t) for w, t in zip(weights, tags)],
                           C.entry_count(col).alias("n_entries"))


def expand_nonzero_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Preference-tag weights per listed tag, zero weights as missing."""
    profiles = Workspace(spark, folder).device_profiles
    col, tags = NONZERO_TAGS
    weights = C.tag_weights(col, tags, zero_as_missing=True)
    return profiles.select("imei", *[w.alias(t) for w, t in zip(weights, tags)])


def split_label_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gender label and its confidence."""
    label, conf = C.label_confidence("a_cpl_indm_gend_s")
    return Workspace(spark, folder).device_profiles.select("imei", label.alias("label"),
                                                          conf.alias("confidence"))


def _rules(ws: Workspace, stripped_columns: list[str]) -> list:
    rows = ws.clean_rules.select("var_name", "type", "rule", "param").collect()
    return [r for r in rows if r["var_name"] in stripped_columns]


def extract_pair_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number after '&' for every numeric-rule profile column."""
    ws = Workspace(spark, folder)
    profiles = ws.device_profiles
    stripped = [c[len(PROFILE_PREFIX):] for c in profiles.columns if c.startswith(PROFILE_PREFIX)]
    rules = [r for r in _rules(ws, stripped) if r["type"] == "num"]
    order = {c: i for i, c in enumerate(stripped)}
    rules.sort(key=lambda r: order[r["var_name"]])
    return profiles.select("imei", *[C.pair_value(PROFILE_PREFIX + r["var_name"]).alias(
        r["var_name"]) for r in rules])


def resolution_to_pixels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Screen resolution as a pixel count."""
    return Workspace(spark, folder).device_profiles.select(
        "imei", C.pixels("a_cpl_dvm_reso").alias("pixels"))


def strip_unit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Screen size in inches from text with the unit suffix."""
    return Workspace(spark, folder).device_profiles.select(
        "imei", C.strip_unit("a_cpl_dvm_scsize", "英寸").alias("size"))


def months_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months from the device release date to the sample's recall date."""
    prof = _profiles(Workspace(spark, folder))
    return prof.select("input_key", "recall_date",
                       C.months_since("cpl_dvm_time", "recall_date").alias("months"))


def shift_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recall dates shifted one month ahead, clamped to month end."""
    samples = Workspace(spark, folder).samples
    return samples.select("input_key", "recall_date",
                          F.add_months("recall_date", 1).alias("shifted"))


def cleaning_columns(rules: list, stripped_order: list[str]) -> list[Column]:
    """Compile cleaning rules into named output columns: categorical
    pass-through (ONL_<var>_C), number after '&' (ONL_<var>_N), then the
    parsing rules (CON_...), each group in profile column order."""
    order = {c: i for i, c in enumerate(stripped_order)}
    by_type = {t: sorted([r for r in rules if r["type"] == t], key=lambda r: order[r["var_name"]])
               for t in ("char", "num", "clean")}
    cols: list[Column] = []
    for r in by_type["char"]:
        cols.append(C.empty_to_null(r["var_name"]).alias(f"ONL_{r['var_name']}_C"))
    for r in by_type["num"]:
        cols.append(C.pair_value(r["var_name"]).alias(f"ONL_{r['var_name']}_N"))
    for r in by_type["clean"]:
        v, rule, param = r["var_name"], r["rule"], r["param"]
        if rule == "pixels":
            cols.append(C.pixels(v).alias(f"CON_{v}_N"))
        elif rule == "strip_unit":
            cols.append(C.strip_unit(v, param or "").alias(f"CON_{v}_N"))
        elif rule == "months_since":
            cols.append(C.months_since(v, "recall_date").cast("double").alias(f"CON_{v}_N"))
        elif rule == "label_conf":
            label, conf = C.label_confidence(v)
            cols += [C.empty_to_null(label).alias(f"CON_{v}_C"), conf.alias(f"CON_{v}_CONF_N")]
        elif rule in ("weighted_tags", "nonzero_tags"):
            tags = [t.strip() for t in (param or "").split(",") if t.strip()]
            weights = C.tag_weights(v, tags, zero_as_missing=(rule == "nonzero_tags"))
            cols += [w.alias(f"CON_{v}_{t}_N") for w, t in zip(weights, tags)]
            if rule == "weighted_tags":
                cols.append(C.entry_count(v).alias(f"CON_{v}_CNT_C"))
    return cols


def clean_profiles(ws: Workspace) -> DataFrame:
    """Valid samples' profiles decoded by the cleaning dictionary."""
    prof = _profiles(ws)
    stripped = [c[len(PROFILE_PREFIX):] for c in ws.device_profiles.columns
                if c.startswith(PROFILE_PREFIX)]
    rules = _rules(ws, stripped)
    return prof.select("input_key", "recall_date", "label", *cleaning_columns(rules, stripped))


def clean_by_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, suffix-named profile features per valid sample."""
    return clean_profiles(Workspace(spark, folder))


def cast_by_suffix(cleaned: DataFrame) -> DataFrame:
    """Class (text after the last '_') and source name (without the 4-char
    prefix and 2-char suffix) of every cleaned feature column."""
    names = [c for c in cleaned.columns if c not in ("input_key", "recall_date", "label")]
    spark = cleaned.sparkSession
    return spark.createDataFrame([(n, n.rsplit("_", 1)[-1], n[4:-2]) for n in names],
                                 "var_name string, class string, var_name_en string")


def cast_by_suffix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Variable dictionary of the cleaned profile features."""
    return cast_by_suffix(clean_profiles(Workspace(spark, folder)))


def union_dictionaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long-feature dictionary stacked with the cleaned-profile dictionary."""
    ws = Workspace(spark, folder)
    long_dict = A.feature_dictionary(ws.factor_values).select(
        "feature", "type", F.lit("N").alias("class"), F.lit(None).cast("string").alias("var_name_bt"))
    prof_dict = cast_by_suffix(clean_profiles(ws)).select(
        F.col("var_name").alias("feature"), F.lit(None).cast("string").alias("type"), "class",
        F.col("var_name_en").alias("var_name_bt"))
    return long_dict.unionByName(prof_dict)


def long_feature_table(ws: Workspace) -> DataFrame:
    """One row per sample with every mapped long feature under its V2 name, filled by feature group."""
    mapping = ws.factor_names.where(F.col("version") == "V2").select(
        F.col("internal_name").alias("feature"), "outside_name").distinct()
    # At most one row for each line of the name mapping.
    groups = {r["outside_name"]: r["type"] for r in A.feature_dictionary(ws.factor_values).join(mapping, "feature")
              .groupBy("outside_name").agg(F.min("type").alias("type")).collect()}
    wide = A.pivot_cells(A.first_cells(ws.factor_values, ws.factor_names, "V2"), sorted(groups))
    outside = {r["feature"]: r["outside_name"] for r in mapping.where(F.col("feature").isin(*GROUP_INDICATORS.values())).collect()}
    indicators = {g: outside[i] for g, i in GROUP_INDICATORS.items() if outside.get(i) in groups}
    return A.fill_by_feature_group(wide, indicators, groups)


def build_feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide modelling table: every mapped long feature, fully outer-joined with cleaned
    profiles of valid samples, with side marks."""
    ws = Workspace(spark, folder)
    return A.merge_feature_sources(clean_profiles(ws), long_feature_table(ws))


def collect_client_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one client's sample keys and its long rows renamed to V2 names,
    with the sample count and the feature dictionary of those rows."""
    ws = Workspace(spark, folder)
    path = work_path(spark, f"client-{CLIENT}")
    keys = ws.samples.where(F.col("customer_name") == F.lit(CLIENT))
    keys.write.mode("overwrite").parquet(f"{path}/sample_keys")
    staged_keys = spark.read.parquet(f"{path}/sample_keys").select(*A.SAMPLE_KEY).distinct()
    rows = ws.factor_values.join(staged_keys, A.SAMPLE_KEY, "left_semi")
    mapped = A.map_feature_names(rows, ws.factor_names, "V2")
    mapped.write.mode("overwrite").parquet(f"{path}/long_rows")
    staged = spark.read.parquet(f"{path}/long_rows")
    A.count_samples(staged).write.mode("overwrite").parquet(f"{path}/sample_count")
    A.feature_dictionary(staged).write.mode("overwrite").parquet(f"{path}/feature_dictionary")
    return staged.select(*A.LONG_COLUMNS)


def feature_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each client's samples carrying each mapped feature with a
    numeric value."""
    ws = Workspace(spark, folder)
    samples = ws.samples.select("customer_name", *A.SAMPLE_KEY).distinct()
    sizes = samples.groupBy("customer_name").agg(F.count(F.lit(1)).alias("_n"))
    mapped = A.map_feature_names(ws.factor_values, ws.factor_names, "V2")
    hits = (mapped.where(parse_number("value").isNotNull())
            .select(*A.SAMPLE_KEY, "feature").distinct())
    joined = samples.join(hits, A.SAMPLE_KEY, "inner")
    counts = joined.groupBy("customer_name", "feature").agg(
        F.count(F.lit(1)).cast("long").alias("n_with"))
    return (counts.join(sizes, "customer_name")
            .select("customer_name", "feature", "n_with",
                    F.try_divide(F.col("n_with").cast("double"), F.col("_n")).alias("coverage")))
