from pyspark.sql import functions as F

from reelhouse.functions import (
    DURATION_LABELS,
    classify_duration,
    clean_country,
    fold,
    leading_double,
    leading_number,
    parse_added_date,
    register_functions,
)


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("ARDÜ",), ("ardu",), ("Ardu ",), ("Ramón",), ("Ёлка",), ("Αθήνα",), (None,)], "s string")
    got = [r[0] for r in df.select(fold("s")).collect()]
    assert got == ["ardu", "ardu", "ardu ", "ramon", "елка", "αθηνα", None]


def test_clean_country_strips_leading_commas_after_trim(spark):
    df = spark.createDataFrame([(" , Spain",), (",,Spain, ",), ("Spain,",), ("  ",)], "s string")
    got = [r[0] for r in df.select(clean_country("s")).collect()]
    assert got == ["Spain", "Spain,", "Spain,", ""]


def test_leading_number(spark):
    df = spark.createDataFrame([("90 min",), ("90min",), ("  7 mins",), ("min",), ("0" * 38 + "95 min",),
                                ("9" * 30,), ("1" + "0" * 40,), ("000",), (None,)], "s string")
    got = [r[0] for r in df.select(leading_number("s")).collect()]
    assert got == [90, 90, 7, 0, 95, 10 ** 30 - 1, None, 0, None]
    longer = spark.createDataFrame([("9" * 31 + " min",), (" 0090min",), ("min",), (None,)], "s string")
    assert [r[0] for r in longer.select(leading_double("s")).collect()] == [float("9" * 31), 90.0, 0.0, None]


def test_parse_added_date_is_strict(spark):
    values = ["September 5, 2020", " july 15, 2019", "SEPTEMBER 05, 2020", "Sept 5, 2019",
              "2019-09-05", "February 30, 2020", "February 29, 2020", "July  1, 2019", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [None if r[0] is None else r[0].isoformat() for r in df.select(parse_added_date("s")).collect()]
    assert got == ["2020-09-05", "2019-07-15", "2020-09-05", None, None, None, "2020-02-29", None, None]


def test_classifier_column_and_sql_function_agree(spark):
    pairs = [("TV Show", "2 Seasons"), ("tv show", None), ("Movie", "89 min"), ("movie", "90min"),
             ("Movie", "120 MIN"), ("Movie", "121 min"), ("Movie", None), ("Movie", "min"),
             ("Short", "10 min"), (None, "90 min"), ("Movie", "1 Season"),
             ("Movie", "0" * 40 + "95 min"), ("Movie", "1" + "0" * 40 + " min")]
    df = spark.createDataFrame(pairs, "type string, duration string")
    register_functions(spark)
    df.createOrReplaceTempView("pairs")
    by_sql = spark.sql("SELECT classify_duration(type, duration) AS s FROM pairs").collect()
    by_col = df.select(classify_duration("type", "duration").alias("s")).collect()
    assert by_sql == by_col
    L = DURATION_LABELS
    assert [r.s for r in by_col] == [L["series"], L["series"], L["short"], L["standard"], L["standard"],
                                     L["long"], L["unknown"], L["short"], L["unknown"], L["unknown"], L["unknown"],
                                     L["standard"], L["long"]]
    grouped = spark.sql("SELECT classify_duration(type, duration) AS s, count(*) AS n FROM pairs "
                        "GROUP BY classify_duration(type, duration)").collect()
    assert sum(r.n for r in grouped) == len(pairs)


def test_ratios_and_means_round_half_up_exactly(spark):
    from reelhouse.plans.analyses import half_up_ratio, mean_minutes

    rows = [(100, 2_000_001), (1, 200), (1, 8), (0, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [str(r[0]) for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == ["0.00", "0.01", "0.13", "0.00"]
    means = spark.createDataFrame([("181", 2), ("1" + "0" * 30, 4), ("100", 3)], "t string, n long").select(
        mean_minutes(F.col("t").cast("decimal(38,0)"), F.col("n"))).collect()
    assert [r[0] for r in means] == [90.5, 2.5e29, 33.3]
    mixed = spark.createDataFrame([("90", 2, 3e31), (None, 1, 3e31), ("181", 2, None)], "t string, n long, long double").select(
        mean_minutes(F.col("t").cast("decimal(38,0)"), F.col("n"), F.col("long"))).collect()
    assert [r[0] for r in mixed] == [1.5e31, 3e31, 90.5]
