"""Hand-built inputs for the rules each operator must honour.

All lines below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.parsing import parse_double, parse_double_or_nan, parse_loose_date
from epiflow.functions.units import dew_point_kelvin, iso_week, iso_week_year, marker_size, whole_cases
from epiflow.operators import curated, forecast, model, notifications, profiling, serving, store, training, weather
from epiflow.plans import panel
from tests.conftest import landed

W_HEADER = "min,max,mean,date,precip,hum,p,wind,dir,vis,station,events"
N_HEADER = "d,yw,week,year,onset,sex,age,state,unit,geocode,id,class"


def wline(mn, mx, mean, date, hum, station):
    return f"{mn},{mx},{mean},{date},0.0,{hum},1010,5,90,9,{station},"


def nline(week, year, geocode, nid):
    return f"2016-01-05,201601,{week},{year},2016-01-04,M,30,33,1,{geocode},{nid},1"


def test_dates_and_iso_weeks(spark):
    df = spark.createDataFrame([("2016-1-5",), ("2016-02-30",), ("2016-01-01",), ("2014-12-29",)], ["s"])
    d = parse_loose_date(F.col("s"))
    got = [(r[0], r[1], r[2]) for r in df.select(d, iso_week_year(d), iso_week(d)).collect()]
    assert got == [(dt.date(2016, 1, 5), 2016, 1), (None, None, None), (dt.date(2016, 1, 1), 2015, 53), (dt.date(2014, 12, 29), 2015, 1)]


def test_dew_point(spark):
    df = spark.createDataFrame([(25.0, 80.0), (30.0, 100.0), (0.0, 50.0), (20.0, 0.0)], ["t", "h"])
    got = [r[0] for r in df.select(dew_point_kelvin(F.col("t"), F.col("h"))).collect()]
    assert [round(x, 6) for x in got[:3]] == [294.45891, 303.15, 263.953519]
    assert got[3] is None


def test_lenient_parsing(spark):
    df = spark.createDataFrame([("",), ("NaN",), ("1.5",), ("NA",), ("-",)], ["s"])
    plain = [r[0] for r in df.select(parse_double(F.col("s"))).collect()]
    nan_ok = [r[0] for r in df.select(parse_double_or_nan(F.col("s"))).collect()]
    assert plain == [None, None, 1.5, None, None]
    assert nan_ok[0] is None and math.isnan(nan_ok[1]) and nan_ok[2] == 1.5


def test_notification_field_count_and_keys(spark):
    lines = landed(
        spark,
        "n.csv",
        N_HEADER,
        [
            nline(5, 2016, "3304557", "1"),
            nline("05", 2016, "3304557", "2"),
            nline(5, 2016, "3304557", "2"),
            nline(5, 2016, "3304557", ""),
            nline(5, 2016, " 3304557", "3"),
            nline(5, "", "3304557", "4"),
            nline(5, 2016, "9999999", "5"),
            '2016-01-05,201601,5,2016,2016-01-04,M,30,33,"Unit, A",5300108,6,1',
            "2016-01-05,201601,5,2016,2016-01-04,M,30,33,1,3304557",
            "",
        ],
    )
    counts = notifications.weekly_case_counts(notifications.clean_notifications(lines)).collect()
    assert [(r.city, r.year, r.wkofyear, r.num_cases) for r in counts] == [("Rio de Janeiro", 2016, 5, 4)]
    q = {(r.line_no, r.n_fields, r.reason) for r in notifications.notification_quarantine(lines).collect()}
    assert q == {(7, 12, "bad_key"), (9, 13, "field_count"), (10, 10, "field_count"), (11, 1, "field_count")}


def test_weekly_weather_rules(spark):
    lines = landed(
        spark,
        "w.csv",
        W_HEADER,
        [
            wline(20, 30, 25, "2016-1-4", 80, "SBRJ"),
            wline(18, 31, 26, "2016-01-05", 0, "SBRJ"),
            wline(19, 29, 24, "2016-02-30", 80, "SBRJ"),
            wline("-", 29, 24, "2016-01-06", 80, "SBRJ"),
            wline(19, 29, 24, "2016-01-06", 80, "sbrj"),
            wline(10, 20, 15, "2016-01-11", 50, "SBSV"),
            "1,2,3,2016-01-11,0,50,1,2,3,SBSV",
        ],
    )
    rows = {(r.city, r.year, r.wkofyear): r for r in weather.weekly_weather(weather.clean_weather_readings(lines)).collect()}
    rio = rows[("Rio de Janeiro", 2016, 1)]
    assert rio.dew_pt_temp_K is None
    assert rio.max_temp_K == pytest.approx(31 + 273.15) and rio.min_temp_K == pytest.approx(18 + 273.15)
    assert rio.avg_temp_C == pytest.approx(25.5) and rio.rel_hum_pct == pytest.approx(40.0)
    sal = rows[("Salvador", 2016, 2)]
    assert sal.dew_pt_temp_K is not None
    reasons = {(r.line_no, r.reason) for r in weather.weather_quarantine(lines).collect()}
    assert reasons == {(4, "bad_date"), (5, "bad_number"), (8, "field_count")}


def test_panel_join_is_inner_and_matches_padded_weeks(spark):
    w = landed(spark, "w.csv", W_HEADER, [wline(20, 30, 25, "2016-02-01", 80, "SBBR"), wline(20, 30, 25, "2016-02-08", 80, "SBBR")])
    n = landed(spark, "n.csv", N_HEADER, [nline("05", 2016, "5300108", "1"), nline(5, 2016, "5300108", "1"), nline(9, 2016, "5300108", "2")])
    rows = panel.surveillance_panel(w, n).collect()
    assert [(r.city, r.year, r.wkofyear, r.num_cases) for r in rows] == [("Brasilia", 2016, 5, 2)]


FEATURE_HEADER = ",".join(["city_code", "year", "week", "week_start"] + [f"m{i}" for i in range(4, 24)])


def fline(code, year, week, start, values):
    return ",".join([code, str(year), str(week), start] + [str(v) for v in values])


def test_curated_panel_zip_and_unknown_code(spark):
    full = [0.1] * 20
    sparse = [""] * 6 + [300.0, 295.0, 305.0, 290.0, "", 80.0, "", "", "", 27.0, "", "", "", ""]
    nan_meas = [0.1] * 6 + ["NaN"] + [0.1] * 13
    feats = landed(
        spark,
        "f.csv",
        FEATURE_HEADER,
        [fline("sj", 1990, "05", "1990-01-29", full), fline("xx", 1990, 6, "1990-02-05", sparse), fline("iq", 1990, 7, "1990-02-12", nan_meas), fline("sj", 1990, 8, "1990-02-19", full)],
    )
    labels = landed(spark, "l.csv", "city,year,week,cases", ["sj,1990,5,10", "xx,1990,6,3", "sj,1990,8,4", "iq,1990,7,9", "sj,1990,9,1"])
    rows = sorted(curated.curated_panel(feats, labels).collect(), key=lambda r: r.wkofyear)
    assert [(r.city, r.wkofyear, r.num_cases) for r in rows] == [("San Juan", 5, 10), (None, 6, 3), ("Iquitos", 7, 4), ("San Juan", 8, 9)]
    assert math.isnan(rows[2].avg_temp_K)
    z = {r.line_no: r.key_match for r in curated.curated_zip(feats, labels).collect()}
    assert z == {2: True, 3: True, 4: False, 5: False, 6: None}
    m = training.training_matrix(panel.union_panels(curated.curated_panel(feats, labels), curated.curated_panel(feats, labels).limit(0))).collect()
    assert all(sum(r[c] for c in training.FEATURE_COLUMNS[:5]) <= 1 for r in m)
    unknown = [r for r in m if r.num_cases == 3]
    assert unknown and all(r[c] == 0 for r in unknown for c in training.FEATURE_COLUMNS[:5])


def test_profiling_quartiles_completeness_and_impute(spark):
    feats = landed(
        spark,
        "f.csv",
        "a,b,c,d,e,f,g,h,i,j",
        ["1,x,,,,,,,,", "2,y,1,1,1,1,1,1,1,1", "3,,NaN,1,1,1,1,1,1,1", "10,z,4,1,1,1,1,1,1,1", "NaN"],
    )
    d = {r.column_name: r for r in profiling.describe_numeric(feats).collect()}
    assert "b" not in d
    assert (d["a"].q25, d["a"].q50, d["a"].q75, d["a"]["count"]) == (1.75, 2.5, 4.75, 4)
    comp = {r.line_no: r.n_present for r in profiling.row_completeness(feats).collect()}
    assert comp == {2: 2, 3: 10, 4: 8, 5: 10, 6: 0}
    assert profiling.min_row_completeness(feats).first().min_present == 0
    kinds = {r.column_name: r.inferred_type for r in profiling.infer_schema(feats).collect()}
    assert kinds["a"] == "double" and kinds["b"] == "string" and kinds["d"] == "int"
    assert profiling.table_shape(feats).first().asDict() == {"n_rows": 5, "n_cols": 10}


def test_impute_mean_fills_null_and_nan(spark):
    header = ",".join(["city", "year", "week", "start"] + [f"m{i}" for i in range(20)])
    rows = [["sj", "1990", "1", "d"] + [str(v)] * 20 for v in ("1", "NaN", "", "4")]
    feats = landed(spark, "f.csv", header, [",".join(r) for r in rows])
    kept = profiling.drop_sparse_rows(feats).collect()
    assert {r.line_no for r in kept} == {2, 5}
    dense = landed(spark, "f.csv", header, [",".join(r[:4] + [r[4]] + ["7"] * 19) for r in rows])
    got = {r.line_no: r.veg_index_ne for r in profiling.impute_mean(dense).collect()}
    assert got == {2: 1.0, 3: 2.5, 4: 2.5, 5: 4.0}


def test_impute_mean_fails_on_an_all_missing_measure(spark):
    header = ",".join(["city", "year", "week", "start"] + [f"m{i}" for i in range(20)])
    feats = landed(spark, "f.csv", header, [",".join(["sj", "1990", "1", "d", ""] + ["1"] * 19)])
    with pytest.raises(Exception):
        profiling.impute_mean(feats).collect()


DOC_SCHEMA = forecast.DOC_SCHEMA


def doc(doc_id, city, polled, days, raw=None):
    import json

    body = raw if raw is not None else json.dumps({"daily": {"data": days}})
    return (doc_id, city, polled, polled, body)


def day(tmax, tmin, dew, hum):
    return {"temperatureMax": tmax, "temperatureMin": tmin, "dewPoint": dew, "humidity": hum}


def test_forecast_rollup_and_quarantine(spark):
    t0 = dt.datetime(2017, 7, 5, 12, 0)
    future = [day(30 + i, 20 + i, 18 + i, 0.75) for i in range(7)]
    no_dew = [day(30, 20, 18, 0.7), {"temperatureMax": 31, "temperatureMin": 21, "humidity": 0.5}]
    docs = spark.createDataFrame(
        [
            doc(1, "Iquitos", t0, [day(99, -99, 0, 0.1)] + future),
            doc(2, "Iquitos", t0, None, raw='{"daily":{"data":[{"temperatureMax":1'),
            doc(3, "Iquitos", t0, [day(30, 20, 18, 0.7)]),
            doc(4, "Iquitos", t0, no_dew),
            doc(5, "iquitos", t0, [day(30, 20, 18, 0.7)] + future),
            doc(6, "Iquitos", t0, [{"temperatureMax": None}, day(30, 20, 18, 0.7)]),
        ],
        DOC_SCHEMA,
    )
    r = {x.doc_id: x for x in forecast.forecast_rollup(docs).collect()}
    assert set(r) == {1, 6}
    got = [round(r[1][c], 6) for c in forecast.FORECAST_MEASURES]
    assert got == [301.15, 294.15, 309.15, 293.15, 75.0, 28.0]
    q = {x.doc_id: x.reason for x in forecast.forecast_quarantine(docs).collect()}
    assert q == {2: "unreadable", 3: "no_future_day", 4: "missing_field", 5: "unknown_city"}
    days = forecast.forecast_days(docs).filter("doc_id = 1").count()
    assert days == 8


def test_regression_metrics(spark):
    df = spark.createDataFrame([(2.0, 1.0), (4.0, 7.0)], ["prediction", "label"])
    m = model.regression_metrics(df).first()
    assert (m.mae, m.mse, round(m.rmse, 6)) == (2.0, 5.0, 2.236068)


def test_clamp_and_marker_size(spark):
    df = spark.createDataFrame([(-3.2,), (0.7,), (100.9,)], ["p"])
    rows = df.select(whole_cases(F.col("p")).alias("c")).select("c", marker_size(F.col("c")).alias("s")).collect()
    assert [(r.c, r.s) for r in rows] == [(0, 0.0), (0, 0.0), (100, 20.0)]


def test_history_order_is_numeric(spark):
    hist = spark.createDataFrame(
        [("B", 2016, 10, 1), ("A", 2016, 2, 5), (None, 2016, 2, 1), ("A", 2015, 52, 3)],
        "city string, year int, week_of_year int, num_cases bigint",
    )
    rows = serving.history_ordered(hist).orderBy("pos").collect()
    assert [(r.pos, r.year, r.week_of_year, r.city) for r in rows] == [(1, 2015, 52, "A"), (2, 2016, 2, "A"), (3, 2016, 2, None), (4, 2016, 10, "B")]


STORE_ROW = "index bigint, city string, wkfrstday date, avg_temp_K double, dew_pt_temp_K double, max_temp_K double, min_temp_K double, rel_hum_pct double, avg_temp_C double, num_cases double, polled_at timestamp_ntz"


def _batch(spark, rows):
    return spark.createDataFrame(
        [(c, d, v, v, v, v, v, v, n, p) for c, d, v, n, p in rows],
        "city string, wkfrstday date, avg_temp_K double, dew_pt_temp_K double, max_temp_K double, min_temp_K double, rel_hum_pct double, avg_temp_C double, num_cases double, polled_at timestamp_ntz",
    )


def test_upsert_keeps_index_newest_poll_and_other_days(spark, tmp_path):
    d1, d2, d0 = dt.date(2017, 7, 1), dt.date(2017, 7, 2), dt.date(2017, 6, 30)
    name = store.create_prediction_store(spark, "epiflow_test", "p_upsert", str(tmp_path / "t"), str(tmp_path / "db"))
    seed = spark.createDataFrame([(7, "Iquitos", d0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, dt.datetime(2017, 6, 30, 9))], STORE_ROW)
    store.seed_store(spark, name, seed)
    first = dt.datetime(2017, 7, 1, 8)
    second = dt.datetime(2017, 7, 1, 20)
    store.upsert_predictions(spark, name, _batch(spark, [("Iquitos", d1, 1.0, 10.0, first)]))
    store.upsert_predictions(spark, name, _batch(spark, [("Iquitos", d1, 2.0, 20.0, second)]))
    store.upsert_predictions(spark, name, _batch(spark, [("Iquitos", d1, 1.0, 10.0, first)]))
    store.upsert_predictions(spark, name, _batch(spark, [("Iquitos", d2, 3.0, 30.0, dt.datetime(2017, 7, 2, 8))]))
    rows = {(r.city, r.wkfrstday): r for r in store.read_store(spark, name).collect()}
    assert len(rows) == 3
    assert rows[("Iquitos", d0)]["index"] == 7
    day1 = rows[("Iquitos", d1)]
    assert (day1["index"], day1.num_cases, day1.polled_at) == (8, 20.0, second)
    assert rows[("Iquitos", d2)]["index"] == 9


def test_store_rejects_nulls(spark, tmp_path):
    name = store.create_prediction_store(spark, "epiflow_test", "p_nulls", str(tmp_path / "t"), str(tmp_path / "db"))
    bad = spark.createDataFrame([(1, "Iquitos", dt.date(2017, 7, 1), None, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, dt.datetime(2017, 7, 1))], STORE_ROW)
    with pytest.raises(Exception):
        store.seed_store(spark, name, bad)


def test_store_setup_is_idempotent(spark, tmp_path):
    args = ("epiflow_test", "p_setup", str(tmp_path / "t"), str(tmp_path / "db"))
    name = store.create_prediction_store(spark, *args)
    row = spark.createDataFrame([(1, "Iquitos", dt.date(2017, 7, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, dt.datetime(2017, 7, 1))], STORE_ROW)
    store.seed_store(spark, name, row)
    store.create_prediction_store(spark, *args)
    assert store.read_store(spark, name).count() == 1
    plan = store.read_store(spark, name).filter(F.col("wkfrstday") == F.lit(dt.date(2017, 7, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(wkfrstday" in plan


def test_approximate_quartiles_stay_within_rank_error(spark, sf001):
    from epiflow.sources.lines import CURATED_FEATURE_LINES, header_names, read_table

    lines = read_table(spark, sf001, CURATED_FEATURE_LINES)
    exact = {r.column_name: r for r in profiling.describe_numeric(lines).collect()}
    approx = {r.column_name: r for r in profiling.describe_numeric(lines, approximate=True).collect()}
    assert set(exact) == set(approx)
    names = header_names(lines)
    cells = profiling.frame_cells(lines, names).collect()
    for name, a in approx.items():
        pos = names.index(name)
        vals = sorted(float(c.v) for c in cells if c.position == pos and c.v not in (None, "", "NaN"))
        n = len(vals)
        assert (a["count"], a["min"], a["max"]) == (exact[name]["count"], exact[name]["min"], exact[name]["max"])
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            target = (n - 1) * p
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


DAY = '{"temperatureMax": 30.5, "temperatureMin": 20, "dewPoint": "18.5", "humidity": 0.5}'


@pytest.mark.parametrize(
    "body, reason",
    [
        (f'{{"daily": {{"data": [{DAY}, {DAY}]}}}}', None),
        (f'{{"daily": {{"data": [7, {DAY}]}}}}', None),
        (f'{{"daily": {{"data": [null, {DAY}]}}}}', None),
        (f'{{"daily": {{"data": ["today", {DAY}, {DAY}], "x": null}}}} \n', None),
        (f"{{'daily': {{'data': [{DAY}, {DAY}]}}}}", "unreadable"),
        (f'{{"daily": {{"data": [{DAY}, {DAY}], "x": NaN}}}}', "unreadable"),
        (f'{{"daily": {{"data": [{DAY}, {DAY}]}}}} and more', "unreadable"),
        (f'{{"daily": {{"data": [{DAY}, {DAY}]}}}}, 1', "unreadable"),
        (f'{{"daily": {{"data": [{DAY}, {DAY}]', "unreadable"),
        (f'{{"daily": {{"data": {DAY}}}}}', "unreadable"),
        ('{"daily": {"data": null}}', "unreadable"),
        ('{"daily": [1]}', "unreadable"),
        ("[]", "unreadable"),
        ("", "unreadable"),
        ("7", "unreadable"),
        (f'{{"daily": {{"data": [{DAY}]}}}}', "no_future_day"),
        ('{"daily": {"data": []}}', "no_future_day"),
        (f'{{"daily": {{"data": [{DAY}, 7]}}}}', "missing_field"),
        (f'{{"daily": {{"data": [{DAY}, "rain", {DAY}]}}}}', "missing_field"),
        (f'{{"daily": {{"data": [{DAY}, null]}}}}', "missing_field"),
        (f'{{"daily": {{"data": [{DAY}, {DAY.replace("0.5}", "null}")}]}}}}', "missing_field"),
    ],
)
def test_made_up_forecast_bodies_get_the_right_reason(spark, body, reason):
    docs = spark.createDataFrame([(1, "Salvador", body)], "doc_id long, city string, body string")
    assert forecast.with_reason(docs).first()["reason"] == reason
