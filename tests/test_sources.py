"""Latin-1 CSV readers: encoding, quoting, null tokens, header stripping and round trips."""

import os

import pytest
from pyspark.sql import functions as F

from dockflow.sources import tables as tb
from dockflow.sources.csv import read_stations, read_trips, strip_headers, write_csv

HEADER = ' station_id ,\tname,region ,status,lon,lat,capacity,go_live_date\n'


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    return path


def test_latin1_quotes_and_tokens(spark, scratch):
    # Made-up station rows exercising accents, quoted commas, doubled quotes and null tokens.
    path = _write(scratch, "stations.csv", HEADER
                  + '1,Caf\xe9 \xd8resund,"Down, town",Active,-118.2,34.0,10,2020-01-02\n'
                  + '2,"Say ""hi"" St", Eastgate ,Inactive,NA,N/A,NULL,\n'
                  + '3,Plain,None,null,NaN,1.5,,None\n')
    rows = {r.station_id: r for r in read_stations(spark, path).collect()}
    assert rows[1].name == "Caf\xe9 \xd8resund" and rows[1].region == "Down, town"
    assert rows[2].name == 'Say "hi" St' and rows[2].region == " Eastgate "
    assert rows[2].lon is None and rows[2].lat is None and rows[2].capacity is None
    assert rows[2].go_live_date is None
    assert rows[3].region is None and rows[3].status is None and rows[3].lon is None
    assert rows[3].lat == 1.5 and str(rows[1].go_live_date) == "2020-01-02"


def test_quoted_line_breaks_need_multiline(spark, scratch):
    path = _write(scratch, "s.csv", HEADER + '1,"two\nlines",R,Active,1.0,2.0,3,\n')
    rows = read_stations(spark, path, multiline=True).collect()
    assert len(rows) == 1 and rows[0].name == "two\nlines"


def test_headers_are_stripped_and_collisions_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`a ` int, `\tb` int")
    assert strip_headers(df).columns == ["a", "b"]
    with pytest.raises(ValueError):
        strip_headers(spark.createDataFrame([(1, 2)], "`a` int, `a ` int"))


def test_values_keep_their_spaces(spark):
    df = spark.createDataFrame([(" x ",)], "`  region\t` string")
    out = strip_headers(df)
    assert out.columns == ["region"] and out.first().region == " x "


def test_station_round_trip_is_lossless(spark, sf001, scratch):
    st = tb.stations(spark, sf001)
    padded = {c: f" {c}\t" for c in st.columns}
    write_csv(st, f"{scratch}/out", pad_headers=padded, files=1)
    back = read_stations(spark, f"{scratch}/out", multiline=True)
    nan_to_null = st.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("lon", "lat") else F.col(c)
                              for c in st.columns])
    assert back.dtypes == st.dtypes
    assert back.exceptAll(nan_to_null).count() == 0 and nan_to_null.exceptAll(back).count() == 0


def test_trip_folder_reads_every_file(spark, sf001, scratch):
    tr = tb.trips(spark, sf001)
    write_csv(tr, f"{scratch}/trips", files=3)
    back = read_trips(spark, f"{scratch}/trips")
    assert back.count() == tr.count()
    assert dict(back.dtypes)["duration"] == "double"
    nan_to_null = tr.withColumn("duration", F.when(~F.isnan("duration"), F.col("duration")))
    assert back.exceptAll(nan_to_null).count() == 0
