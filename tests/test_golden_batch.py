"""A small hand-built incident file, station list and weather history with known counts."""

import os
import tempfile

from skyblotter.functions.shares import format_share_report
from skyblotter.operators.summary import merge_counters
from skyblotter.plans.batch import BatchTables, rebuild, write_cleaned
from skyblotter.schemas import MONTHLY_SCHEMA, STATION_SCHEMA, WEATHER_SCHEMA
from skyblotter.sources.incidents import scan_incident_csv

# Invented incident lines: a header, a trailing time, quoted commas and doubled quotes,
# a fractional district, an unparseable date, a short line and an empty first field.
INCIDENT_CSV = ''',ID,Case,Date,Block,IUCR,Type,Desc,Loc,Arrest,Domestic,Beat,District,Ward,Community,FBI,X,Y,Year,Updated,Lat,Lon,LatLong
0,1,C1,01/01/2001 10:40:00 AM,B1,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,1,2,2001,,41.5,-87.5,"(41.5, -87.5)"
1,2,C2,01/01/2001,B2,0460,BATTERY,"HANDS, ""MINOR""",HOME,True,True,112,11.0,,32,08B,,,2001,,,,
2,3,C3,01/02/2001,B3,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,1999,,,,
3,4,C4,1/11/2001,B4,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
4,5,C5,01/03/2001,B5,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
5,6,C6,01/04/2001,B6,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
6,7,C7,11/01/2001,B7,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
7,8,C8,unknown,B8,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
8,9,C9
,10,C10,01/02/2001,B10,0820,THEFT,SMALL,STREET,False,False,111,1,42,32,06,,,2001,,,,
'''

STATIONS = [("ORD", "700000", None, None, None), ("OTHER", "700001", None, None, None)]

WEATHER = [
    ("700000", 2001, 1, 1, 20.0, 2.0, 9.0, True, False, True, False, False, False),
    ("700000", 2001, 1, 2, 25.0, 10.0, 5.0, False, False, False, False, False, False),
    ("700000", 2001, 1, 3, None, None, None, None, None, None, None, None, None),
    ("700000", 2001, 1, 11, 38.0, 6.0, 12.0, False, True, False, False, True, False),
    ("700000", 2001, 11, 1, 55.0, 4.0, 30.0, False, False, False, True, False, True),
    ("700001", 2001, 1, 4, 30.0, 8.0, 7.0, False, True, False, False, False, False),
]


def _inputs(spark):
    folder = tempfile.mkdtemp(prefix="golden-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write(INCIDENT_CSV)
    raw = scan_incident_csv(spark, folder)
    return raw, spark.createDataFrame(STATIONS, STATION_SCHEMA), spark.createDataFrame(WEATHER, WEATHER_SCHEMA)


def test_golden_rebuild(spark):
    raw, stations, weather = _inputs(spark)
    assert raw.count() == 11
    tables = BatchTables(tempfile.mkdtemp(prefix="golden-batch-"))
    cleaned = write_cleaned(raw, tables)
    assert cleaned.count() == 10
    row2 = cleaned.where("id = '2'").first()
    assert row2.description == 'HANDS, "MINOR"' and row2.district == 11 and row2.ward is None
    assert row2.fbicode is None and row2.new_happeddate == "2001-01-01"
    assert cleaned.where("id = '10'").first().unuse == ""
    served = {r.yearsmonth: r for r in rebuild(raw, stations, weather, tables).collect()}
    assert set(served) == {"20011", "200111"}
    jan = served["20011"]
    assert (jan.total_crime, jan.fog_total, jan.rain_total, jan.snow_total, jan.hail_total,
            jan.thunder_total, jan.tornado_total, jan.clear_total) == (6, 2, 1, 2, 0, 1, 0, 3)
    nov = served["200111"]
    assert (nov.total_crime, nov.hail_total, nov.tornado_total, nov.clear_total) == (1, 1, 1, 0)
    # Rerunning replaces every stage instead of failing or duplicating.
    again = {r.yearsmonth: r for r in rebuild(raw, stations, weather, tables).collect()}
    assert again == served


def test_golden_report_format(spark):
    base = spark.createDataFrame([(2001, 1, 6, 2, 1, 2, 0, 1, 0, 3)], MONTHLY_SCHEMA)
    live = spark.createDataFrame([], MONTHLY_SCHEMA)
    rep = format_share_report(merge_counters(base, live)).first()
    assert (rep.clear, rep.fog, rep.rain, rep.snow, rep.hail, rep.thunder, rep.tornado) == (
        "50.00000%", "33.33333%", "16.66667%", "33.33333%", " - %", "16.66667%", " - %")
    odd = spark.createDataFrame([(2001, 2, 1280, 23, 0, 0, 0, 0, 0, 1257)], MONTHLY_SCHEMA)
    # Divide first, then multiply: 23 / 1280 * 100 is just below 1.796875 as a double.
    assert format_share_report(odd).first().fog == "1.79687%"
