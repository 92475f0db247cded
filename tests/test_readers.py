import json
import os

from slidewatch.operators.inventory import normalize_coordinates
from slidewatch.operators.mentions import explode_mentions
from slidewatch.sources.tables import load_gazetteer, read_article_file, read_gazetteer_csv


def test_gazetteer_csv_keeps_text_cells(spark, scratch):
    # Made-up post offices for the test, with 'NA', blank and padded cells.
    path = os.path.join(scratch, "offices.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("OfficeName,Pincode,District,StateName,Latitude,Longitude\n")
        f.write("Kelum S.O,100001,Wavel,BENBORUK,25.5, 93.25 \n")
        f.write("Tuwa B.O,NA,,Benboruk,NA,92.0\n")
        f.write("Sao H.O,,Any,Lekshi,,\n")
    raw = read_gazetteer_csv(spark, path)
    got = sorted((r.office_name, r.pincode, r.district, r.state_name, r.latitude, r.longitude) for r in raw.collect())
    assert got == [("Kelum S.O", "100001", "Wavel", "BENBORUK", "25.5", " 93.25 "),
                   ("Sao H.O", "", "Any", "Lekshi", "", ""),
                   ("Tuwa B.O", "NA", "", "Benboruk", "NA", "92.0")]
    assert raw.select("office_id").distinct().count() == 3
    coords = {r.office_name: (r.lat, r.lon) for r in load_gazetteer(raw).collect()}
    assert coords == {"Kelum S.O": (25.5, 93.25), "Tuwa B.O": (None, 92.0), "Sao H.O": (None, None)}


def _article(link, locations):
    return {"title": "t", "link": link, "published": "Mon, 15 Jan 2024 08:00:00 GMT", "summary": "s",
            "contents": "c", "landslide_record": {"landslide_report": "yes", "source_name": "S",
                                                  "locations": locations}}


def test_article_file_reads_locations_of_either_form(spark, scratch):
    # Made-up stage-file articles; locations are stored as JSON values, not text.
    docs = [
        _article("u1", [{"village_name/town_name": "Kelum", "state_name": "Benboruk", "location": [25.1, 93.0]},
                        {"village_name/town_name": "Tuwa", "location": {"lat": "24.5", "lon": 92}}]),
        _article("u2", [{"village_name/town_name": "Sao", "location": []}]),
        {"title": "t", "link": "u3", "published": "p", "summary": "s"},
    ]
    array_path = os.path.join(scratch, "articles.json")
    with open(array_path, "w", encoding="utf-8") as f:
        json.dump(docs, f, indent=2)
    lines_path = os.path.join(scratch, "articles.jsonl")
    with open(lines_path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(d) for d in docs) + "\n")
    for path, fmt in ((array_path, "json"), (lines_path, "jsonl")):
        a = read_article_file(spark, path, fmt)
        assert a.count() == 3
        coords = {(r.link, r.pos): (r.form, r.lat, r.lon) for r in normalize_coordinates(a).collect()}
        assert coords == {("u1", 0): ("list", 25.1, 93.0), ("u1", 1): ("object", 24.5, 92.0),
                          ("u2", 0): ("list", None, None)}
        places = sorted((r.link, r.place) for r in explode_mentions(a).collect())
        assert places == [("u1", "Kelum"), ("u1", "Tuwa"), ("u2", "Sao")]
