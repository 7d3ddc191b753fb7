"""Which paths of a listing are data files, and which files may be deleted."""

from loglake.operators.lake import data_files
from loglake.sinks import files


def test_only_existing_dates_right_below_a_table(spark):
    paths = ["/lake/a/hourly/2024/03/05/07/f", "/lake/a/daily/2024/03/05/f", "/lake/archive/a/hourly/2024/03/05/07/f",
             "/lake/a/hourly/2024/13/05/07/f", "/lake/a/hourly/2024/02/30/07/f", "/lake/a/hourly/2024/03/05/24/f"]
    listing = spark.createDataFrame([(p, 1, 1) for p in paths], "path string, length long, mtime_ms long")
    found = data_files(listing, "America/Los_Angeles").select("path", "table_name").collect()
    assert sorted(map(tuple, found)) == [(paths[1], "a"), (paths[0], "a")]


def test_a_path_that_leaves_the_owned_folder_survives(spark, tmp_root, monkeypatch):
    import os

    owned, outside = os.path.join(tmp_root, "owned"), os.path.join(tmp_root, "outside.txt")
    os.makedirs(owned)
    for path in (outside, os.path.join(owned, "inside.txt")):
        with open(path, "w") as f:
            f.write("x")
    monkeypatch.setattr(files, "owned_roots", lambda: [owned])
    listed = spark.createDataFrame([(f"{owned}/../outside.txt",), (f"{owned}/inside.txt",)], "path string")
    done = {r.path: r.deleted for r in files.delete_owned(spark, listed, dry_run=False).collect()}
    assert done == {f"{owned}/../outside.txt": False, f"{owned}/inside.txt": True} and os.path.exists(outside)
