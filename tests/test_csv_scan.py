"""CSV sources: byte-order mark, padded header, quoted line breaks and quotes, missing tokens."""

from __future__ import annotations

import os
import tempfile

from emporium.sources.csv import csv_scan
from emporium.sources.raw import RAW_SCHEMAS


def test_csv_scan_reads_export_quirks(spark):
    folder = tempfile.mkdtemp(prefix="emporium-csv-")
    path = os.path.join(folder, "reviews.csv")
    # Invented review export: BOM, padded names, a quoted line break, a doubled
    # quote, NA and an empty field, and no final newline.
    text = (
        "﻿ review_id , order_id ,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,"ok","line one\nline two",2022-01-01 00:00:00,2022-01-02 10:00:00\n'
        'r2,o2,NA,,"said ""great"", twice",2022-01-03 00:00:00,\n'
        "r3,o3,2.0,NA,null,2022-01-04 00:00:00,2022-01-05 08:00:00"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    df = csv_scan(spark, path, RAW_SCHEMAS["raw_reviews"])
    assert df.columns == RAW_SCHEMAS["raw_reviews"].fieldNames()
    rows = {r["review_id"]: r for r in df.collect()}
    assert set(rows) == {"r1", "r2", "r3"}
    assert rows["r1"]["review_comment_message"] == "line one\nline two"
    assert rows["r1"]["review_score"] == 5
    assert rows["r2"]["review_score"] is None
    assert rows["r2"]["review_comment_title"] is None
    assert rows["r2"]["review_comment_message"] == 'said "great", twice'
    assert rows["r2"]["review_answer_timestamp"] is None
    assert rows["r3"]["review_score"] == 2
    assert rows["r3"]["review_comment_title"] is None and rows["r3"]["review_comment_message"] is None
    assert str(rows["r3"]["review_answer_timestamp"]) == "2022-01-05 08:00:00"
