import datetime as dt
import os
import tempfile

import pytest

from stratum.feeds import InvalidFeed
from stratum.sources.csv_files import read_feed_csv


@pytest.fixture(scope="module")
def csv_path():
    d = tempfile.mkdtemp(prefix="csv-")
    p = os.path.join(d, "departments.csv")
    # Made-up file: a header line, short and long rows, empty and quoted fields, a blank line.
    with open(p, "w", encoding="utf-8") as f:
        f.write('id,department\n2\n3,x,y\n4,""\n5,"p,q"\n\n6,Öl & Gas\n')
    return p


def test_reader_binds_fields_by_position(spark, csv_path):
    rows = [tuple(r) for r in read_feed_csv(spark, csv_path, "departments").collect()]
    assert rows == [("id", "department"), ("2", None), ("3", "x"), ("4", None), ("5", "p,q"), ("6", "Öl & Gas")]
    with pytest.raises(InvalidFeed):
        read_feed_csv(spark, csv_path, "department")
