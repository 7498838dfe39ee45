"""The layout for lookups, and the zone list as a CSV file."""

from __future__ import annotations

import pytest
from fareline.sources.dimensions import load_zone_csv


def zone_file(scratch, text):
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_zone_list_file(spark, scratch):
    path = zone_file(scratch, 'Zone,service_zone,LocationID,Borough\n"a ""b"", c",x,2,N/A\n é ,,1,""\n"two\r\nlines",y,3, N/A\n,,4,Q\n')
    assert sorted(tuple(r) for r in load_zone_csv(spark, path).collect()) == [
        (1, None, " é "), (2, None, 'a "b", c'), (3, " N/A", "two\r\nlines"), (4, "Q", None)]


@pytest.mark.parametrize("text,message", [("LocationID,Borough\n1,a\n", "Zone"), ("LocationID,Borough,Zone\n1.5,a,b\n", "1.5"),
                                          ("LocationID,Borough,Zone\n,a,b\n", "empty")])
def test_faulty_zone_lists_fail(spark, scratch, text, message):
    with pytest.raises(Exception, match=message):
        load_zone_csv(spark, zone_file(scratch, text)).collect()
