"""Reading the feed from CSV exports with the declared schema."""

import os
import tempfile
from decimal import Decimal as D

from shopfloor.schema import FEED_COLUMNS
from shopfloor.sources.feed import read_feed


def test_csv_keeps_empty_strings_and_nulls_apart(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    header = ",".join(FEED_COLUMNS)
    # Made-up export rows: an empty quoted code, a missing value, an inner quote,
    # a padded lower-case code, a decomposed accent and a comma inside a name.
    line1 = ('7,2024-01-02T03:04:05.123456+00:00,"WO/1","2024-01-02","","Acme ""Best""",,"E1","Kim",'
             '"i1 ","Tag, woven","MC001",1250.50,"OP01","Cut","Cutting ","Ann","7 Days",'
             '10,9,8,1,7,10,10,123.45,1')
    line2 = ('8,2024-01-02T04:00:00.000001+00:00,,,"C1","Café",,,,,,,,,,,,,,,,,,,,,')
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([header, line1, line2]) + "\n")
    rows = {r["seq"]: r for r in read_feed(spark, folder, "csv").collect()}
    a, b = rows[7], rows[8]
    assert a["cust_code"] == "" and a["buyer"] is None
    assert a["cust_name"] == 'Acme "Best"' and a["item_name"] == "Tag, woven"
    assert a["item_code"] == "i1 " and a["department_name"] == "Cutting "
    assert a["per_day_machine_cost"] == D("1250.50") and a["total_value"] == D("123.45")
    assert a["arrived_at"].microsecond == 123456
    assert b["doc_num"] is None and b["cust_name"] == "Café" and b["repeat_flag"] is None
